"""Command line: run the flow or one query as a Spark application.

    python -m goldleaf medallion LANDING_ROOT WAREHOUSE_ROOT
    python -m goldleaf ingest DATASET LANDING_ROOT WAREHOUSE_ROOT
    python -m goldleaf query plans.reports.revenue_by_year RAW_DIR --out OUTPUT_DIR

Without an active session a local one is started.  On a cluster, submit
this file with the package on ``--py-files``.  A query's result is written
as Parquet to ``--out``, or shown when no output is given.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from goldleaf.session import local_session

    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="goldleaf")
    sub = parser.add_subparsers(dest="command", required=True)
    med = sub.add_parser("medallion", help="bronze, silver and gold in order, then sanity checks")
    med.add_argument("landing_root")
    med.add_argument("warehouse_root")
    ing = sub.add_parser("ingest", help="land the new files of one dataset into bronze")
    ing.add_argument("dataset")
    ing.add_argument("landing_root")
    ing.add_argument("warehouse_root")
    qry = sub.add_parser("query", help="run one query function over a folder of raw tables")
    qry.add_argument("function", help="module path under goldleaf, e.g. plans.reports.revenue_by_year")
    qry.add_argument("source_dir")
    qry.add_argument("--out")
    args = parser.parse_args(argv)

    spark = _session()
    from goldleaf.sources.tables import Warehouse

    if args.command == "medallion":
        from goldleaf.plans.pipeline import run_medallion

        run_medallion(spark, args.landing_root, Warehouse(spark, args.warehouse_root)).show(truncate=False)
    elif args.command == "ingest":
        from goldleaf.sources.ingest import load_bronze

        bronze = load_bronze(spark, args.dataset, args.landing_root, Warehouse(spark, args.warehouse_root))
        print(f"{args.dataset}: {bronze.count()} bronze rows")
    else:
        module, _, name = args.function.rpartition(".")
        fn = getattr(importlib.import_module(f"goldleaf.{module}"), name)
        result = fn(spark, args.source_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(truncate=False)


if __name__ == "__main__":
    main()
