"""Streaming product dimension: validated stage table, then type 2 history.

Two Structured Streaming queries, each run to the end of its input and
stopped (``availableNow``):

1. the stage query reads silver products as a file stream, drops rows that
   fail a rule and appends the rest to the stage table.  How many rows each
   rule dropped is added to a log, once for each micro-batch.  Silver may be
   rewritten between runs: with ``sequence``, a column that says when a row
   first came, only rows later than the last logged ones are taken;
2. the history query reads the stage table as a stream and, in
   ``foreachBatch``, recomputes the full history of every product the
   micro-batch touches from the retained stage table, so a late change is
   placed by its ``updated_at`` and can revive or remove a version.  Known
   versions keep their surrogate keys.  The dimension's next state is
   published; replaying a micro-batch recomputes the same state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from goldleaf.session import file_stream
from goldleaf.operators.keys import max_key
from goldleaf.operators.quality import ALL_RULES, passes, passes_all
from goldleaf.plans.gold import DIM_PRODUCTS, PRODUCT_RULES, dim_products_apply
from goldleaf.sources.tables import Warehouse, read_if_any

RUN = "stage_run"


def _log_rows(counts: dict[str, int], rules: Mapping[str, str], last: int | None) -> list[tuple]:
    total = counts["total"]
    failed = {**{name: counts[name] for name in rules}, ALL_RULES: counts[ALL_RULES]}
    return [(last, name, n, total - n, total) for name, n in failed.items()]


LOG_SCHEMA = "last_sequence long, rule_name string, failed_rows long, passed_rows long, total_rows long"


def run_stage(
    spark: SparkSession,
    silver_dir: str,
    stage_dir: str,
    checkpoint_dir: str,
    rules: Mapping[str, str] = PRODUCT_RULES,
    sequence: str | None = None,
) -> dict[str, int]:
    """Stream validated silver rows into the stage table; return this run's failures per rule.

    ``sequence`` names a whole-number column of silver that grows with each
    arrival.  Rows up to the highest value staged so far are left alone, so a
    rewrite of silver brings none of them back, and a run that was left out is
    made up for by the next one.  The log lies beside the stage; see ``rule_log``.
    A replayed micro-batch replaces its own rows and counts.
    """
    schema = spark.read.parquet(silver_dir).schema
    totals = {name: 0 for name in [*rules, "total_rows"]}

    def write(batch: DataFrame, batch_id: int) -> None:
        if sequence:
            log = read_if_any(spark, log_location(stage_dir))
            done = log and log.where(F.col(RUN) < batch_id).agg(F.max("last_sequence")).first()[0]
            if done is not None:
                batch = batch.where(F.col(sequence) > done)
        seen = Observation()
        counts = [F.count_if(~passes(rule)).alias(name) for name, rule in rules.items()]
        counts += [F.count_if(~passes_all(rules)).alias(ALL_RULES), F.count(F.lit(1)).alias("total")]
        if sequence:
            counts.append(F.max(sequence).cast("long").alias("last"))
        counted = batch.observe(seen, *counts)
        # The filter stays above the counts, which are of all rows.
        counted.where(passes_all(rules)).drop(sequence or "").write.mode("overwrite").parquet(f"{stage_dir}/{RUN}={batch_id}")
        found = seen.get
        if found["total"]:
            rows = spark.createDataFrame(_log_rows(found, rules, found.get("last")), LOG_SCHEMA)
            rows.coalesce(1).write.mode("overwrite").parquet(f"{log_location(stage_dir)}/{RUN}={batch_id}")
        for name in rules:
            totals[name] += found[name]
        totals["total_rows"] += found["total"]

    query = (
        file_stream(spark, schema).parquet(silver_dir)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return totals


def log_location(stage_dir: str) -> str:
    return f"{stage_dir}_rule_log"


def rule_log(spark: SparkSession, stage_dir: str) -> DataFrame:
    """How many rows each rule dropped: a row for each rule, and all rules together, and each run that had new rows."""
    return spark.read.schema(f"{LOG_SCHEMA}, {RUN} int").parquet(log_location(stage_dir))


def history_batch_writer(spark: SparkSession, stage_dir: str, warehouse: Warehouse, target: str = DIM_PRODUCTS):
    """The ``foreachBatch`` function that keeps the history current."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("product_id").distinct()
        if touched.isEmpty():
            return
        stage = spark.read.parquet(stage_dir)
        rows = stage.join(touched, "product_id", "left_semi")
        previous = warehouse.current(target)
        top = max_key(previous, "DimProductKey")
        if previous is None:
            keyed = dim_products_apply(rows, None, current_max=0)
            warehouse.publish(target, keyed)
            return
        before = previous.join(touched, "product_id", "left_semi")
        keyed = dim_products_apply(rows, before, current_max=top)
        untouched = previous.join(touched, "product_id", "left_anti")
        warehouse.publish(target, untouched.unionByName(keyed))

    return apply


def run_history(
    spark: SparkSession,
    stage_dir: str,
    checkpoint_dir: str,
    warehouse: Warehouse,
    target: str = DIM_PRODUCTS,
    view: str = "dimproducts_view",
) -> DataFrame:
    """Stream the stage table into the type 2 dimension; return its current state.

    The stage stream is named as a streaming temporary view, the input of
    the history writer.
    """
    schema = spark.read.parquet(stage_dir).schema
    file_stream(spark, schema).parquet(stage_dir).createOrReplaceTempView(view)
    query = (
        spark.table(view)
        .writeStream.foreachBatch(history_batch_writer(spark, stage_dir, warehouse, target))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = warehouse.current(target)
    if current is None:  # no product has come yet
        return warehouse.publish(target, dim_products_apply(spark.read.schema(schema).parquet(stage_dir), None, current_max=0))
    return current

