"""Taking back landed files: out of bronze, and out of every table built from it.

A delivery may turn out to be faulty weeks later.  Its rows are then removed
from bronze, and silver orders and the fact get what they would hold had the
files never come.  The files' names are kept, so that no later load lands
them again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.columns import null_safe_differs
from goldleaf.plans import gold, silver
from goldleaf.sources.ingest import BATCH, read_bronze, taken_back_location
from goldleaf.sources.tables import Warehouse

REMOVED, RESTORED, UNCHANGED = "removed", "restored", "unchanged"


def rewrite_bronze(warehouse: Warehouse, dataset: str, affected: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write those batches of a dataset anew that have ``affected`` rows (they name their batch), changed by ``change``.

    Other batches keep their files, so the work follows what is affected.  Each
    batch is replaced once its new files are complete; if the job stops between
    two of them, running it again finishes it.  A stream that follows bronze
    sees the new files as landed once more.
    """
    spark, folder = warehouse.spark, warehouse.path("bronze", dataset)
    batches = [r[0] for r in affected.select(BATCH).distinct().collect()]
    if not batches:
        return
    rows = read_bronze(spark, warehouse, dataset, everything=True)
    changed = change(rows.where(F.col(BATCH).isin(batches))).select(rows.columns)
    left = {r[0] for r in changed.select(BATCH).distinct().collect()}
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(folder)
    empty = spark.createDataFrame([], rows.drop(BATCH).schema)
    for batch in set(batches) - left:  # no rows, so the write above made no folder for it
        empty.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch}")


def withdraw_order_files(warehouse: Warehouse, faulty: Column) -> DataFrame:
    """Take back the order files that have a row for which ``faulty`` is true; return what became of their orders.

    One row per order with a row in these files: ``removed`` if it has no other,
    ``restored`` if silver orders now hold other values than before, else
    ``unchanged``; with the amount and quantity that stand now.  Only the fact's
    partitions that hold or get such orders are written.
    """
    spark = warehouse.spark
    bronze = read_bronze(spark, warehouse, "orders", everything=True)
    names = taken_back_location(warehouse, "orders")
    bronze.where(faulty).select("source_file").distinct().write.mode("append").parquet(names)
    files = spark.read.parquet(names).distinct()
    rows = bronze.join(files, "source_file", "left_semi")

    # What stood before is kept beside the names: silver is overwritten below.
    before = f"{warehouse.root}/_withdrawals/{uuid.uuid4().hex}"
    touched = rows.select(F.col("order_id").alias("touched_id")).distinct()
    old = spark.read.parquet(warehouse.path("silver", "orders"))
    touched.join(old, F.col("touched_id") == F.col("order_id"), "left").write.parquet(before)
    old = spark.read.parquet(before)

    rewrite_bronze(warehouse, "orders", rows, lambda all_: all_.join(files, "source_file", "left_anti"))
    orders = silver.build_silver(spark, warehouse, "orders", read_bronze(spark, warehouse, "orders"))
    now = orders.join(old.select("touched_id"), F.col("order_id") == F.col("touched_id"), "left_semi")
    facts = gold.fact_orders_frame(now, warehouse.current(gold.DIM_CUSTOMERS), warehouse.current(gold.DIM_PRODUCTS))
    gone = old.select(F.col("touched_id").alias("order_id")).join(now, "order_id", "left_anti")
    gold.build_fact_orders(warehouse, facts, gone=gone)

    values = [c for c in orders.columns if c != "order_id"]
    new = now.select(F.col("order_id").alias("new_id"), *[F.col(c).alias(f"new_{c}") for c in values])
    differs = null_safe_differs([F.col(c) for c in values], [F.col(f"new_{c}") for c in values])
    outcome = F.when(F.col("new_id").isNull(), REMOVED).when(differs, RESTORED).otherwise(UNCHANGED)
    compared = old.join(new, F.col("touched_id") == F.col("new_id"), "left")
    return compared.select(
        F.col("touched_id").alias("order_id"), outcome.alias("outcome"),
        F.col("new_total_amount").alias("total_amount"), F.col("new_quantity").alias("quantity"),
    )
