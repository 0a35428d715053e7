"""Keep curated orders current by upserting each landing day's rows.

A batch is the bronze order rows of one UTC landing day.  Within a batch one
row per order survives (the silver rule); the batch then replaces or adds
rows by ``order_id`` and the next table state is published.  Applying a run
of consecutive days in one merge gives the same state as applying them one
by one, because the latest landing of an order wins either way; the job
therefore merges day runs (by default one calendar year of landing days at a
time) to keep the number of published states small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.columns import utc_day
from goldleaf.plans import silver
from goldleaf.plans.gold import upsert_partitioned
from goldleaf.sources.tables import Warehouse

CURATED_ORDERS = "silver.orders_current"
LANDING = ("landed_at", "source_file")


def apply_order_batch(warehouse: Warehouse, batch: DataFrame, target: str = CURATED_ORDERS) -> DataFrame:
    """Upsert one batch of bronze order rows on order_id and publish the next state.

    The table is partitioned by order year; a batch rewrites only the years
    it writes to or moves orders out of.  The table keeps when and in which file
    a row landed: rows older than the stored ones change nothing, so batches may
    come in any order.
    """
    warehouse.create_namespaces()
    rows = silver.silver_orders_frame(batch, *LANDING)
    current = warehouse.current(target)
    if current is not None:
        stored = current.select(F.col("order_id").alias("stored_id"), F.struct(*LANDING).alias("stored"))
        older = F.col("order_id").eqNullSafe(F.col("stored_id")) & (F.struct(*LANDING) < F.col("stored"))
        rows = rows.join(stored, older, "left_anti")
    return upsert_partitioned(warehouse, target, rows, ["order_id"], "year").select(*silver.ORDERS_COLUMNS)


def landing_runs(bronze: DataFrame) -> list[int]:
    """Landing years present in the batches, in order (a small driver-side list)."""
    years = bronze.select(F.year(utc_day(F.col("landed_at"))).alias("y")).distinct().orderBy("y")
    return [r["y"] for r in years.collect()]


def upsert_order_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing-day batches upserted in order; the result equals silver orders."""
    wh = Warehouse.fresh(spark, "order-corrections")
    bronze = silver.bronze_rows(spark, source_dir, "orders")
    year = F.year(utc_day(F.col("landed_at")))
    for y in landing_runs(bronze):
        apply_order_batch(wh, bronze.where(year == F.lit(y)))
    last_day = bronze.agg(F.max(utc_day(F.col("landed_at")))).first()[0]
    if last_day is not None:
        apply_order_batch(wh, bronze.where(utc_day(F.col("landed_at")) == F.lit(last_day)))
    return wh.current(CURATED_ORDERS).select(*silver.ORDERS_COLUMNS)
