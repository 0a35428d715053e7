"""How long superseded table states are kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.plans import silver
from goldleaf.sources.tables import Warehouse


def remove_old_table_versions(
    spark: SparkSession, source_dir: str, cutoffs: tuple[str, ...] = ("2021-01-01", "2023-01-01"), keep: int = 2
) -> DataFrame:
    """Silver orders as of each cutoff and now, written as states of one table; a summary of the states kept.

    All but the newest ``keep`` are removed from storage.  What is returned is
    read from the stored states themselves, 1 being the newest.
    """
    wh = Warehouse.fresh(spark, "retention")
    wh.create_namespaces()
    table = silver.SILVER_TABLES["orders"]
    bronze = silver.bronze_rows(spark, source_dir, "orders")
    for until in (*cutoffs, None):
        landed = bronze if until is None else bronze.where(F.col("landed_at") < F.to_timestamp(F.lit(until)))
        wh.publish(table, silver.silver_orders_frame(landed))
    wh.remove_old_versions(table, keep)
    amount = F.sum(F.col("total_amount").cast("decimal(38,10)")).cast("double").alias("revenue")
    states = [
        state.agg(F.count(F.lit(1)).alias("orders"), amount, F.max("order_date").alias("last_order_date"))
        .select(F.lit(i).alias("version"), "orders", "revenue", "last_order_date")
        for i, state in enumerate(wh.versions(table), 1)
    ]
    return reduce(DataFrame.unionByName, states)
