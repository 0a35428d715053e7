"""Erasing the personal data of customers from every layer.

Keys, dates, states and orders stay, so that reports keep their figures.  The
erased customers' ids are kept: a later load of the same files lands their rows
without the erased values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.plans import gold, silver
from goldleaf.plans.history import DIM_CUSTOMERS_HISTORY
from goldleaf.plans.withdrawal import rewrite_bronze
from goldleaf.sources.ingest import PERSONAL_COLUMNS, blank, blanked_location, read_bronze
from goldleaf.sources.tables import Warehouse


def inactive_customers(customers: DataFrame, orders: DataFrame, since: str) -> DataFrame:
    """Ids of known customers who have dated orders, but none on or after ``since``."""
    last = orders.where(F.col("order_date").isNotNull()).groupBy("customer_id").agg(F.max("order_date").alias("last"))
    return last.where(F.col("last") < F.to_timestamp(F.lit(since))).join(customers, "customer_id", "left_semi").select("customer_id")


def erase_customers(warehouse: Warehouse, ids: DataFrame) -> list[str]:
    """Set what tells who these customers are to NULL in bronze, silver and both customer dimensions.

    Older states of the dimensions still hold the values.  Those that this run
    published are deleted; the folders of earlier runs' states are returned, for
    whoever looks after the storage to delete.
    """
    spark = warehouse.spark
    location = blanked_location(warehouse, "customers")
    ids.select("customer_id").distinct().write.mode("append").parquet(location)
    erased = spark.read.parquet(location).distinct()

    def erase(rows: DataFrame) -> DataFrame:
        return blank(rows, erased, "customer_id", [c for c in PERSONAL_COLUMNS if c in rows.columns])

    landed = read_bronze(spark, warehouse, "customers", everything=True)
    rewrite_bronze(warehouse, "customers", landed.join(erased, "customer_id", "left_semi"), erase)
    silver.build_silver(spark, warehouse, "customers", read_bronze(spark, warehouse, "customers"))
    leftover = []
    for name in (gold.DIM_CUSTOMERS, DIM_CUSTOMERS_HISTORY):
        current = warehouse.current(name)
        if current is not None:
            warehouse.publish(name, erase(current))
            warehouse.remove_old_versions(name, keep=1)
            leftover += warehouse.leftover_states(name)
    return leftover
