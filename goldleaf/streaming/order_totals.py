"""Continuously maintained daily order totals from the bronze order stream.

The stream has no watermark on purpose: a row landing long after its order
day still updates that day.  State is one row per order day, which the order
span bounds.  After each micro-batch the complete totals are published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.session import file_stream
from goldleaf.functions.columns import parse_day
from goldleaf.sources.tables import Warehouse

DAILY_TOTALS = "gold.daily_order_totals"


def daily_totals(orders: DataFrame) -> DataFrame:
    """Landed rows and amount per parsed order day (rows without a valid day are left out)."""
    days = orders.select(parse_day(F.col("order_date")).alias("order_day"), "total_amount")
    return (
        days.where(F.col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("amount"))
    )


def run_daily_totals(
    spark: SparkSession, bronze_dir: str, checkpoint_dir: str, warehouse: Warehouse, target: str = DAILY_TOTALS
) -> DataFrame:
    schema = spark.read.parquet(bronze_dir).schema

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.publish(target, batch)

    query = (
        daily_totals(file_stream(spark, schema).parquet(bronze_dir))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = warehouse.current(target)
    if current is None:
        raise RuntimeError("the daily totals stream published no state")
    return current
