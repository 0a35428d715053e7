"""Approximate dashboard queries over the curated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from goldleaf.plans import reports

QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_distinct_customers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per year (HyperLogLog++, about 1% relative error)."""
    o = reports.orders(spark, source_dir).where(F.col("year").isNotNull() & F.col("customer_id").isNotNull())
    return o.groupBy("year").agg(approx_distinct("customer_id").alias("approx_buyers"))


def approx_amount_quantiles_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles, median and 99th percentile of order amounts per year."""
    o = reports.orders(spark, source_dir).where(F.col("year").isNotNull() & F.col("total_amount").isNotNull())
    q = approx_quantiles("total_amount", QUANTILES)
    per = o.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select(
        "year", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]
    )


def approx_top_customers(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least 1% of orders, with their counts."""
    o = reports.orders(spark, source_dir)
    hh = heavy_hitters(o, "customer_id", min_share)
    return hh.select(F.col("key").alias("customer_id"), F.col("count").alias("approx_orders"), "share")
