"""Approximate aggregates for cheap dashboards at scale, and frequent keys.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary (``percentile_approx``); both are partial
aggregates merged after a small shuffle.  Frequent keys are counted exactly:
tasks count before the shuffle, so a hot key costs one row a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, relative_error: float = 0.01) -> Column:
    return F.approx_count_distinct(col, rsd=relative_error)


def approx_quantiles(col: str, quantiles: list[float], accuracy: int = 10_000) -> Column:
    """Quantiles whose rank error is at most ``1 / accuracy`` of the row count."""
    return F.percentile_approx(col, quantiles, accuracy)


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """(key, count, share) of the keys that hold at least ``min_share`` of the non-NULL rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("total"))
    share = F.col("count") / F.col("total")
    # The total is a single row.
    return counts.join(F.broadcast(total)).withColumn("share", share).where(F.col("share") >= min_share).drop("total")
