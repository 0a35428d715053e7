"""Positions of rows within groups, of which one may hold most of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.tables import written

#: monotonically_increasing_id gives the partition in the bits above these, the row in these.
ROW_BITS = 33


def placed(rows: DataFrame, group: str, order: list[Column], at: str = "at", last: str = "last") -> DataFrame:
    """The rows with their place within their group, from 0, and the place of the group's last row.

    ``group`` is never null.  Rows are dealt out by ranges of (group, order), so a
    large group spreads over many tasks; each task's share of a group is counted,
    and what came before it is added.  Rows that are equal in group and order may
    come in any order, which is then kept.
    """
    ranged = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    ranged = written(ranged.withColumn("p_id", F.monotonically_increasing_id()), "positions").withColumn("p_task", F.shiftright("p_id", ROW_BITS))
    shares = ranged.groupBy("p_task", group).agg(F.min("p_id").alias("p_first"), F.count("*").alias("p_n"))
    every = Window.partitionBy(group)
    before = F.coalesce(F.sum("p_n").over(every.orderBy("p_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = shares.withColumns({"p_before": before, last: F.sum("p_n").over(every) - 1}).drop("p_n")
    joined = ranged.join(shares, ["p_task", group])
    return joined.withColumn(at, F.col("p_before") + F.col("p_id") - F.col("p_first")).select(*rows.columns, at, last)
