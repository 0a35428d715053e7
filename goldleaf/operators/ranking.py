"""Dense rank, rank and row position within a few large groups.

``Window.partitionBy(group)`` sends each group to one task, so ranking all
orders within their year would run on as many tasks as there are years.
Here rows are first counted by (group, value).  The counts are sorted once, by
ranges, and each range adds what the ranges before it hold of the same group:
the number of rows before a value gives its rank, the number of values its dense
rank.  Only positions, which also order rows of equal value, need the rows
themselves sorted (:func:`goldleaf.operators.keys.number_rows`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.operators.keys import number_rows
from goldleaf.session import checkpoint_root


def value_ranks(df: DataFrame, group: str | None, value: str, ascending: bool = False) -> DataFrame:
    """(in_group, of_value, n_before, values_before) for each value of each group, in one sorted pass.

    ``n_before`` rows and ``values_before`` different values of the group come
    before this one.  NULL is a value like others and comes last; NULL groups are
    one group, and without ``group`` all rows are.
    """
    checkpoint_root(df.sparkSession)
    in_group = F.col(group) if group else F.lit(0)
    counts = df.groupBy(in_group.alias("in_group"), F.col(value).alias("of_value")).agg(F.count(F.lit(1)).alias("__n"))
    order = F.col("of_value").asc_nulls_last() if ascending else F.col("of_value").desc_nulls_last()
    ranged = counts.repartitionByRange(F.col("in_group").asc_nulls_first(), order).withColumn("__part", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    # One row for each group in each range.
    shares = ranged.groupBy("__part", F.col("in_group").alias("__g")).agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__values"))
    parts = earlier(Window.partitionBy("__g").orderBy("__part"))
    shares = shares.select(F.col("__part").alias("__p"), "__g", total("__rows", parts).alias("__rows"), total("__values", parts).alias("__values"))
    within = earlier(Window.partitionBy("__part", "in_group").orderBy(order))
    placed = ranged.withColumns({"__n_in": total("__n", within), "__v_in": total(F.lit(1), within)})
    joined = placed.join(shares, (F.col("__part") == F.col("__p")) & F.col("in_group").eqNullSafe(F.col("__g")))
    return joined.select(
        "in_group", "of_value", (F.col("__rows") + F.col("__n_in")).alias("n_before"), (F.col("__values") + F.col("__v_in")).alias("values_before")
    )


def positions_in_groups(df: DataFrame, group: str, value: str, tiebreak: str, name: str = "row_number") -> DataFrame:
    """Add the position of each row by ``value`` descending (NULLs last), then ``tiebreak``, within its group.

    ``tiebreak`` must be unique within a group.  A group's first position is one
    row a group, which Spark broadcasts only while that is small.
    """
    order = [F.col(group).asc_nulls_first(), F.col(value).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()]
    rows = number_rows(df, order, name="__at")
    first = rows.groupBy(F.col(group).alias("__g")).agg((F.min("__at") - 1).alias("__off"))
    rows = rows.join(first, rows[group].eqNullSafe(F.col("__g")), "left")
    return rows.select(*df.columns, (F.col("__at") - F.col("__off")).cast("int").alias(name))


def rank_in_groups(df: DataFrame, group: str, value: str, dense: str | None = "dense_rank", rank: str | None = "rank") -> DataFrame:
    """Add the dense rank and the rank of ``value`` descending (NULLs last) within ``group``; either may be left out.

    NULL groups form one group; NULL values tie with each other after all others.
    """
    ranks = value_ranks(df, group, value)
    joined = df.join(ranks, df[group].eqNullSafe(ranks["in_group"]) & df[value].eqNullSafe(ranks["of_value"]))
    asked = [(F.col(c) + 1).cast("int").alias(name) for c, name in (("values_before", dense), ("n_before", rank)) if name]
    return joined.select(*[df[c] for c in df.columns], *asked)


RANK_METHODS = {"dense_rank": F.dense_rank, "rank": F.rank, "row_number": F.row_number}


def ranked(
    method: str, partition: Sequence[str], order: Sequence[Column], name: str = "flag"
) -> Callable[[DataFrame], DataFrame]:
    """A reusable ranking step for ``df.transform``: adds ``name`` by method within partition.

    Use it for partitions with many keys; for a few large groups use
    :func:`rank_in_groups` or :func:`positions_in_groups`, which do not put a group in one task.
    """
    if method not in RANK_METHODS:
        raise ValueError(f"unknown ranking method {method!r}")
    w = Window.partitionBy(*partition).orderBy(*order)
    return lambda df: df.withColumn(name, RANK_METHODS[method]().over(w))
