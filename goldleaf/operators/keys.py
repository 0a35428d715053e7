"""Gap-free numbering and surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead, rows are range-partitioned on the numbering order and sorted
within each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, row
index in the lower 33 bits).  The per-partition row counts -- one small row
per partition -- give each partition its starting offset, which is joined
back by broadcast.  The result equals a global ``row_number`` and does not
depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.session import checkpoint_root

_ID_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1-based position of the row under ``order``.

    ``order`` must be a total order on the rows (ties would be numbered in
    an arbitrary order).  The ranged, sorted rows are checkpointed to the
    shared checkpoint folder so that counting and numbering see the same
    partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    mid, pid, local = "__mid", "__pid", "__local"
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(mid, F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn(pid, F.shiftright(F.col(mid), _ID_BITS))
        .withColumn(local, F.col(mid) - F.shiftleft(F.col(pid), _ID_BITS))
    )
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size bounds this side by the partition count.
    offsets = (
        tagged.groupBy(pid)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
        .select(pid, "__offset")
    )
    return (
        tagged.join(F.broadcast(offsets), pid)
        .withColumn(name, (F.lit(start) + F.col("__offset") + F.col(local) + 1).cast("long"))
        .drop(mid, pid, local, "__offset")
    )


def max_key(df: DataFrame | None, key: str) -> int:
    """Highest key of a table, 0 if it is missing or empty."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_new_keys(
    new_rows: DataFrame, order: Sequence[Column], key: str, current_max: int
) -> DataFrame:
    """Keys ``current_max + 1 ...`` for new rows, numbered in ``order``."""
    return number_rows(new_rows, order, name=key, start=current_max)
