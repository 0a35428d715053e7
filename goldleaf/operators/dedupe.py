"""Keep one row per key, with a fixed choice of survivor.

``row_number() = 1`` over the key, under an order made total by the
remaining columns.  Spark plans this with a partial per-split limit before
the shuffle (the survivor of each task's own rows), so a key with very many
copies -- one re-delivered file, one hot key -- reaches the shuffle as one
row per task.

That limit sorts every split as it is read, which takes memory in proportion to the
split.  Where keys have few copies each, deal the rows out by key first
(:func:`dealt_by_key`): they are then sorted once, in parts much smaller than a split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows a part, about, when rows are dealt out by key.
PART_ROWS = 250_000
#: Up to so many parts, Spark writes rows straight to a file for each; for more, a task first gathers all its rows in memory.
MOST_PARTS = 200

# Sort order: (column name, descending?).  NULLs sort last either way.
Order = Sequence[tuple[str, bool]]


def asc_last(*names: str) -> list[tuple[str, bool]]:
    """Ascending sort keys with NULLs after all values."""
    return [(n, False) for n in names]


def desc_last(*names: str) -> list[tuple[str, bool]]:
    """Descending sort keys with NULLs after all values."""
    return [(n, True) for n in names]


def sort_columns(order: Order) -> list[Column]:
    """The same order as window or sort expressions."""
    return [F.col(f"`{n}`").desc_nulls_last() if d else F.col(f"`{n}`").asc_nulls_last() for n, d in order]


def dealt_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by key into parts of about PART_ROWS, larger ones if these were over MOST_PARTS; counts the rows."""
    return df.repartition(min(df.count() // PART_ROWS + 1, MOST_PARTS), *keys)


def keep_first(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """One row per key: the first under ``order``, then every other column ascending.

    Completing the order with the remaining columns makes it total, so the
    survivor never depends on partitioning or arrival order.
    """
    named = set(keys) | {n for n, _ in order}
    full = list(order) + [(c, False) for c in df.columns if c not in named]
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*sort_columns(full))
    rn = "__keep_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
