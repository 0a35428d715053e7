"""Upsert (merge) of a batch into a table state.

Parquet has no in-place ``MERGE``, so an upsert computes the next state of
the table as a DataFrame -- target rows without a match, plus every source
row -- and the caller publishes it as a new table state.  Matching is
null-safe, so a row whose key has a NULL part matches itself and is not
inserted twice.  Applying the same batch twice gives the same state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]):
    pairs = [left[a].eqNullSafe(right[b]) for a, b in zip(left_keys, right_keys)]
    return reduce(lambda a, b: a & b, pairs)


#: So many short rows may be sent whole to every executor; they take some 150 MB there.
FEW_ROWS = 2_000_000


def sent_if_few(rows: DataFrame) -> DataFrame:
    """Rows to join a large table with, which stays where it is if they are few; counts the rows."""
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next table state: matched rows replaced by the source, others inserted.

    Nothing is deleted.  A source with two rows of one key is an error, which
    stops the job that reads the result; the source's columns are aligned to the
    target's by name.
    """
    if target is None:
        return _one_row_a_key(source, keys)
    return without_keys(target, source, keys).unionByName(_one_row_a_key(source, keys).select(*[F.col(f"`{c}`") for c in target.columns]))


def _one_row_a_key(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source as it is; reading it fails if two rows have the same key.  Only keys are shuffled to find out."""
    most = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).agg(F.max("__rows").alias("__most"))
    single = F.when(F.col("__most") > 1, F.raise_error(F.lit("duplicate source keys in an upsert")).cast("boolean")).otherwise(F.lit(True))
    return source.crossJoin(F.broadcast(most)).where(single).drop("__most")


def _matched(target: DataFrame, source: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    renamed = [f"__src_{i}" for i in range(len(keys))]
    src_keys = source.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)])
    return target.join(src_keys, null_safe_match(target, src_keys, keys, renamed), how)


def without_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target's rows whose keys the source doesn't have."""
    return _matched(target, source, keys, "left_anti")


def partitions_of(current: DataFrame, source: DataFrame, keys: Sequence[str], column: str) -> list:
    """Partition values in which the source's keys live now; reads only the key and partition columns."""
    return [r[0] for r in _matched(current.select(*keys, column), source, keys, "left_semi").select(column).distinct().collect()]


def changed_partitions(current: DataFrame, batch: DataFrame, column: str) -> list:
    """Partition values whose rows in the batch aren't just the rows that the table has there.

    Compares the number of rows and two sums of their hashes, which moves no rows.
    """
    def sums(rows: DataFrame) -> dict:
        # A hash passes over NULLs, so it also takes in which values are NULL.
        values = [*[F.col(f"`{c}`") for c in batch.columns], *[F.col(f"`{c}`").isNull() for c in batch.columns]]
        total = lambda *more: F.sum(F.xxhash64(*more, *values).cast("decimal(20,0)"))
        return {r[0]: tuple(r)[1:] for r in rows.groupBy(column).agg(F.count(F.lit(1)), total(), total(F.lit(1))).collect()}

    held = sums(current)
    return [value for value, found in sums(batch).items() if held.get(value) != found]


def touched_partitions(current: DataFrame, batch: DataFrame, keys: Sequence[str], column: str) -> list:
    """Partition values an upsert of ``batch`` changes: where its rows go and where their keys live now.

    The result has one value per partition (for a calendar year, at most a few
    thousand) and is collected as a list.
    """
    written = [r[0] for r in batch.select(column).distinct().collect()]
    # Partitions that are written anyway needn't be searched for the batch's keys.
    others = current.where(~F.coalesce(in_partitions(column, written), F.lit(False)))
    if not written or others.isEmpty():
        return written
    return [*written, *partitions_of(others, batch, keys, column)]


def in_partitions(column: str, values: list):
    """Predicate selecting rows of the given partition values (NULL included), prunable by Spark."""
    non_null = [v for v in values if v is not None]
    cond = F.col(column).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond
