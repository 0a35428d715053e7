"""Slowly changing dimensions.

Type 1 keeps one row per natural key with its latest attributes, a
surrogate key that never changes, and ``create_date`` / ``update_date``
audit times.  Type 2 keeps every version of a key's tracked attributes with
a validity interval ``[EffectiveDate, EndDate)`` and a ``RecordStatus``.

Both are written as DataFrame plans: a load (or a run of several loads) is
applied by computing the next table state, which the caller publishes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.columns import null_safe_differs
from goldleaf.operators.dedupe import asc_last, keep_first, sort_columns
from goldleaf.operators.keys import assign_new_keys, max_key, number_rows
from goldleaf.operators.merge import null_safe_match

CURRENT = "current"
EXPIRED = "expired"


def latest_per_key(
    changes: DataFrame, key: str, attrs: Sequence[str], seq: str, first_seq: str = "__first_seq"
) -> DataFrame:
    """Per key: the row of the latest sequence value (first by attributes on ties),
    plus the key's first sequence value.  Both windows share one shuffle."""
    w = Window.partitionBy(key)
    ordered = w.orderBy(F.col(seq).desc(), *sort_columns(asc_last(*attrs)))
    return (
        changes.withColumn(first_seq, F.min(seq).over(w))
        .withColumn("__rn", F.row_number().over(ordered))
        .where("__rn = 1")
        .drop("__rn")
    )


def scd1_apply(
    target: DataFrame | None,
    changes: DataFrame,
    key: str,
    attrs: Sequence[str],
    seq: str,
    surrogate: str,
    created: str = "create_date",
    updated: str = "update_date",
) -> DataFrame:
    """Next state of a type 1 dimension after one or more loads.

    ``changes`` holds the natural key, the attributes and ``seq``, the load
    time of each row.  Loads are applied in ``seq`` order: a key takes the
    attributes of its latest load (the first row by attributes if that load
    has several) and ``updated`` = that load time, even when nothing changed.
    A known key keeps its surrogate key and ``created``; a load older than
    the row's ``updated`` is ignored, so rerunning any load changes nothing.
    New keys get surrogate keys above the current maximum (0 when empty),
    numbered by (first load time, natural key); ``created`` is their first
    load time.  Keys missing from the loads stay as they are.
    """
    latest = latest_per_key(changes, key, attrs, seq)
    columns = [key, *attrs, surrogate, updated, created]
    top = max_key(target, surrogate)
    if target is None:
        fresh = latest
    else:
        keys_only = target.select(F.col(key).alias("__tkey"))
        fresh = latest.join(keys_only, null_safe_match(latest, keys_only, [key], ["__tkey"]), "left_anti")
    new_rows = assign_new_keys(
        fresh, [F.col("__first_seq").asc(), F.col(key).asc_nulls_first()], surrogate, top
    ).select(
        key,
        *attrs,
        surrogate,
        F.col(seq).alias(updated),
        F.col("__first_seq").alias(created),
    )
    if target is None:
        return new_rows.select(*columns)
    src = latest.select(
        F.col(key).alias("__skey"), *[F.col(a).alias(f"__s_{a}") for a in attrs], F.col(seq).alias("__sseq"), "__first_seq"
    )
    t = target.select(*columns)
    joined = t.join(src, null_safe_match(t, src, [key], ["__skey"]), "left")
    take = F.col("__sseq").isNotNull() & (F.col(updated).isNull() | (F.col("__sseq") >= F.col(updated)))
    old_rows = joined.select(
        key,
        *[F.when(take, F.col(f"__s_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        surrogate,
        F.when(take, F.col("__sseq")).otherwise(F.col(updated)).alias(updated),
        F.coalesce(created, "__first_seq").alias(created),
    )
    return old_rows.unionByName(new_rows.select(*columns))


def scd2_versions(
    rows: DataFrame,
    keys: Sequence[str],
    seq: str,
    tracked: Sequence[str],
    keep: Sequence[str] = (),
    effective: str = "EffectiveDate",
    end: str = "EndDate",
    status: str = "RecordStatus",
) -> DataFrame:
    """Every version of each key, with validity interval and status.

    One change survives per (key, sequence value): the first by the tracked
    columns, ascending, NULLs last.  In sequence order, a change whose
    tracked columns null-safely equal the previous change's is not a new
    version.  ``EffectiveDate`` is the sequence value, ``EndDate`` the next
    version's (NULL for the latest) and ``RecordStatus`` is ``current`` for
    the open version and ``expired`` otherwise.  The result depends only on
    the set of changes, not on the order they arrived in.
    """
    # One shuffle on the natural key serves both the per-(key, sequence)
    # survivor and the per-key version windows.
    rows = rows.repartition(*keys)
    survivors = keep_first(rows, [*keys, seq], asc_last(*tracked, *[k for k in keep if k not in tracked]))
    w = Window.partitionBy(*keys).orderBy(F.col(seq).asc())
    prev = [F.lag(F.col(c)).over(w) for c in tracked]
    first = F.lag(F.col(seq)).over(w).isNull()
    changed = survivors.withColumn("__new_version", first | null_safe_differs([F.col(c) for c in tracked], prev))
    versions = changed.where("__new_version").drop("__new_version")
    nxt = F.lead(F.col(seq)).over(w)
    return (
        versions.withColumn(effective, F.col(seq))
        .withColumn(end, nxt)
        .withColumn(status, F.when(F.col(end).isNull(), F.lit(CURRENT)).otherwise(F.lit(EXPIRED)))
    )


def scd2_keyed(
    versions: DataFrame,
    keys: Sequence[str],
    surrogate: str,
    previous: DataFrame | None = None,
    effective: str = "EffectiveDate",
    current_max: int | None = None,
) -> DataFrame:
    """Give versions surrogate keys, keeping the keys of versions already known.

    A version keeps the key of the ``previous`` version with the same natural
    key and ``EffectiveDate``; other versions get keys above the previous
    maximum (``current_max`` when given, else the maximum of ``previous``),
    numbered by natural key, then ``EffectiveDate``.
    """
    order: list[Column] = [F.col(k).asc_nulls_first() for k in keys] + [F.col(effective).asc()]
    if previous is None:
        return number_rows(versions, order, name=surrogate, start=current_max or 0)
    match_cols = [*keys, effective]
    known = previous.select(*[F.col(c).alias(f"__p_{c}") for c in match_cols], F.col(surrogate).alias("__pkey"))
    joined = versions.join(
        known, null_safe_match(versions, known, match_cols, [f"__p_{c}" for c in match_cols]), "left"
    ).drop(*[f"__p_{c}" for c in match_cols])
    kept = joined.where(F.col("__pkey").isNotNull()).withColumnRenamed("__pkey", surrogate)
    fresh = joined.where(F.col("__pkey").isNull()).drop("__pkey")
    top = current_max if current_max is not None else max_key(previous, surrogate)
    numbered = assign_new_keys(fresh, order, surrogate, top)
    return kept.unionByName(numbered)
