"""Dealing records into shards so that few move when shards are added, removed or weighted anew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.positions import placed


def rendezvous(key: Column, weights: dict[int, float]) -> Column:
    """The shard whose draw for this key is the highest.

    ``weights`` has the shards' numbers and how much each should hold.  A draw is
    ln(u) / weight, where u lies evenly between 0 and 1 and depends on key and shard
    alone.  So a new shard takes records from all others but moves none between them,
    and one that goes leaves its records to the others.
    Keys are compared by their text; null is a key like others.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be a shard, and weights above zero")
    key = F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit(""))
    even = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
    draws = [F.struct((F.log(even(shard)) / float(weight)).alias("draw"), F.lit(shard).alias("shard")) for shard, weight in sorted(weights.items())]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def deal(rows: DataFrame, weights: dict[int, float], key: str = "doc_id") -> DataFrame:
    """The rows with ``shard`` and ``slot``, their place there, counted from 0 without gaps.

    The key and the weights alone decide a row's shard, so rows that share a key, or
    have none, share a shard; a shard's rows still spread over tasks.  Slots go by
    key, null first; rows that share a key follow in the order of a hash of all they
    hold.  All columns are returned; ones named shard or slot are replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    out = rows.select(F.struct(*[rows[c] for c in names]).alias("row"), rendezvous(rows[key], weights).alias("shard"))
    out = placed(out, "shard", [F.col("row")[key].asc_nulls_first(), F.xxhash64(F.to_json("row"))], at="slot", last="end")
    return out.select(*[F.col("row")[c].alias(c) for c in names], "shard", "slot")


def write_shards(rows: DataFrame, path: str, weights: dict[int, float], key: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write each shard as a folder ``shard=N`` of files, each of which holds a range of keys in order."""
    out = rows.drop("shard").withColumn("shard", rendezvous(rows[key], weights))
    out = out.repartitionByRange("shard", key).sortWithinPartitions("shard", key)
    out.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
