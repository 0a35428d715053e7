"""Shards hold what they should, and rows move only where they must, on rows made up here."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from goldleaf.llm import sharding


def rows_of(spark, n):
    rows = [(i, f"t{i % 5}", "x", 0) for i in range(n)]
    rows += [(7, "another", None, 0), (7, "t2", "x", 0), (7, "t2", "x", 0), (None, "a", "x", 0), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, at int").repartition(6)


def test_slots_have_no_gaps_and_follow_the_keys(spark):
    rows = rows_of(spark, 3000)
    dealt = sharding.deal(rows, dict.fromkeys(range(5), 1.0))
    assert dealt.columns == ["doc_id", "text", "at", "shard", "slot"]
    found = defaultdict(list)
    for r in dealt.collect():
        found[r.shard].append((r.slot, r.doc_id))
    assert sum(map(len, found.values())) == rows.count()
    for placed in found.values():
        keys = [-1 if key is None else key for _, key in sorted(placed)]
        assert [slot for slot, _ in sorted(placed)] == list(range(len(placed))) and keys == sorted(keys)
    assert len({s for s, placed in found.items() for _, key in placed if key == 7}) == 1


def test_shards_hold_their_weight_and_give_rows_only_to_new_ones(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    weights = {0: 1.0, 1: 2.0, 5: 1.0}
    before, more, less = (sharding.rendezvous(F.col("doc_id"), w).alias(n) for n, w in (("before", weights), ("more", weights | {6: 1.0}), ("less", {0: 1.0, 5: 1.0})))
    rows = keys.select(before, more, less).collect()
    n = Counter(r.before for r in rows)
    assert all(math.isclose(n[s] / 20_000, w / 4, rel_tol=0.05) for s, w in weights.items())
    assert {r.more for r in rows if r.more != r.before} == {6}
    assert 0.18 < sum(r.more == 6 for r in rows) / 20_000 < 0.22
    assert all(r.less == r.before for r in rows if r.before != 1)


def test_the_type_of_a_key_does_not_matter_and_empty_tables_stay_empty(spark):
    weights = dict.fromkeys(range(9), 1.0)
    same = spark.range(500).where(sharding.rendezvous(F.col("id"), weights) == sharding.rendezvous(F.col("id").cast("int"), weights))
    assert same.count() == 500
    assert sharding.deal(rows_of(spark, 1).where("false"), weights).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous(F.col("id"), {})


def test_written_shards_hold_every_row(spark, scratch):
    rows = rows_of(spark, 900)
    sharding.write_shards(rows, f"{scratch}/shards", dict.fromkeys(range(4), 1.0), rows_per_file=100)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(repr, back.select("doc_id", "text").collect())) == sorted(map(repr, rows.select("doc_id", "text").collect()))
    assert back.where(sharding.rendezvous(F.col("doc_id"), dict.fromkeys(range(4), 1.0)) != F.col("shard")).count() == 0
