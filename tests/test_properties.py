"""Properties of the history operators over generated change sets."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from goldleaf.operators.keys import number_rows
from goldleaf.operators.scd import scd2_versions
from pyspark.sql import functions as F

changes = st.lists(
    st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(0, 6), st.sampled_from(["A", "B", None])),
    min_size=1,
    max_size=25,
)


def _versions(spark, rows, parts):
    df = spark.createDataFrame(
        [(k, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), v) for k, d, v in rows], "id string, ts timestamp, v string"
    ).repartition(parts)
    return sorted(
        (r.id, r.EffectiveDate, r.EndDate, r.v, r.RecordStatus) for r in scd2_versions(df, ["id"], "ts", ["v"]).collect()
    )


@settings(max_examples=12, deadline=None)
@given(rows=changes)
def test_history_does_not_depend_on_arrival_order_and_tiles_time(spark, rows):
    forward = _versions(spark, rows, 1)
    assert forward == _versions(spark, list(reversed(rows)), 3)
    by_key: dict[str, list] = {}
    for key, start, end, _, status in forward:
        by_key.setdefault(key, []).append((start, end, status))
    for spans in by_key.values():
        spans.sort()
        assert [s for s in spans if s[2] == "current"] == [spans[-1]]
        assert spans[-1][1] is None
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


@settings(max_examples=8, deadline=None)
@given(ids=st.sets(st.text(alphabet="AB9z", min_size=0, max_size=4), min_size=1, max_size=40), parts=st.integers(1, 6))
def test_numbering_is_gap_free_and_follows_binary_order(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(parts)
    got = {r.id: r.position for r in number_rows(df, [F.col("id")], partitions=parts).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(ids, key=lambda s: s.encode()))}


upsert_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.sampled_from([2020, 2021, None]), st.integers(0, 9)),
    max_size=12,
)


def _unique_keys(rows):
    seen, out = set(), []
    for key, year, amount in rows:
        if key not in seen:
            seen.add(key)
            out.append((key, year, float(amount)))
    return out


@settings(max_examples=6, deadline=None)
@given(first=upsert_rows, second=upsert_rows)
def test_partitioned_upsert_equals_plain_upsert_and_is_idempotent(spark, tmp_path_factory, first, second):
    from goldleaf.operators.merge import upsert
    from goldleaf.plans.gold import upsert_partitioned
    from goldleaf.sources.tables import Warehouse

    schema = "order_id string, year int, amount double"
    a = spark.createDataFrame(_unique_keys(first), schema)
    b = spark.createDataFrame(_unique_keys(second), schema)
    expected = sorted(map(tuple, upsert(a, b, ["order_id"]).collect()), key=repr)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("upsert")))
    wh.create_namespaces()
    name = "gold.prop_upsert"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    upsert_partitioned(wh, name, a, ["order_id"], "year")
    upsert_partitioned(wh, name, b, ["order_id"], "year")
    got = sorted(map(tuple, spark.table(name).select("order_id", "year", "amount").collect()), key=repr)
    assert got == expected
    upsert_partitioned(wh, name, b, ["order_id"], "year")
    again = sorted(map(tuple, spark.table(name).select("order_id", "year", "amount").collect()), key=repr)
    assert again == expected


@settings(max_examples=6, deadline=None)
@given(
    counts=st.dictionaries(st.sampled_from([f"k{i}" for i in range(30)]), st.integers(1, 60), min_size=1),
    parts=st.integers(1, 8),
)
def test_heavy_hitters_are_the_keys_over_the_share(spark, counts, parts):
    from goldleaf.operators.sketches import heavy_hitters

    rows = [(k,) for k, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "key string").repartition(parts)
    got = {r.key: r["count"] for r in heavy_hitters(df, "key", 0.05).collect()}
    assert got == {k: n for k, n in counts.items() if n / len(rows) >= 0.05}
