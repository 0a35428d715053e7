"""Hand-built cases for the operators, including NULLs, ties and repeated rows."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.functions.columns import email_domain, email_issue, full_name, parse_day_timestamp, strict_int
from goldleaf.operators.keys import number_rows
from goldleaf.operators.merge import upsert
from goldleaf.operators.quality import expect_all_or_drop, rule_failure_counts
from goldleaf.operators.scd import scd1_apply, scd2_keyed, scd2_versions
from goldleaf.operators.sketches import heavy_hitters
from goldleaf.sources.landing import conform


def test_email_domain(spark):
    df = spark.createDataFrame([("a@x.org",), ("a@b@c",), ("a@",), ("plain",), (None,)], "email string")
    got = [r[0] for r in df.select(email_domain("email")).collect()]
    assert got == ["x.org", "b", "", None, None]


def test_full_name_is_null_when_a_part_is(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ada", "Byron"), ("Ada", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ada Byron", None]


def test_day_parse_accepts_only_real_days_in_one_layout(spark):
    texts = ["2023-02-03", "2023-02-30", "2023-2-3", "2023-02-03 10:00:00", "", None, " 2023-02-03"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_timestamp("t")).collect()]
    assert got == [dt.datetime(2023, 2, 3), None, None, None, None, None, None]


def test_strict_int(spark):
    texts = ["two", "3.0", "1e2", "12 pcs", " 4", "-1", "", None, "99999999999", "+5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_int("t")).collect()]
    assert got == [None, None, None, None, 4, -1, None, None, None, None]


def test_email_issues_in_order(spark):
    # Made-up addresses for the test.
    emails = [None, "  ", " a@b.c", "abc", "a@b@c", "@b.c", "a@", "A@b.c", "a@b.c"]
    df = spark.createDataFrame([(e,) for e in emails], "e string")
    got = [r[0] for r in df.select(email_issue("e")).collect()]
    assert got == ["null", "empty", "padded", "no_at", "many_at", "empty_local", "empty_domain", "upper_case", "ok"]


def test_rescue_keeps_misfits_and_extra_columns(spark):
    landed = spark.createDataFrame([(1, "n/a", "gold"), (2, "3.5", None)], "id bigint, price string, tier string")
    expected = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.DoubleType())])
    rows = conform(landed, expected).orderBy("id").collect()
    assert rows[0]["price"] is None
    assert json.loads(rows[0]["_rescued_data"]) == {"price": "n/a", "tier": "gold"}
    assert rows[1]["price"] == 3.5 and rows[1]["_rescued_data"] is None


def test_ranks_with_ties_and_nulls(spark):
    from pyspark.sql import Window

    from goldleaf.plans.reports import _year_window

    df = spark.createDataFrame(
        [("a", 2020, 30.0), ("b", 2020, 30.0), ("c", 2020, 20.0), ("d", 2020, None)],
        "order_id string, year int, total_amount double",
    )
    w = _year_window()
    w_pos = Window.partitionBy("year").orderBy(F.col("total_amount").desc_nulls_last(), F.col("order_id"))
    rows = df.select(
        "order_id", F.dense_rank().over(w).alias("d"), F.rank().over(w).alias("r"), F.row_number().over(w_pos).alias("n")
    ).orderBy("order_id").collect()
    assert [(r.d, r.r, r.n) for r in rows] == [(1, 1, 1), (1, 1, 2), (2, 3, 3), (3, 4, 4)]


def test_number_rows_is_global_and_independent_of_partitioning(spark):
    ids = [f"C{i}" for i in range(200)]
    for parts in (1, 3, 17):
        df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(parts)
        got = {r.id: r.position for r in number_rows(df, [F.col("id")], partitions=5).collect()}
        assert got == {v: i + 1 for i, v in enumerate(sorted(ids))}


def test_new_keys_above_existing_maximum_in_id_order(spark):
    target = spark.createDataFrame(
        [("C1", "x", 7, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))],
        "customer_id string, email string, DimCustomerKey long, update_date timestamp, create_date timestamp",
    )
    changes = spark.createDataFrame(
        [("C9", "a", dt.datetime(2024, 1, 2)), ("C10", "b", dt.datetime(2024, 1, 2))],
        "customer_id string, email string, run_ts timestamp",
    )
    out = scd1_apply(target, changes, "customer_id", ["email"], "run_ts", "DimCustomerKey")
    keys = {r.customer_id: r.DimCustomerKey for r in out.collect()}
    assert keys == {"C1": 7, "C10": 8, "C9": 9}


def _day(d):
    return dt.datetime(2024, 1, d)


def _by_customer(rows):
    return {r.customer_id: r.asDict() for r in rows}


def test_scd1_loads_in_chunks_equal_all_at_once_and_reruns_change_nothing(spark):
    rows = [
        ("A", "a1", _day(1)), ("B", "b1", _day(1)), ("A", "a2", _day(8)), ("C", "c1", _day(8)),
        ("A", "a0", _day(8)), ("B", "b1", _day(15)), ("D", None, _day(15)), ("D", "d", _day(15)),
    ]
    changes = spark.createDataFrame(rows, "customer_id string, email string, run_ts timestamp")
    attrs = ["email"]
    whole = scd1_apply(None, changes, "customer_id", attrs, "run_ts", "k").collect()
    state = None
    for d in (1, 8, 15, 15, 8):
        batch = changes.where(F.col("run_ts") == F.lit(_day(d)))
        state = spark.createDataFrame(scd1_apply(state, batch, "customer_id", attrs, "run_ts", "k").collect())
    assert _by_customer(state.collect()) == _by_customer(whole)
    got = _by_customer(whole)
    assert got["A"]["email"] == "a0" and got["A"]["create_date"] == _day(1) and got["A"]["update_date"] == _day(8)
    assert got["B"]["update_date"] == _day(15)
    assert got["D"]["email"] == "d"
    assert sorted(r["k"] for r in got.values()) == [1, 2, 3, 4]


def test_scd2_late_change_is_placed_by_sequence(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    rows = spark.createDataFrame([("p", "A", t1), ("p", "A", t3), ("p", "B", t2)], "id string, v string, ts timestamp")
    got = [
        (r.v, r.EffectiveDate, r.EndDate, r.RecordStatus)
        for r in scd2_versions(rows, ["id"], "ts", ["v"]).orderBy("EffectiveDate").collect()
    ]
    assert got == [("A", t1, t2, "expired"), ("B", t2, t3, "expired"), ("A", t3, None, "current")]


def test_scd2_drops_repeats_and_keeps_keys_of_known_versions(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    first = spark.createDataFrame([("p", "A", t[0]), ("p", "A", t[1]), ("q", "X", t[0])], "id string, v string, ts timestamp")
    v1 = scd2_keyed(scd2_versions(first, ["id"], "ts", ["v"]), ["id"], "key")
    assert v1.count() == 2
    more = first.unionByName(spark.createDataFrame([("p", "B", t[2])], "id string, v string, ts timestamp"))
    v2 = scd2_keyed(scd2_versions(more, ["id"], "ts", ["v"]), ["id"], "key", previous=v1)
    before = {(r.id, r.EffectiveDate): r.key for r in v1.collect()}
    after = {(r.id, r.EffectiveDate): r.key for r in v2.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert after[("p", t[2])] == max(before.values()) + 1


def test_upsert_with_null_key_part_applied_twice_gives_one_row(spark):
    schema = "order_id string, ck long, pk long, amount double"
    batch = spark.createDataFrame([("O1", None, 5, 1.0)], schema)
    once = upsert(None, batch, ["order_id", "ck", "pk"])
    twice = upsert(spark.createDataFrame(once.collect(), schema), batch, ["order_id", "ck", "pk"])
    assert twice.count() == 1


def test_expectations_drop_null_and_count_per_rule(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (None, -1.0)], "id int, price double")
    rules = {"has id": "id IS NOT NULL", "positive": "price > 0"}
    assert [r.id for r in expect_all_or_drop(df, rules).collect()] == [1]
    counts = {r.rule_name: (r.failed_rows, r.passed_rows) for r in rule_failure_counts(df, rules).collect()}
    assert counts == {"has id": (1, 2), "positive": (2, 1), "all rules": (2, 1)}


def test_heavy_hitters_find_every_key_over_the_share(spark):
    keys = ["hot"] * 300 + ["warm"] * 30 + [f"k{i}" for i in range(670)] + [None] * 10
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    got = {r.key: r["count"] for r in heavy_hitters(df, "key", 0.02).collect()}
    assert got == {"hot": 300, "warm": 30}


def test_rank_in_groups_equals_window_ranks(spark):
    from pyspark.sql import Window

    from goldleaf.operators.ranking import positions_in_groups, rank_in_groups

    rows = []
    for i in range(300):
        year = None if i % 29 == 0 else 2019 + i % 4
        amount = None if i % 13 == 0 else float((i * 7) % 23 // 2)
        rows.append((f"O{i:04d}", year, amount))
    df = spark.createDataFrame(rows, "order_id string, year int, total_amount double").repartition(5)
    w = Window.partitionBy("year").orderBy(F.col("total_amount").desc_nulls_last())
    wp = Window.partitionBy("year").orderBy(F.col("total_amount").desc_nulls_last(), F.col("order_id"))
    expected = {
        r.order_id: (r.d, r.r, r.p)
        for r in df.select(
            "order_id", F.dense_rank().over(w).alias("d"), F.rank().over(w).alias("r"), F.row_number().over(wp).alias("p")
        ).collect()
    }
    ranked = rank_in_groups(positions_in_groups(df, "year", "total_amount", "order_id"), "year", "total_amount")
    got = {r.order_id: (r.dense_rank, r.rank, r.row_number) for r in ranked.collect()}
    assert got == expected


def test_ranking_step_for_transform(spark):
    from goldleaf.operators.ranking import ranked

    df = spark.createDataFrame([("a", 1, 5.0), ("b", 1, 5.0), ("c", 1, 3.0), ("d", 2, 1.0)], "id string, g int, v double")
    order = [F.col("v").desc_nulls_last()]
    got = {
        m: {r.id: r.flag for r in df.transform(ranked(m, ["g"], order + [F.col("id")] if m == "row_number" else order)).collect()}
        for m in ("dense_rank", "rank", "row_number")
    }
    assert got["dense_rank"] == {"a": 1, "b": 1, "c": 2, "d": 1}
    assert got["rank"] == {"a": 1, "b": 1, "c": 3, "d": 1}
    assert got["row_number"] == {"a": 1, "b": 2, "c": 3, "d": 1}


def test_python_upper_function_matches_sql_function(spark):
    from goldleaf.functions.sql_functions import register_python_upper, register_upper

    sql_fn, py_fn = register_upper(spark), register_python_upper(spark)
    df = spark.createDataFrame([("Straße Werk",), ("ǆ x",), (None,), ("acme",)], "brand string")
    rows = df.selectExpr(f"{sql_fn}(brand) AS a", f"{py_fn}(brand) AS b").collect()
    assert all(r.a == r.b for r in rows)
    assert rows[0].a == "STRASSE WERK" and rows[2].a is None


def test_valid_at_picks_the_version_of_the_moment(spark):
    from goldleaf.plans.history import valid_at

    ts = dt.datetime
    versions = spark.createDataFrame(
        [("C1", "a", ts(2024, 1, 10), ts(2024, 3, 5)), ("C1", "b", ts(2024, 3, 5), None), ("C2", "x", ts(2024, 2, 1), None)],
        "customer_id string, state string, EffectiveDate timestamp, EndDate timestamp",
    )
    orders = spark.createDataFrame(
        [("o1", "C1", ts(2023, 12, 1)), ("o2", "C1", ts(2024, 3, 4)), ("o3", "C1", ts(2024, 3, 5)),
         ("o4", "C1", ts(2025, 1, 1)), ("o5", "C2", ts(2024, 1, 1)), ("o6", "C9", ts(2024, 1, 1)), ("o7", None, ts(2024, 1, 1)),
         ("o8", "C1", None)],
        "order_id string, customer_id string, order_date timestamp",
    )
    got = {r.order_id: r.state for r in valid_at(orders, versions, "customer_id", "order_date", ["state"]).collect()}
    assert got == {"o1": "a", "o2": "a", "o3": "b", "o4": "b", "o5": "x", "o6": None, "o7": None, "o8": None}
