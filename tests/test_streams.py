"""Ingest and streaming jobs on small landing folders built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from goldleaf.plans.gold import DIM_PRODUCTS
from goldleaf.sources.ingest import load_bronze
from goldleaf.sources.tables import Warehouse
from goldleaf.streaming.change_feed import run_append_only, run_apply_changes
from goldleaf.streaming.order_totals import run_daily_totals
from goldleaf.streaming.products import run_history, run_stage

ORDER_SCHEMA = (
    "order_id string, customer_id string, product_id string, order_date string, quantity string, "
    "total_amount double, source_file string, landed_at timestamp"
)


def _orders(spark, n, start, landed, quantity="2"):
    rows = [
        (f"O{i:05d}", "C1", "P1", "2024-01-05", quantity, 10.0, f"orders/{landed:%Y-%m-%d}.parquet", landed)
        for i in range(start, start + n)
    ]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_incremental_ingest_reads_only_new_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    landing = f"{scratch}/landing"
    _orders(spark, 10, 0, dt.datetime(2024, 1, 6)).write.parquet(f"{landing}/orders/a")
    assert load_bronze(spark, "orders", landing, wh).count() == 10
    assert load_bronze(spark, "orders", landing, wh).count() == 10
    _orders(spark, 5, 10, dt.datetime(2024, 1, 7)).write.parquet(f"{landing}/orders/b")
    assert load_bronze(spark, "orders", landing, wh).count() == 15


def test_ingest_rescues_values_that_do_not_fit(spark, scratch):
    wh = Warehouse(spark, scratch)
    landing = f"{scratch}/landing"
    bad = _orders(spark, 2, 0, dt.datetime(2024, 1, 6), quantity="12 pcs")
    good = _orders(spark, 1, 2, dt.datetime(2024, 1, 6), quantity=" 4")
    bad.unionByName(good).write.parquet(f"{landing}/orders/a")
    rows = {r.order_id: r for r in load_bronze(spark, "orders", landing, wh).collect()}
    assert rows["O00000"].quantity is None and rows["O00000"]._rescued_data == '{"quantity":"12 pcs"}'
    assert rows["O00002"].quantity == 4 and rows["O00002"]._rescued_data is None


def test_empty_dataset_name_is_rejected(spark, scratch):
    wh = Warehouse(spark, scratch)
    for name in ("", "   "):
        try:
            load_bronze(spark, name, f"{scratch}/landing", wh)
        except ValueError:
            continue
        raise AssertionError("accepted an empty name")


PRODUCT_SCHEMA = (
    "product_id string, product_name string, category string, brand string, price double, "
    "updated_at timestamp, discounted_price double"
)


def test_streamed_history_places_late_change_and_keeps_keys(spark, scratch):
    wh = Warehouse(spark, scratch, "_late")
    wh.create_namespaces()
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    silver_dir = f"{scratch}/silver/products"
    stage_dir = f"{scratch}/gold/stage"
    spark.createDataFrame(
        [("P1", "A", "c", "b", 1.0, t1, 0.9), ("P1", "A", "c", "b", 1.0, t3, 0.9), (None, "x", "c", "b", 1.0, t1, 0.9),
         ("P2", None, "c", "b", 1.0, t1, 0.9)],
        PRODUCT_SCHEMA,
    ).write.mode("append").parquet(silver_dir)
    failures = run_stage(spark, silver_dir, stage_dir, f"{scratch}/cp/stage")
    assert failures["rule 1"] == 1 and failures["rule 2"] == 1
    first = run_history(spark, stage_dir, f"{scratch}/cp/history", wh).collect()
    assert len(first) == 1 and first[0].RecordStatus == "current"
    key_a = first[0].DimProductKey
    spark.createDataFrame([("P1", "B", "c", "b", 2.0, t2, 1.8)], PRODUCT_SCHEMA).write.mode("append").parquet(silver_dir)
    run_stage(spark, silver_dir, stage_dir, f"{scratch}/cp/stage")
    after = run_history(spark, stage_dir, f"{scratch}/cp/history", wh).orderBy("EffectiveDate").collect()
    assert [(r.product_name, r.EffectiveDate, r.EndDate, r.RecordStatus) for r in after] == [
        ("A", t1, t2, "expired"), ("B", t2, t3, "expired"), ("A", t3, None, "current"),
    ]
    assert after[0].DimProductKey == key_a
    assert len({r.DimProductKey for r in after}) == 3
    again = run_history(spark, stage_dir, f"{scratch}/cp/history", wh)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, wh.current(DIM_PRODUCTS).collect()))


FEED_SCHEMA = "commit_version bigint, change_type string, product_id string, price double, commit_ts timestamp"


def _feed(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(v, c, p, x, ts) for v, c, p, x in rows], FEED_SCHEMA)


def test_change_feed_filters_and_applies_in_commit_order(spark, scratch):
    wh = Warehouse(spark, scratch, "_feed")
    wh.create_namespaces()
    feed = f"{scratch}/feed"
    schema = _feed(spark, []).schema
    _feed(spark, [(1, "insert", "A", 1.0), (1, "insert", "B", 2.0), (2, "insert", "C", 3.0)]).write.parquet(f"{feed}/a")
    _feed(
        spark,
        [(3, "update_preimage", "A", 1.0), (3, "update_postimage", "A", 1.5), (3, "insert", "D", 4.0), (4, "delete", "B", None)],
    ).write.parquet(f"{feed}/b")
    kept = run_append_only(spark, feed, f"{scratch}/out", f"{scratch}/cp/append", schema)
    assert sorted(r.product_id for r in kept.collect()) == ["A", "B", "C"]
    current = {r.product_id: (r.price, r.last_version) for r in run_apply_changes(spark, feed, f"{scratch}/cp/apply", schema, wh).collect()}
    assert current == {"A": (1.5, 3), "C": (3.0, 2), "D": (4.0, 3)}
    # Replaying an old commit in a new file does not bring back a deleted product.
    _feed(spark, [(1, "insert", "B", 2.0)]).write.parquet(f"{feed}/replay")
    again = {r.product_id for r in run_apply_changes(spark, feed, f"{scratch}/cp/apply", schema, wh).collect()}
    assert again == {"A", "C", "D"}


def test_daily_totals_update_past_days_when_late_rows_land(spark, scratch):
    wh = Warehouse(spark, scratch, "_totals")
    wh.create_namespaces()
    landing = f"{scratch}/landing"
    _orders(spark, 3, 0, dt.datetime(2024, 1, 6)).write.parquet(f"{landing}/orders/a")
    load_bronze(spark, "orders", landing, wh)
    bronze = wh.path("bronze", "orders")
    first = {r.order_day: r.rows for r in run_daily_totals(spark, bronze, f"{scratch}/cp/totals", wh).collect()}
    assert first == {dt.date(2024, 1, 5): 3}
    _orders(spark, 2, 3, dt.datetime(2025, 3, 1)).write.parquet(f"{landing}/orders/b")
    load_bronze(spark, "orders", landing, wh)
    totals = run_daily_totals(spark, bronze, f"{scratch}/cp/totals", wh)
    assert {r.order_day: (r.rows, r.amount) for r in totals.collect()} == {dt.date(2024, 1, 5): (5, 50.0)}
    assert totals.where(F.col("rows") > 0).count() == 1


def test_drifting_folder_is_typed_and_rescued(spark, scratch):
    from pyspark.sql import types as T

    from goldleaf.sources.ingest import ingest_drifting

    landing = f"{scratch}/landing"
    spark.createDataFrame([("a", "3"), ("b", "x")], "id string, qty string").write.parquet(f"{landing}/m1")
    spark.createDataFrame([("c", 4.0), ("d", 2.5)], "id string, qty double").write.parquet(f"{landing}/m2")
    spark.createDataFrame([("e", 5, "web")], "id string, qty int, channel string").write.parquet(f"{landing}/m3")
    expected = T.StructType([T.StructField("id", T.StringType()), T.StructField("qty", T.IntegerType())])
    out = ingest_drifting(spark, landing, f"{scratch}/bronze", f"{scratch}/cp", expected)
    got = {r.id: (r.qty, r._rescued_data) for r in out.collect()}
    assert got == {
        "a": (3, None),
        "b": (None, '{"qty":"x"}'),
        "c": (4, None),
        "d": (None, '{"qty":2.5}'),
        "e": (5, '{"channel":"web"}'),
    }
    again = ingest_drifting(spark, landing, f"{scratch}/bronze", f"{scratch}/cp", expected)
    assert again.count() == 5


def test_partitioned_upsert_rewrites_only_touched_partitions(spark, scratch):
    from goldleaf.plans.gold import upsert_partitioned
    from goldleaf.sources.tables import table_location

    wh = Warehouse(spark, scratch)
    wh.create_namespaces()
    schema = "order_id string, amount double, year int"
    first = spark.createDataFrame([("a", 1.0, 2020), ("b", 2.0, 2021), ("c", 3.0, None), ("d", 4.0, 2022)], schema)
    upsert_partitioned(wh, "gold.t_parts", first, ["order_id"], "year")

    def locations():
        rows = spark.sql("SHOW PARTITIONS gold.t_parts").collect()
        out = {}
        for r in rows:
            spec = r[0]
            value = spec.split("=", 1)[1]
            where = "year IS NULL" if value == "__HIVE_DEFAULT_PARTITION__" else f"year = {value}"
            files = spark.table("gold.t_parts").where(where).inputFiles()
            out[spec] = sorted({f.rsplit("/", 2)[0] for f in files})
        return out

    before = locations()
    # b moves from 2021 to 2023 (2021 becomes empty), c is corrected, e is new.
    batch = spark.createDataFrame([("b", 20.0, 2023), ("c", 30.0, None), ("e", 5.0, 2020)], schema)
    upsert_partitioned(wh, "gold.t_parts", batch, ["order_id"], "year")
    got = sorted((r.order_id, r.amount, r.year) for r in spark.table("gold.t_parts").collect())
    assert got == [("a", 1.0, 2020), ("b", 20.0, 2023), ("c", 30.0, None), ("d", 4.0, 2022), ("e", 5.0, 2020)]
    after = locations()
    assert "year=2021" not in after
    assert after["year=2022"] == before["year=2022"]
    assert after["year=2020"] != before["year=2020"]
    assert table_location(spark, "gold.t_parts") is not None
    upsert_partitioned(wh, "gold.t_parts", batch, ["order_id"], "year")
    again = sorted((r.order_id, r.amount, r.year) for r in spark.table("gold.t_parts").collect())
    assert again == got


def test_managed_table_of_the_same_name_is_left_alone(spark, scratch):
    from goldleaf.sources.tables import register_external

    spark.sql(f"CREATE SCHEMA IF NOT EXISTS guarded LOCATION '{scratch}/guarded'")
    spark.sql("DROP TABLE IF EXISTS guarded.kept")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("guarded.kept")
    try:
        register_external(spark, "guarded.kept", f"{scratch}/elsewhere")
    except ValueError:
        pass
    else:
        raise AssertionError("re-pointed a managed table")
    assert spark.table("guarded.kept").count() == 1
    spark.sql("DROP TABLE guarded.kept")


def test_command_line_writes_a_query_result(spark, data_dir, scratch):
    from goldleaf.__main__ import main

    out = f"{scratch}/revenue"
    main(["query", "plans.reports.revenue_by_year", str(data_dir / "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("year").distinct().count() > 0
