"""Placeholders, table ownership, table states, and schema changes in the ordinary load, on small tables made up here."""

import datetime as dt
import json
from pathlib import Path

import pytest

from goldleaf.plans import gold, placeholders, silver, star
from goldleaf.plans.oracles import with_curated_tables
from goldleaf.sources.ingest import load_bronze, read_bronze, schema_drift_report
from goldleaf.sources.tables import Warehouse
from support import assert_same_rows, duck_frame

ORDER = "order_id string, customer_id string, product_id string, order_date string, {}, total_amount double, source_file string, landed_at timestamp"
LANDED = dt.datetime(2024, 1, 6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_order_has_members_and_known_ones_keep_their_keys(spark, data_dir, folder):
    tables = str(data_dir / folder)
    found = placeholders.enforce_fact_keys(spark, tables).toPandas()
    expected = duck_frame(
        with_curated_tables(
            """SELECT o.order_id, CASE WHEN c.customer_id IS NOT NULL THEN c.DimCustomerKey END AS known_key, o.customer_id, o.product_id,
            c.customer_id IS NULL AS customer_placeholder, p.product_id IS NULL AS product_placeholder
            FROM silver_orders o LEFT JOIN dim_customers c ON c.customer_id = o.customer_id LEFT JOIN current_products p ON p.product_id = o.product_id"""
        ),
        tables,
    )
    assert found.DimCustomerKey.notna().all() and found.DimProductKey.notna().all()
    for key, natural in (("DimCustomerKey", "customer_id"), ("DimProductKey", "product_id")):
        pairs = found[[key, natural]].drop_duplicates()
        assert len(pairs) == pairs[key].nunique() == pairs[natural].nunique(dropna=False)
    found["known_key"] = found.DimCustomerKey.astype(float).where(~found.customer_placeholder)
    assert_same_rows(found[list(expected.columns)], expected, label=folder)


def test_a_late_customer_and_product_take_over_the_placeholders_keys(spark, scratch):
    wh = Warehouse(spark, scratch, "_late_members")
    customers = lambda *ids: spark.createDataFrame([(i, "a@b.c", "x", "y", "b.c", "n", LANDED) for i in ids], "customer_id string, email string, city string, state string, domains string, full_name string, landed_at timestamp")
    products = lambda *ids: spark.createDataFrame([(i, "n", "c", "b", 2.0, LANDED, 1.8) for i in ids], "product_id string, product_name string, category string, brand string, price double, updated_at timestamp, discounted_price double")
    orders = spark.createDataFrame([("o1", "C1", "P1"), ("o2", "C2", "P2"), ("o3", None, None)], "order_id string, customer_id string, product_id string")
    orders = orders.selectExpr("*", "timestamp'2024-01-05' AS order_date", "2 AS quantity", "5D AS total_amount", "2024 AS year")

    def build(*known):
        dim_c = gold.build_dim_customers(wh, customers(*(f"C{i}" for i in known)))
        dim_p = wh.publish(gold.DIM_PRODUCTS, gold.dim_products_apply(products(*(f"P{i}" for i in known)), wh.snapshot(gold.DIM_PRODUCTS)))
        fact = gold.build_fact_orders(wh, gold.fact_orders_frame(orders, dim_c, dim_p))
        done = placeholders.complete_keys(star.Star(wh, orders, dim_c, dim_p, fact))
        counts = done.dim_customers.count(), gold.current_products(done.dim_products).count()
        return {r.order_id: (r.DimCustomerKey, r.DimProductKey, r.UnitPrice) for r in done.fact.collect()}, counts

    first, counts = build(1)
    assert counts == (3, 3) and first["o2"][2] is None
    again, counts = build(1)
    assert again["o2"][0] == first["o2"][0] and counts == (3, 3)
    late, counts = build(1, 2)
    assert {k: v[:1] for k, v in late.items()} == {k: v[:1] for k, v in again.items()} and late["o2"][1] == again["o2"][1]
    assert counts == (3, 3) and late["o2"][2] == 2
    assert wh.current(gold.DIM_CUSTOMERS).where("customer_id = 'C2'").first().create_date is not None


def test_completing_keys_resolves_only_orders_that_lack_one(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch, "_few_orders")
    wh.create_namespaces()
    orders = spark.createDataFrame([("o1", "C1", "P1"), ("o2", "C2", "P1"), ("o3", "C1", None)], "order_id string, customer_id string, product_id string")
    orders = orders.selectExpr("*", "timestamp'2024-01-05' AS order_date", "2 AS quantity", "5D AS total_amount", "2024 AS year")
    text = "email string, city string, state string, domains string, full_name string"
    dim_c = wh.publish(gold.DIM_CUSTOMERS, spark.createDataFrame([("C1", *"abcde", 1, LANDED, LANDED)], f"customer_id string, {text}, DimCustomerKey long, update_date timestamp, create_date timestamp"))
    dim_p = spark.createDataFrame([(1, "P1", 2.0, LANDED, "current")], "DimProductKey long, product_id string, price double, EffectiveDate timestamp, RecordStatus string")
    dim_p = wh.publish(gold.DIM_PRODUCTS, dim_p)
    fact = gold.build_fact_orders(wh, gold.fact_orders_frame(orders, dim_c, dim_p))
    resolved, frame = [], gold.fact_orders_frame
    monkeypatch.setattr(gold, "fact_orders_frame", lambda some, *dims: resolved.extend(r.order_id for r in some.collect()) or frame(some, *dims))
    done = placeholders.complete_keys(star.Star(wh, orders, dim_c, dim_p, fact))
    assert sorted(resolved) == ["o2", "o3"]
    assert sorted((r.order_id, r.DimCustomerKey, r.DimProductKey) for r in done.fact.collect()) == [("o1", 1, 1), ("o2", 2, 1), ("o3", 1, 2)]


def test_a_name_of_another_warehouse_is_refused(spark, scratch):
    rows = spark.createDataFrame([(1,)], "x int")
    first, second = Warehouse(spark, f"{scratch}/a", "_shared"), Warehouse(spark, f"{scratch}/b", "_shared")
    first.create_namespaces()
    first.publish("gold.kept", rows)
    first.overwrite(rows, "silver", "kept", register_as="silver.kept")
    for use in (lambda: second.current("gold.kept"), lambda: second.publish("gold.kept", rows), lambda: second.overwrite(rows, "silver", "kept", register_as="silver.kept"), lambda: second.publish_partitions("gold.kept", rows, "x")):
        with pytest.raises(ValueError, match="another warehouse"):
            use()
    assert first.current("gold.kept").count() == 1


def test_old_states_go_and_files_of_others_stay(spark, scratch):
    wh = Warehouse(spark, scratch, "_states")
    wh.create_namespaces()
    for i in range(4):
        wh.publish("gold.t", spark.range(i))
    folders = [Path(folder) for folder, _ in wh.states["gold.t"]]
    (folders[0] / "notes.txt").write_text("made by someone else")
    assert wh.remove_old_versions("gold.t", keep=2) == 2
    assert [v.count() for v in wh.versions("gold.t")] == [3, 2] and wh.current("gold.t").count() == 3
    assert [p.name for p in folders[0].iterdir()] == ["notes.txt"] and not folders[1].exists()
    assert wh.remove_old_versions("gold.t", keep=2) == 0
    assert [Path(f.replace("file:", "")) for f in Warehouse(spark, scratch, "_states").leftover_states("gold.t")] == [folders[0], folders[2]]


def test_new_columns_and_changed_types_lose_no_value_in_the_ordinary_load(spark, scratch):
    wh, landing = Warehouse(spark, f"{scratch}/lake"), f"{scratch}/landing"
    land = lambda name, kind, *rows: spark.createDataFrame([("o", "c", "p", "2024-01-05", *r[:1], 1.0, name, LANDED, *r[1:]) for r in rows], ORDER.format(f"quantity {kind}") + (", channel string" if len(rows[0]) > 1 else "")).write.parquet(f"{landing}/orders/{name}")
    land("a", "int", (3,))
    load_bronze(spark, "orders", landing, wh)
    land("b", "double", (4.0,), (2.5,))
    land("c", "string", ("5", "web"), ("many", None))
    load_bronze(spark, "orders", landing, wh)
    bronze = load_bronze(spark, "orders", landing, wh)
    rows = [(r.source_file, r.quantity, json.loads(r._rescued_data or "{}")) for r in bronze.collect()]
    assert sorted(rows, key=repr) == sorted([("a", 3, {}), ("b", 4, {}), ("b", None, {"quantity": 2.5}), ("c", 5, {"channel": "web"}), ("c", None, {"quantity": "many"})], key=repr)
    report = schema_drift_report(read_bronze(spark, wh, "orders", everything=True)).collect()
    assert sorted(map(tuple, report)) == [("a", "", "", 1, 0), ("b", "quantity", "", 2, 1), ("c", "quantity", "channel", 2, 2)]


def test_a_run_that_was_left_out_is_made_up_for(spark, scratch):
    """Silver is rewritten twice before the stage runs again: it still takes each row once."""
    wh = Warehouse(spark, scratch, "_missed")
    rows = [(None if i == 2 else f"P{i}", "n", "c", "b", 1.0, LANDED, 0.9, i) for i in range(4)]
    schema = ", ".join(f"{c} string" for c in silver.PRODUCTS_COLUMNS[:4]) + ", price double, updated_at timestamp, discounted_price double, seen int"
    for last, runs in ((0, True), (1, False), (3, True), (3, True)):
        silver.publish_silver(wh, "products", spark.createDataFrame(rows[: last + 1], schema))
        if runs:
            counts = star.stage_products(spark, wh, "seen")
    assert counts == {"rule 1": 0, "rule 2": 0, "total_rows": 0}
    assert sorted(r.product_id for r in wh.current(gold.PRODUCTS_STAGE).collect()) == ["P0", "P1", "P3"]
