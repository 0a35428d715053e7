"""Landed data is never lost, and runs never touch each other's tables."""

import os
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from goldleaf.operators.merge import upsert
from goldleaf.plans import gold, pipeline, star
from goldleaf.plans.checks import customers_without_orders, dataset_profile
from goldleaf.plans.corrections import apply_order_batch
from goldleaf.sources.ingest import load_bronze
from goldleaf.sources.tables import Warehouse, table_location

ORDER = ("o1", "c1", "p1", "2024-01-05", "2", 10.0)
COLUMNS = "order_id string, customer_id string, product_id string, order_date string, quantity string, total_amount double"


def land(spark, folder, order_id, age_days):
    frame = spark.createDataFrame([(order_id, *ORDER[1:])], COLUMNS)
    frame = frame.withColumns({"source_file": F.lit(order_id), "landed_at": F.lit("2024-01-06").cast("timestamp")})
    frame.coalesce(1).write.parquet(f"{folder}/orders/{order_id}")
    then = time.time() - age_days * 86400
    for name in os.listdir(f"{folder}/orders/{order_id}"):
        os.utime(f"{folder}/orders/{order_id}/{name}", (then, then))


def test_a_file_with_an_old_date_is_landed_on_a_later_run(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/lake")
    land(spark, f"{scratch}/landing", "new", 0)
    assert load_bronze(spark, "orders", f"{scratch}/landing", wh).count() == 1
    land(spark, f"{scratch}/landing", "old", 30)
    rows = load_bronze(spark, "orders", f"{scratch}/landing", wh).collect()
    assert sorted(r.order_id for r in rows) == ["new", "old"]


def test_the_latest_landing_of_an_order_wins_in_any_order_of_batches(spark, scratch):
    rows = [("o1", "c1", "p1", "2024-01-05", 2, amount, file, day) for amount, file, day in ((10.0, "a", "2024-01-06"), (99.0, "b", "2024-03-01"))]
    bronze = spark.createDataFrame(rows, COLUMNS.replace("quantity string", "quantity int") + ", source_file string, landed_at string")
    bronze = bronze.withColumns({"landed_at": F.col("landed_at").cast("timestamp"), "_rescued_data": F.lit(None).cast("string")})
    wh = Warehouse(spark, f"{scratch}/lake", "_any_order")
    for file in ("b", "a", "b"):
        table = apply_order_batch(wh, bronze.where(F.col("source_file") == file))
        assert [r.total_amount for r in table.collect()] == [99.0]


def test_a_dataset_without_declarations_is_landed_by_name(spark, scratch):
    made = spark.createDataFrame([(1, 0.5), (2, None), (2, 0.5)], "id long, `a.b` double")
    made.write.parquet(f"{scratch}/landing/visits")
    for _ in range(2):
        bronze = load_bronze(spark, "visits", f"{scratch}/landing", Warehouse(spark, f"{scratch}/lake"))
    profile = dataset_profile(bronze.drop("_rescued_data"), "visits").collect()
    assert sorted(map(tuple, profile)) == [("visits", "a.b", 2, 3, 2, 1), ("visits", "id", 1, 3, 3, 2)]


def test_queries_leave_tables_of_other_warehouses_alone(spark, data_dir, scratch):
    own = Warehouse(spark, f"{scratch}/production", "_production")
    built = star.build_star(spark, str(data_dir / "sf0.001"), own)
    before = table_location(spark, own.named(gold.DIM_CUSTOMERS)), built.dim_customers.count()
    held = star.fact_orders(spark, str(data_dir / "sf0.001"))
    n = held.count()
    customers_without_orders(spark, str(data_dir / "odd")).count()
    star.fact_orders(spark, str(data_dir / "odd")).count()
    assert (table_location(spark, own.named(gold.DIM_CUSTOMERS)), own.current(gold.DIM_CUSTOMERS).count()) == before
    assert held.count() == n


def test_a_second_full_run_stages_no_product_twice(spark, data_dir, scratch):
    for name in ("orders", "customers", "products", "regions"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"raw_{name}.parquet")).write.parquet(f"{scratch}/landing/{name}")
    wh = Warehouse.fresh(spark, "twice")
    counts = []
    for _ in range(2):
        pipeline.run_medallion(spark, f"{scratch}/landing", wh)
        counts.append(spark.read.parquet(wh.path("gold", "dimproducts_stage")).count())
    assert counts[0] == counts[1] > 0


def test_an_upsert_refuses_two_source_rows_of_one_key(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(PySparkException, match="duplicate source keys"):
        upsert(target, spark.createDataFrame([(2, "b"), (2, "c")], "k int, v string"), ["k"]).collect()
    rows = upsert(target, spark.createDataFrame([(1, "b"), (None, "c")], "k int, v string"), ["k"]).collect()
    assert sorted(map(tuple, rows), key=repr) == [(1, "b"), (None, "c")]
