"""Physical plans: no per-year windows over order rows, no row-at-a-time Python, pushdown and pruning."""

import re

import pytest

from goldleaf.plans import checks, history, reports, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_ranks_do_not_window_by_year(spark, data_dir):
    from pyspark.sql import functions as F

    per_year = r"windowspecdefinition\(year#\d+,"
    orders = silver.curated_orders(spark, str(data_dir / "sf0.001"))
    windowed = orders.withColumn("r", F.rank().over(reports._year_window()))
    assert re.search(per_year, _plan(windowed))
    assert not re.search(per_year, _plan(reports.orders_year_ranks(spark, str(data_dir / "sf0.001"))))


@pytest.mark.parametrize(
    "query",
    [silver.curated_orders, reports.revenue_by_year, reports.customer_lifetime_summary,
     history.orders_by_state_at_order_time, checks.duplicate_landed_orders, reports.brand_upper],
)
def test_no_python_evaluation_in_hot_paths(spark, data_dir, query):
    plan = _plan(query(spark, str(data_dir / "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, data_dir):
    plan = _plan(reports.customers_of_domain(spark, str(data_dir / "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source_file" not in scan.split("ReadSchema:")[1]
    products = _plan(reports.category_price_summary(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(product_name)]" in products


def test_orders_are_sorted_in_parts_that_grow_in_number(spark, data_dir, monkeypatch):
    from goldleaf.operators import dedupe

    monkeypatch.setattr(dedupe, "PART_ROWS", 100)
    rows = silver.bronze_rows(spark, str(data_dir / "sf0.001"), "orders").count()
    plan = _plan(silver.curated_orders(spark, str(data_dir / "sf0.001")))
    assert re.search(rf"hashpartitioning\(order_id#\d+, {rows // 100 + 1}\)", plan)
    # Nothing is sorted before rows are dealt out.
    assert "Sort" not in plan[plan.index("Exchange"):]


def test_many_orders_are_dealt_into_larger_parts_rather_than_ever_more(spark, monkeypatch):
    from goldleaf.operators import dedupe

    monkeypatch.setattr(dedupe, "PART_ROWS", 2)
    parts = lambda n: dedupe.dealt_by_key(spark.range(n), "id").rdd.getNumPartitions()
    assert (parts(99), parts(5000)) == (50, 200)


def test_an_upsert_that_changes_nothing_writes_nothing(spark):
    from goldleaf.plans.gold import upsert_partitioned
    from goldleaf.sources.tables import Warehouse

    wh = Warehouse.fresh(spark, "unchanged")
    wh.create_namespaces()
    rows = lambda *r: spark.createDataFrame(r, "id string, a int, b int, year int")
    first = rows(("x", 1, None, 2020), ("y", 2, 2, 2021), ("z", None, None, None))
    apply = lambda batch: upsert_partitioned(wh, "gold.kept", batch, ["id"], "year")
    files = set(apply(first).inputFiles())
    assert set(apply(first).inputFiles()) == files
    # A value that moves to another column is a change, and only its year is written.
    after = apply(rows(("x", None, 1, 2020), ("y", 2, 2, 2021)))
    assert sorted(map(tuple, after.where("id <> 'z'").collect())) == [("x", None, 1, 2020), ("y", 2, 2, 2021)]
    assert len(files & set(after.inputFiles())) == 2 and after.count() == 3


def test_an_upsert_shuffles_only_keys_to_find_duplicates(spark):
    from goldleaf.operators.merge import upsert

    rows = spark.createDataFrame([("x", 1), ("y", 2)], "id string, amount int")
    lines = _plan(upsert(None, rows, ["id"])).splitlines()
    shuffled = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert shuffled and "amount" not in shuffled[0]


def test_the_fact_never_sends_whole_dimensions_to_a_task(spark):
    from goldleaf.plans.gold import fact_orders_frame

    orders = spark.createDataFrame([], "order_id string, customer_id string, product_id string, order_date timestamp, quantity int, total_amount double, year int")
    customers = spark.createDataFrame([("c", 1)], "customer_id string, DimCustomerKey long")
    products = spark.createDataFrame([("p", 1, 2.5, "current")], "product_id string, DimProductKey long, price double, RecordStatus string")
    plan = _plan(fact_orders_frame(orders, customers, products))
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
