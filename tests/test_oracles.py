"""Each library query against its expected-result SQL, on the smallest scale and on the odd tables."""

import pytest

from goldleaf.plans import checks, corrections, estimates, history, pipeline, reports, restatements, retention, segments, silver, star
from goldleaf.plans import gold
from goldleaf.functions.sql_functions import register_upper
from goldleaf.plans.oracles import oracle_sql, with_curated_tables
from support import assert_same_rows, duck_frame

LIBRARY_QUERIES = {
    **{n: getattr(reports, n) for n in [
        "revenue_by_year", "revenue_by_category_year", "top_products_per_year", "top_customers_per_year",
        "revenue_by_customer_domain", "orders_by_customer_state", "customer_lifetime_summary",
        "monthly_order_trend", "brand_revenue_share", "repeat_customer_rate", "category_revenue_yoy",
        "new_customers_per_month", "customer_cohort_retention", "customer_order_history", "category_price_summary", "orders_year_ranks",
        "orders_dense_rank", "orders_rank", "orders_row_number", "customers_per_domain", "customers_of_domain",
        "first_ten_customers", "customer_global_numbering", "dedupe_customers_by_id", "customers_per_normalized_domain",
        "assign_surrogate_keys", "customer_email_issues",
    ]},
    **{n: getattr(silver, n) for n in ["silver_orders", "silver_customers", "silver_products", "silver_regions"]},
    "dim_customers": gold.dim_customers,
    "upsert_order_corrections": corrections.upsert_order_corrections,
    "register_layer_tables": pipeline.register_layer_tables,
    "product_rule_failures": star.product_rule_failures,
    "products_stage_stream": star.products_stage_stream,
    "products_stage_rule_log": star.products_stage_rule_log,
    "remove_old_table_versions": retention.remove_old_table_versions,
    "customer_rfm_scores": segments.customer_rfm_scores,
    "customer_region_revenue": segments.customer_region_revenue,
    "monthly_revenue_restatements": restatements.monthly_revenue_restatements,
    "gold_key_checks": checks.gold_key_checks,
    "gold_row_counts": star.gold_row_counts,
    "fact_null_key_counts": star.fact_null_key_counts,
    **{n: getattr(history, n) for n in [
        "orders_by_state_at_order_time", "products_as_of", "fact_point_in_time_prices",
        "product_price_changes", "customer_load_changes", "late_product_changes",
    ]},
    **{n: getattr(checks, n) for n in [
        "rescue_order_values", "rescued_columns_per_day", "unparseable_order_dates", "orders_per_landing_file", "duplicate_landed_orders",
        "late_arriving_orders", "order_quarantine", "landing_volume_per_day", "orphan_orders",
        "customers_without_orders", "products_never_ordered", "fact_reconciliation",
    ]},
}


def test_approximate_queries_within_bounds(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    exact = duck_frame(
        with_curated_tables(
            "SELECT year, count(DISTINCT customer_id) AS buyers FROM silver_orders"
            " WHERE year IS NOT NULL AND customer_id IS NOT NULL GROUP BY year"
        ),
        tables,
    )
    approx = estimates.approx_distinct_customers_per_year(spark, tables).toPandas()
    merged = exact.merge(approx, on="year")
    assert len(merged) == len(exact) == len(approx)
    assert ((merged.approx_buyers - merged.buyers).abs() <= 0.05 * merged.buyers).all()


def test_approximate_quantiles_lie_near_their_ranks(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    amounts = duck_frame(with_curated_tables("SELECT year, total_amount FROM silver_orders WHERE year IS NOT NULL AND total_amount IS NOT NULL"), tables)
    found = estimates.approx_amount_quantiles_per_year(spark, tables).toPandas()
    assert set(found.year) == set(amounts.year) and found.year.is_unique
    for row in found.itertuples():
        of_year = amounts.total_amount[amounts.year == row.year]
        assert row.n == len(of_year)
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            # An amount that occurs more than once has all ranks from the first to the last.
            first, last = (of_year < value).sum() + 1, (of_year <= value).sum()
            assert first <= last and first <= (q + 0.01) * row.n + 1 and last >= (q - 0.01) * row.n


def test_top_customers_hold_their_share_of_orders(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    exact = duck_frame(with_curated_tables("SELECT customer_id, count(*) AS n FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY 1"), tables)
    exact, total = dict(zip(exact.customer_id, exact.n, strict=True)), exact.n.sum()
    found = estimates.approx_top_customers(spark, tables).toPandas().set_index("customer_id")
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(found.index)
    for customer, row in found.iterrows():
        assert exact[customer] >= 0.009 * total and abs(row.approx_orders - exact[customer]) <= 0.001 * total
        assert abs(row["share"] - row.approx_orders / total) < 1e-9


def test_equal_yearly_sums_are_ordered_by_id(spark):
    # 0.1 + 0.2 is a little more than 0.3 in doubles.
    rows = [(2024, "b", 0.1), (2024, "b", 0.2), (2024, "a", 0.3), (2024, "c", 0.31)]
    top = reports.top_per_year(spark.createDataFrame(rows, "year int, product_id string, total_amount double"), "product_id", "revenue")
    assert [r.product_id for r in top.orderBy("rank").collect()] == ["c", "a", "b"]


def test_brand_upper_uses_full_unicode_case_mapping(spark, data_dir):
    out = reports.brand_upper(spark, str(data_dir / "odd")).toPandas()
    expected = out.brand.map(lambda b: b.upper() if isinstance(b, str) else None)
    assert (out.brand_upper.fillna("\0") == expected.fillna("\0")).all()
    sample = spark.createDataFrame([("Straße Werk",), (None,)], "brand string")
    fn = register_upper(spark)
    assert [r[0] for r in sample.selectExpr(f"{fn}(brand)").collect()] == ["STRASSE WERK", None]


def test_customers_per_normalized_domain_by_brute_force(spark, data_dir):
    tables = data_dir / "odd"
    dim = duck_frame(oracle_sql("dim_customers"), tables)

    def domain(email):
        if not isinstance(email, str):
            return None
        parts = email.strip(" \t\n\r\f\v").lower().split("@")
        return parts[1] if len(parts) > 1 and parts[1] != "" else None

    expected = dim.email.map(domain).value_counts(dropna=False)
    got = reports.customers_per_normalized_domain(spark, str(tables)).toPandas()
    got_counts = {d if isinstance(d, str) else None: n for d, n in zip(got.domain, got.customers)}
    want = {d if isinstance(d, str) else None: int(n) for d, n in expected.items()}
    assert got_counts == want
    assert sum(got_counts.values()) == len(dim)


def _without(frame, cols):
    return frame.drop(columns=[c for c in cols if c in frame.columns])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimensions_and_fact_match_expected_sql_apart_from_open_key_values(spark, data_dir, folder):
    tables = data_dir / folder
    star_tables = star.build_star(spark, str(tables), streaming=True)
    versions = duck_frame(with_curated_tables("SELECT * FROM product_versions"), tables)
    dim_p = star_tables.dim_products.toPandas()
    assert dim_p.DimProductKey.is_unique and dim_p.DimProductKey.notna().all()
    assert_same_rows(
        _without(dim_p, ["DimProductKey", "RecordStatus"])[list(versions.columns)], versions, label="dim_products"
    )
    assert ((dim_p.RecordStatus == "current") == dim_p.EndDate.isna()).all()
    fact = star_tables.fact.toPandas()
    key_of = {(r.DimProductKey): r.product_id for r in dim_p.itertuples()}
    fact["product_id"] = fact.DimProductKey.map(lambda k: key_of.get(k) if k == k and k is not None else None)
    expected = duck_frame(
        with_curated_tables(
            """SELECT o.order_id, o.order_date, o.year, o.quantity, o.total_amount, c.DimCustomerKey,
                    CAST(round(p.price, 2) AS DECIMAL(18,2)) AS UnitPrice,
                    CAST(CAST(round(p.price, 2) AS DECIMAL(18,2)) * o.quantity AS DECIMAL(18,2)) AS ExtendedAmount,
                    p.product_id
             FROM silver_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
             LEFT JOIN current_products p ON o.product_id = p.product_id"""
        ),
        tables,
    )
    assert_same_rows(fact[list(expected.columns)], expected, label="fact_orders")


def test_column_null_profile_by_brute_force(spark, data_dir):
    import pandas as pd

    tables = data_dir / "odd"
    got = checks.column_null_profile(spark, str(tables)).toPandas()
    got = {(r.table_name, r.column_name): (r.total_rows, r.null_rows, r.blank_rows, r.distinct_values) for r in got.itertuples()}
    want = {}
    for table in checks.PROFILED_TABLES:
        frame = pd.read_parquet(tables / f"{table}.parquet")
        for col in frame.columns:
            s = frame[col]
            text = s.dtype == object and s.map(lambda v: v is None or isinstance(v, str)).all()
            blanks = int(s.map(lambda v: isinstance(v, str) and v.strip(" \t\n\r") == "").sum()) if text else 0
            want[(table, col)] = (len(s), int(s.isna().sum()), blanks, int(s.dropna().nunique()))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_history_matches_expected_sql_apart_from_keys(spark, data_dir, folder):
    tables = data_dir / folder
    expected = duck_frame(
        with_curated_tables(
            """SELECT customer_id, email, city, state, domains, full_name, EffectiveDate,
                      lead(EffectiveDate) OVER (PARTITION BY customer_id ORDER BY EffectiveDate) AS EndDate
               FROM (SELECT *, CAST(load_day AS TIMESTAMP) AS EffectiveDate,
                            (lag(load_day) OVER w IS NULL OR lag(email) OVER w IS DISTINCT FROM email
                             OR lag(city) OVER w IS DISTINCT FROM city OR lag(state) OVER w IS DISTINCT FROM state
                             OR lag(domains) OVER w IS DISTINCT FROM domains
                             OR lag(full_name) OVER w IS DISTINCT FROM full_name) AS is_version
                     FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, load_day
                             ORDER BY email ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
                                      domains ASC NULLS LAST, full_name ASC NULLS LAST) AS rn
                           FROM customer_loads) x WHERE rn = 1) s
                     WINDOW w AS (PARTITION BY customer_id ORDER BY load_day)) v
               WHERE is_version"""
        ),
        tables,
    )
    got = history.dim_customers_history(spark, str(tables)).toPandas()
    assert got.DimCustomerKey.is_unique
    assert ((got.RecordStatus == "current") == got.EndDate.isna()).all()
    assert (got.groupby("customer_id").RecordStatus.apply(lambda s: (s == "current").sum()) == 1).all()
    assert_same_rows(got[list(expected.columns)], expected, label="customer history")
