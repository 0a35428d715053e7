"""Sales reports over the curated orders and the dimensions.

Every report is one lazy plan from the raw tables: bronze typing, silver
cleansing and the dimension logic are the same functions the jobs use, so a
report equals the same query over the published tables.  Aggregations are
partial (combined map-side before the shuffle); ranked top lists use
``row_number() <= k``, which Spark cuts per partition before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions.columns import email_issue, month_start, normalized_domain, utc_day
from goldleaf.functions.sql_functions import register_upper
from goldleaf.operators.dedupe import asc_last, desc_last, keep_first
from goldleaf.operators.keys import assign_new_keys, number_rows
from goldleaf.operators.ranking import positions_in_groups, rank_in_groups
from goldleaf.operators.scd import CURRENT, latest_per_key
from goldleaf.plans import gold, silver
from goldleaf.session import checkpoint_root
from goldleaf.sources.landing import read_raw

TOP_K = 10


# Shared inputs -----------------------------------------------------------------

def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.curated_orders(spark, source_dir)


def customer_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension customers (latest attributes per customer) without computing keys."""
    changes = gold.customer_loads(silver.curated_customers(spark, source_dir))
    return latest_per_key(changes, "customer_id", gold.CUSTOMER_ATTRS, "run_ts").select(
        "customer_id", *gold.CUSTOMER_ATTRS
    )


def product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All product versions (validated, deduplicated) without computing keys."""
    stage = gold.product_stage_frame(silver.curated_products(spark, source_dir))
    return gold.product_versions(stage)


def current_product_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_versions(spark, source_dir).where(F.col("RecordStatus") == CURRENT)


def _with_product(orders_df: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    p = products.select(F.col("product_id").alias("__pid"), *cols)
    return orders_df.join(p, orders_df["product_id"] == p["__pid"], "left").drop("__pid")


def _with_customer(orders_df: DataFrame, customers: DataFrame, cols: list[str]) -> DataFrame:
    c = customers.select(F.col("customer_id").alias("__cid"), *cols)
    return orders_df.join(c, orders_df["customer_id"] == c["__cid"], "left")


# Yearly revenue ------------------------------------------------------------------

def revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, amounts and distinct buyers per order year."""
    o = orders(spark, source_dir).where(F.col("year").isNotNull())
    return o.groupBy("year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("total_amount").alias("orders_with_amount"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_amount"),
        F.count_distinct("customer_id").alias("buyers"),
    )


def revenue_by_category_year_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    o = orders(spark, source_dir).where(F.col("year").isNotNull())
    o = _with_product(o, current_product_attributes(spark, source_dir), ["category"])
    return o.groupBy("year", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )


def revenue_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and revenue per current product category and year."""
    return revenue_by_category_year_frame(spark, source_dir)


def category_revenue_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue growth of each category against the previous year."""
    cur = revenue_by_category_year_frame(spark, source_dir).select("year", "category", "revenue")
    prev = cur.select(
        (F.col("year") + 1).alias("__year"), F.col("category").alias("__cat"), F.col("revenue").alias("prev_revenue")
    )
    j = cur.join(prev, (cur["year"] == prev["__year"]) & cur["category"].eqNullSafe(prev["__cat"]), "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0) & F.col("revenue").isNotNull(),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return j.select("year", "category", "revenue", "prev_revenue", growth.alias("growth"))


def top_per_year(o: DataFrame, entity: str, measure: str) -> DataFrame:
    """Each year's ten highest sums of amounts.

    Equal sums are ordered by id.  They are compared rounded, since sums of
    doubles differ in their last digits with the order of the rows.
    """
    totals = (
        o.where(F.col("year").isNotNull() & F.col(entity).isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("year", entity)
        .agg(F.sum("total_amount").alias(measure), F.count(F.lit(1)).alias("orders"))
    )
    w = Window.partitionBy("year").orderBy(F.round(measure, 4).desc(), F.col(entity).asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_K)
        .select("year", "rank", entity, measure, "orders")
    )


def top_products_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each year."""
    return top_per_year(orders(spark, source_dir), "product_id", "revenue")


def top_customers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest spend in each year."""
    return top_per_year(orders(spark, source_dir), "customer_id", "spend")


def revenue_by_customer_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, matched buyers and revenue per customer e-mail domain."""
    o = _with_customer(orders(spark, source_dir), customer_attributes(spark, source_dir), ["domains"])
    return o.groupBy("domains").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("__cid").alias("buyers"),
        F.sum("total_amount").alias("revenue"),
    )


def orders_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per customer's latest state and order year."""
    o = orders(spark, source_dir).where(F.col("year").isNotNull())
    o = _with_customer(o, customer_attributes(spark, source_dir), ["state"])
    return o.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ordering customer: orders, spend, average, first and last order, and whether known."""
    o = orders(spark, source_dir).where(F.col("customer_id").isNotNull())
    per = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("spend"),
        F.avg("total_amount").alias("avg_amount"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    known = customer_attributes(spark, source_dir).select(F.col("customer_id").alias("__cid"))
    return per.join(known, per["customer_id"] == known["__cid"], "left").select(
        "customer_id", "orders", "spend", "avg_amount", "first_order", "last_order",
        F.col("__cid").isNotNull().alias("known"),
    )


def monthly_order_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and revenue with the previous month's revenue and a running total.

    The running window runs over the monthly aggregate, one row per month of
    the order span, so its single partition stays small as data grows.
    """
    o = orders(spark, source_dir).where(F.col("order_date").isNotNull())
    monthly = o.groupBy(month_start(F.to_date(F.col("order_date"))).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")
    )
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue").over(w)
    return monthly.select(
        "month",
        "orders",
        "revenue",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_rev).alias("prev_revenue"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_revenue"),
    )


def brand_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current brand's share of its year's revenue."""
    o = orders(spark, source_dir).where(F.col("year").isNotNull() & F.col("total_amount").isNotNull())
    o = _with_product(o, current_product_attributes(spark, source_dir), ["brand"])
    per = o.groupBy("year", "brand").agg(F.sum("total_amount").alias("revenue"))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per.select("year", "brand", "revenue", (F.col("revenue") / year_total).alias("share"))


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: buyers, buyers with two or more orders, and their share."""
    o = orders(spark, source_dir).where(F.col("year").isNotNull() & F.col("customer_id").isNotNull())
    per = o.groupBy("year", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("year").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers")
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def new_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of their first order, with the running total."""
    o = orders(spark, source_dir).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = o.groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
    monthly = first.groupBy(month_start(F.to_date("first_order")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_customers", F.sum("new_customers").over(w))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order-month cohort that orders again N months later.

    Per customer, the cohort is the month of the first order.  One row per
    (cohort month, months since): active customers that month, cohort size
    and their ratio.  Distinct (customer, month) pairs are formed before the
    cohort join, so a customer with very many orders adds one row per month.
    """
    o = orders(spark, source_dir).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = o.select("customer_id", month_start(F.to_date("order_date")).alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_order_history(spark: SparkSession, source_dir: str, customer_id: str = "C000000000042") -> DataFrame:
    """Every curated order of one customer with its current product's details."""
    o = orders(spark, source_dir).where(F.col("customer_id") == F.lit(customer_id))
    o = _with_product(o, current_product_attributes(spark, source_dir), ["product_name", "category", "brand"])
    return o.select("order_id", "order_date", "quantity", "total_amount", "product_name", "category", "brand")


def category_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product count and price spread per category."""
    p = current_product_attributes(spark, source_dir)
    return p.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.count_if(F.col("price") <= 0).alias("non_positive"),
    )


# Ranking within years ----------------------------------------------------------------

def _year_window():
    """Orders by amount, descending with NULL amounts last, within their year."""
    return Window.partitionBy("year").orderBy(F.col("total_amount").desc_nulls_last())


def _stored_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated orders, kept once: ranking reads them to count and again to join."""
    checkpoint_root(spark)
    return orders(spark, source_dir).checkpoint()


def orders_year_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank, rank and position of each order by amount within its year."""
    placed = positions_in_groups(orders(spark, source_dir), "year", "total_amount", "order_id", "row_flag")
    ranked = rank_in_groups(placed, "year", "total_amount", dense="flag", rank="rank_flag")
    return ranked.select("order_id", "year", "total_amount", "flag", "rank_flag", "row_flag")


def orders_dense_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders with ``flag`` = dense rank by amount within the year."""
    ranked = rank_in_groups(_stored_orders(spark, source_dir), "year", "total_amount", dense="flag", rank=None)
    return ranked.select(*silver.ORDERS_COLUMNS, "flag")


def orders_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders with ``flag`` = rank (with gaps) by amount within the year."""
    ranked = rank_in_groups(_stored_orders(spark, source_dir), "year", "total_amount", dense=None, rank="flag")
    return ranked.select(*silver.ORDERS_COLUMNS, "flag")


def orders_row_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders with ``flag`` = position by amount within the year, ties by order id."""
    placed = positions_in_groups(orders(spark, source_dir), "year", "total_amount", "order_id", "flag")
    return placed.select(*silver.ORDERS_COLUMNS, "flag")


# Customers --------------------------------------------------------------------------

def customers_per_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows per e-mail domain, largest first."""
    c = silver.curated_customers(spark, source_dir)
    return (
        c.groupBy("domains")
        .agg(F.count("customer_id").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), F.col("domains").asc_nulls_last())
    )


def customers_of_domain(spark: SparkSession, source_dir: str, domain: str = "mailbox.example") -> DataFrame:
    """Silver customer rows whose e-mail domain equals ``domain`` exactly."""
    return silver.curated_customers(spark, source_dir).where(F.col("domains") == F.lit(domain))


def customers_per_normalized_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension customers per trimmed, lower-cased e-mail domain."""
    c = customer_attributes(spark, source_dir)
    return c.groupBy(normalized_domain(F.col("email")).alias("domain")).agg(F.count(F.lit(1)).alias("customers"))


def first_ten_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten deduplicated customers with the smallest ids."""
    c = silver.curated_customers(spark, source_dir)
    one = keep_first(c, ["customer_id"], asc_last("email", "city", "state", "domains", "full_name", "landed_at"))
    return one.orderBy("customer_id").limit(TOP_K)


def customer_global_numbering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions 1..n of all distinct customer ids in binary text order."""
    ids = read_raw(spark, source_dir, "raw_customers").select("customer_id").distinct()
    return number_rows(ids, [F.col("customer_id").asc_nulls_first()], name="position")


def dedupe_customers_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw customer row per id: latest delivery first, then a fixed tie-break."""
    raw = read_raw(spark, source_dir, "raw_customers")
    order = [*desc_last("landed_at"), *asc_last("first_name", "last_name", "email", "city", "state", "source_file")]
    return keep_first(raw, ["customer_id"], order)


def assign_surrogate_keys(spark: SparkSession, source_dir: str, cutoff: str = "2022-01-01 00:00:00") -> DataFrame:
    """Keys for customers first landed before a cutoff, then new customers above them."""
    raw = read_raw(spark, source_dir, "raw_customers")
    first = raw.groupBy("customer_id").agg(F.min("landed_at").alias("first_landed"))
    is_old = F.col("first_landed") < F.to_timestamp(F.lit(cutoff))
    by_id = [F.col("customer_id").asc_nulls_first()]
    existing = number_rows(first.where(is_old).select("customer_id"), by_id, name="surrogate_key")
    m = existing.count()
    new = assign_new_keys(first.where(~is_old).select("customer_id"), by_id, "surrogate_key", m)
    return existing.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def customer_email_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows per delivery day and first e-mail problem."""
    raw = read_raw(spark, source_dir, "raw_customers")
    return raw.groupBy(utc_day(F.col("landed_at")).alias("load_day"), email_issue(F.col("email")).alias("issue")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# Products ---------------------------------------------------------------------------

def brand_upper(spark: SparkSession, source_dir: str, view: str = "silver_products_view") -> DataFrame:
    """Each silver product's brand upper-cased through a named SQL function, queried in SQL."""
    fn = register_upper(spark)
    silver.curated_products(spark, source_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT product_id, brand, {fn}(brand) AS brand_upper FROM {view}")
