"""Ingest audits, data-quality reports and star-schema integrity checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions.columns import month_start, parse_day, utc_day
from goldleaf.operators.quality import column_profile
from goldleaf.operators.scd import CURRENT
from goldleaf.plans import gold, reports, silver
from goldleaf.plans.star import build_star
from goldleaf.sources.landing import RAW_TABLES, RESCUED, read_raw
from goldleaf.sources.tables import Warehouse

PROFILED_TABLES = ["raw_orders", "raw_customers", "raw_products", "raw_regions", "product_changes"]


# Landed orders -----------------------------------------------------------------------

def rescue_order_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order rows whose quantity did not fit INT, with the rescued original text."""
    b = silver.bronze_rows(spark, source_dir, "orders")
    return b.where(F.col(RESCUED).isNotNull()).select("order_id", "source_file", "quantity", RESCUED)


def rescued_columns_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest monitoring: per dataset, landing day and column, rows whose value was rescued."""
    parts = []
    for name in RAW_TABLES:
        b = silver.bronze_rows(spark, source_dir, name).where(F.col(RESCUED).isNotNull())
        parts.append(
            b.select(
                F.lit(name).alias("dataset"),
                utc_day(F.col("landed_at")).alias("landing_day"),
                F.explode(F.json_object_keys(F.col(RESCUED))).alias("column_name"),
            )
        )
    rescued = reduce(DataFrame.unionByName, parts)
    return rescued.groupBy("dataset", "landing_day", "column_name").agg(F.count(F.lit(1)).alias("rows"))


def unparseable_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per distinct order date text that does not name a day."""
    raw = read_raw(spark, source_dir, "raw_orders")
    return raw.where(parse_day(F.col("order_date")).isNull()).groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"))


def orders_per_landing_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed order file: arrival, rows, distinct orders, rescued rows and bad dates."""
    b = silver.bronze_rows(spark, source_dir, "orders")
    return b.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count(RESCUED).alias("rescued_rows"),
        F.count_if(parse_day(F.col("order_date")).isNull()).alias("bad_dates"),
    )


def duplicate_landed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids landed more than once, classed as repeat, re-delivery or correction."""
    raw = read_raw(spark, source_dir, "raw_orders")
    version = F.struct("customer_id", "product_id", "order_date", "quantity", "total_amount")
    per = raw.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(version).alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    kind = (
        F.when(F.col("versions") > 1, "correction").when(F.col("files") > 1, "redelivery").otherwise("repeat")
    )
    return per.where(F.col("landings") >= 2).select(
        "order_id", "landings", "files", "versions", kind.alias("kind"), "first_landed", "last_landed"
    )


def late_arriving_orders(spark: SparkSession, source_dir: str, late_days: int = 30) -> DataFrame:
    """Per order month: orders whose first landing came over 30 days after the order day."""
    raw = read_raw(spark, source_dir, "raw_orders")
    first = raw.groupBy("order_id").agg(F.min("landed_at").alias("first_landed"))
    o = reports.orders(spark, source_dir).where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    j = o.join(first, "order_id")
    late = F.unix_micros("first_landed") - F.unix_micros("order_date") > F.lit(late_days * 86_400_000_000)
    delay = F.datediff(utc_day(F.col("first_landed")), F.to_date("order_date"))
    return j.groupBy(month_start(F.to_date("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).alias("late_orders"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        F.max(F.when(late, delay)).alias("max_delay_days"),
    )


ORDER_CHECKS = ["no_customer", "no_product", "bad_date", "bad_quantity", "bad_amount"]


def order_problems(bronze: DataFrame) -> DataFrame:
    """Bronze orders with ``reasons``: the failed checks joined by ',' (empty when clean)."""
    checks = [
        F.when(F.col("customer_id").isNull(), F.lit("no_customer")),
        F.when(F.col("product_id").isNull(), F.lit("no_product")),
        F.when(parse_day(F.col("order_date")).isNull(), F.lit("bad_date")),
        F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity")),
        F.when(F.col("total_amount").isNull() | (F.col("total_amount") <= 0), F.lit("bad_amount")),
    ]
    return bronze.withColumn("reasons", F.concat_ws(",", *checks))


def split_quarantine(bronze: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Write failing rows to the quarantine folder and clean rows on; return both."""
    marked = order_problems(bronze)
    bad = marked.where(F.col("reasons") != "")
    good = marked.where(F.col("reasons") == "").drop("reasons")
    qdir = warehouse.path("silver", "orders_quarantine")
    cdir = warehouse.path("silver", "orders_clean")
    bad.write.mode("overwrite").parquet(qdir)
    good.write.mode("overwrite").parquet(cdir)
    spark = bronze.sparkSession
    return spark.read.parquet(qdir), spark.read.parquet(cdir)


def order_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed orders failing any check, with their reasons; clean rows pass on unchanged."""
    wh = Warehouse.fresh(spark, "quarantine")
    bad, _ = split_quarantine(silver.bronze_rows(spark, source_dir, "orders"), wh)
    return bad.select("order_id", "source_file", "landed_at", "reasons")


def landing_volume_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and rows landed per UTC day for each dataset."""
    parts = [
        read_raw(spark, source_dir, table).select(F.lit(name).alias("dataset"), "landed_at", "source_file")
        for name, table in RAW_TABLES.items()
    ]
    landed = reduce(DataFrame.unionByName, parts)
    return landed.groupBy("dataset", utc_day(F.col("landed_at")).alias("landing_day")).agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, blank and distinct counts for every column of every raw table."""
    profiles = [column_profile(read_raw(spark, source_dir, t), t) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, profiles)


# Star schema -----------------------------------------------------------------------

def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated orders whose customer or current product is not in the dimensions."""
    o = reports.orders(spark, source_dir)
    cust = reports.customer_attributes(spark, source_dir).select(F.col("customer_id").alias("__cid"))
    prod = reports.current_product_attributes(spark, source_dir).select(F.col("product_id").alias("__pid"))
    j = o.join(cust, o["customer_id"] == cust["__cid"], "left").join(prod, o["product_id"] == prod["__pid"], "left")
    missing_c = F.col("__cid").isNull()
    missing_p = F.col("__pid").isNull()
    return j.where(missing_c | missing_p).select(
        "order_id", "customer_id", "product_id", missing_c.alias("missing_customer"), missing_p.alias("missing_product")
    )


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension customers that no curated order names."""
    wh = Warehouse.fresh(spark, "customers-without-orders")
    dim = gold.build_dim_customers(wh, silver.curated_customers(spark, source_dir))
    ordered = reports.orders(spark, source_dir).select(F.col("customer_id").alias("__cid")).where("__cid IS NOT NULL")
    return dim.join(ordered, dim["customer_id"] == ordered["__cid"], "left_anti").select(
        "customer_id", "DimCustomerKey", "email", "state", "create_date"
    )


def products_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product versions that no curated order refers to."""
    p = reports.current_product_attributes(spark, source_dir)
    ordered = reports.orders(spark, source_dir).select(F.col("product_id").alias("__pid")).where("__pid IS NOT NULL")
    return p.join(ordered, p["product_id"] == ordered["__pid"], "left_anti").select(
        "product_id", "product_name", "category", "brand", "price", "EffectiveDate"
    )


def key_checks(dim_customers: DataFrame, dim_products: DataFrame, fact: DataFrame) -> DataFrame:
    """Violations of each integrity rule of the star schema (0 everywhere when correct)."""
    by_key = F.count(F.lit(1)).over(Window.partitionBy("DimCustomerKey"))
    by_id = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    cust_violations = dim_customers.select(by_key.alias("__nk"), by_id.alias("__ni")).where("__nk > 1 OR __ni > 1")
    prod_key = dim_products.groupBy("DimProductKey").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    one_current = dim_products.groupBy("product_id").agg(
        F.count_if(F.col("RecordStatus") == CURRENT).alias("n")
    ).where("n <> 1")
    w = Window.partitionBy("product_id").orderBy("EffectiveDate")
    gaps = dim_products.withColumn("__next", F.lead("EffectiveDate").over(w)).where(
        (F.col("RecordStatus") != CURRENT) & ~F.col("EndDate").eqNullSafe(F.col("__next"))
    )
    fact_dup = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    known = dim_customers.select(F.col("DimCustomerKey").alias("__k"))
    unknown = fact.where(F.col("DimCustomerKey").isNotNull()).join(
        known, F.col("DimCustomerKey") == F.col("__k"), "left_anti"
    )
    checks = [
        ("customer_key_unique", cust_violations.agg(F.count(F.lit(1)))),
        ("product_key_unique", prod_key.agg(F.sum("n"))),
        ("one_current_version", one_current.agg(F.count(F.lit(1)))),
        ("history_contiguous", gaps.agg(F.count(F.lit(1)))),
        ("fact_order_unique", fact_dup.agg(F.sum("n"))),
        ("fact_customer_key_known", unknown.agg(F.count(F.lit(1)))),
    ]
    rows = [
        df.select(F.lit(name).alias("check_name"), F.coalesce(F.col(df.columns[0]), F.lit(0)).cast("long").alias("violations"))
        for name, df in checks
    ]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("violations") == 0)


def gold_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unique keys, one current version per product, gap-free history, known fact keys."""
    star = build_star(spark, source_dir)
    return key_checks(star.dim_customers, star.dim_products, star.fact)


def exact_sum(col: str):
    """Sum of doubles carried out in decimal, so it does not depend on row order."""
    return F.sum(F.col(col).cast("decimal(38,10)")).cast("double")


def reconcile(orders: DataFrame, fact: DataFrame) -> DataFrame:
    s = orders.groupBy("year").agg(F.count(F.lit(1)).alias("silver_rows"), exact_sum("total_amount").alias("silver_amount"))
    f = fact.groupBy(F.col("year").alias("__fyear")).agg(
        F.count(F.lit(1)).alias("fact_rows"), exact_sum("total_amount").alias("fact_amount")
    )
    j = s.join(f, s["year"].eqNullSafe(f["__fyear"]), "left")
    matched = (F.coalesce(F.col("fact_rows"), F.lit(0)) == F.col("silver_rows")) & F.col("silver_amount").eqNullSafe(
        F.col("fact_amount")
    )
    return j.select(
        "year",
        "silver_rows",
        F.coalesce(F.col("fact_rows"), F.lit(0)).alias("fact_rows"),
        "silver_amount",
        "fact_amount",
        matched.alias("matched"),
    )


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: curated and fact row counts and amount totals, and whether they agree."""
    star = build_star(spark, source_dir)
    return reconcile(star.orders, star.fact)


def dataset_profile(df: DataFrame, dataset: str) -> DataFrame:
    """A row for each column of a dataset: its place, and how many rows, filled values and distinct values there are."""
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.struct(F.count(F.col(f"`{c}`")).alias("filled_rows"), F.count_distinct(F.col(f"`{c}`")).alias("distinct_values")) for c in df.columns]).alias("columns"),
    )
    names = F.array(*map(F.lit, df.columns))
    each = counts.select("rows", F.posexplode("columns").alias("at", "of"))
    return each.select(F.lit(dataset).alias("dataset"), F.get(names, F.col("at")).alias("column_name"), (F.col("at") + 1).alias("position"), "rows", "of.filled_rows", "of.distinct_values")
