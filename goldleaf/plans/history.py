"""History queries: customer versions, point-in-time lookups and change audits.

Point-in-time lookups join a fact row to the version of its key that was
valid at the row's time (``EffectiveDate <= t < EndDate``), bucketed by
month so that no key's rows are paired with all of its versions (see
:func:`valid_at`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions.columns import null_safe_differs
from goldleaf.operators.dedupe import asc_last, keep_first
from goldleaf.operators.keys import number_rows
from goldleaf.operators.scd import CURRENT, scd2_keyed, scd2_versions
from goldleaf.plans import gold, reports, silver
from goldleaf.sources.landing import read_raw
from goldleaf.sources.tables import Warehouse

DIM_CUSTOMERS_HISTORY = "gold.dimcustomers_history"
CUSTOMER_HISTORY_COLUMNS = [
    "DimCustomerKey", "customer_id", *gold.CUSTOMER_ATTRS, "EffectiveDate", "EndDate", "RecordStatus",
]


def customer_versions(silver_customers: DataFrame) -> DataFrame:
    """Type 2 versions of customers: one survivor per load, consecutive repeats dropped."""
    loads = gold.customer_loads(silver_customers).select("customer_id", *gold.CUSTOMER_ATTRS, "run_ts")
    return scd2_versions(loads, ["customer_id"], "run_ts", gold.CUSTOMER_ATTRS)


def build_dim_customers_history(warehouse: Warehouse, silver_customers: DataFrame) -> DataFrame:
    """Publish every customer version; versions known from the last state keep their keys."""
    previous = warehouse.current(DIM_CUSTOMERS_HISTORY)
    keyed = scd2_keyed(customer_versions(silver_customers), ["customer_id"], "DimCustomerKey", previous)
    return warehouse.publish(DIM_CUSTOMERS_HISTORY, keyed.select(*CUSTOMER_HISTORY_COLUMNS))


def dim_customers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 customer dimension: every version with validity interval and status."""
    versions = customer_versions(silver.curated_customers(spark, source_dir))
    order = [F.col("customer_id").asc(), F.col("EffectiveDate").asc()]
    return number_rows(versions, order, name="DimCustomerKey").select(*CUSTOMER_HISTORY_COLUMNS)


def valid_at(rows: DataFrame, versions: DataFrame, key: str, at: str, cols: list[str]) -> DataFrame:
    """Attach ``cols`` of the version valid at ``rows[at]``; before the first version, the first.

    Rows without a matching key get NULLs.  ``rows`` keeps its row count:
    the versions of a key tile time without gaps, so exactly one matches.

    The lookup is bucketed by calendar month so that no key's rows are paired
    with all of that key's versions.  First the distinct (key, month) pairs
    of ``rows`` are matched with the versions overlapping that month (a small
    join: one row per key and month), then each row is joined on (key, month)
    and meets only the few versions of its month.  A key with very many rows
    is spread over its months (and split further by adaptive skew handling).
    """
    month = F.date_trunc("month", F.col(at))
    first = F.min("EffectiveDate").over(Window.partitionBy(key))
    v = versions.withColumn("__first", first).select(
        F.col(key).alias("__vkey"),
        # The first version also covers everything before it.
        F.when(F.col("EffectiveDate") != F.col("__first"), F.col("EffectiveDate")).alias("__start"),
        F.col("EndDate").alias("__end"),
        *[F.col(c).alias(f"__v_{c}") for c in cols],
    )
    r = rows.withColumn("__month", month)
    months = r.where(F.col(key).isNotNull() & F.col("__month").isNotNull()).select(
        F.col(key).alias("__mkey"), F.col("__month").alias("__mmonth")
    ).distinct()
    month_end = F.add_months(F.to_date(F.col("__mmonth")), 1).cast("timestamp")
    overlaps = (F.col("__start").isNull() | (F.col("__start") < month_end)) & (
        F.col("__end").isNull() | (F.col("__end") > F.col("__mmonth"))
    )
    per_month = months.join(v, (months["__mkey"] == v["__vkey"]) & overlaps).drop("__vkey")
    t = F.col(at)
    cond = (
        (r[key] == per_month["__mkey"])
        & (r["__month"] == per_month["__mmonth"])
        & (F.col("__start").isNull() | (F.col("__start") <= t))
        & (F.col("__end").isNull() | (t < F.col("__end")))
    )
    joined = r.join(per_month, cond, "left")
    return joined.select(*rows.columns, *[F.col(f"__v_{c}").alias(c) for c in cols])


def orders_by_state_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per customer state as it was when each order was placed."""
    o = reports.orders(spark, source_dir).where(F.col("order_date").isNotNull())
    versions = customer_versions(silver.curated_customers(spark, source_dir))
    dated = valid_at(o, versions, "customer_id", "order_date", ["state"])
    return dated.groupBy("state", "year").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))


def products_as_of(spark: SparkSession, source_dir: str, as_of: str = "2023-07-01 00:00:00") -> DataFrame:
    """The product dimension as it was valid at one moment."""
    t = F.to_timestamp(F.lit(as_of))
    v = reports.product_versions(spark, source_dir)
    live = (F.col("EffectiveDate") <= t) & (F.col("EndDate").isNull() | (F.col("EndDate") > t))
    return v.where(live).select("product_id", "product_name", "category", "brand", "price", "EffectiveDate")


def fact_point_in_time_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order priced with the product version valid on its order date."""
    o = reports.orders(spark, source_dir).where(F.col("order_date").isNotNull())
    o = o.select("order_id", "product_id", "order_date", "quantity")
    versions = reports.product_versions(spark, source_dir)
    priced = valid_at(o, versions.withColumnRenamed("price", "version_price"), "product_id", "order_date", ["version_price"])
    current = versions.where(F.col("RecordStatus") == CURRENT).select(
        F.col("product_id").alias("__cpid"), F.col("price").alias("__current_price")
    )
    j = priced.join(current, priced["product_id"] == current["__cpid"], "left")
    changed = F.when(
        F.col("version_price").isNotNull() & F.col("__current_price").isNotNull(),
        F.col("version_price") != F.col("__current_price"),
    )
    return j.select(
        "order_id",
        "product_id",
        "order_date",
        "quantity",
        "version_price",
        (F.col("version_price") * F.col("quantity")).alias("value_at_order_price"),
        changed.alias("price_changed"),
    )


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: versions, price changes, first and current price, last change."""
    v = reports.product_versions(spark, source_dir)
    w = Window.partitionBy("product_id").orderBy("EffectiveDate")
    marked = v.withColumn("__prev_price", F.lag("price").over(w)).withColumn("__pos", F.row_number().over(w))
    price_changed = (F.col("__pos") > 1) & ~F.col("price").eqNullSafe(F.col("__prev_price"))
    is_current = F.col("RecordStatus") == CURRENT
    return marked.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(price_changed).alias("price_changes"),
        F.min_by("price", "EffectiveDate").alias("first_price"),
        F.max(F.when(is_current, F.struct(F.col("price").alias("p")))).getField("p").alias("current_price"),
        F.max(F.when(is_current, F.col("EffectiveDate"))).alias("last_change"),
    )


def customer_load_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per weekly customer load: new, changed and unchanged customers."""
    loads = gold.customer_loads(silver.curated_customers(spark, source_dir))
    rows = loads.groupBy("load_day").agg(F.count(F.lit(1)).alias("rows"))
    attrs = gold.CUSTOMER_ATTRS
    survivors = keep_first(loads, ["customer_id", "load_day"], asc_last(*attrs))
    w = Window.partitionBy("customer_id").orderBy("load_day")
    prev = [F.lag(a).over(w) for a in attrs]
    first_seen = F.lag("load_day").over(w).isNull()
    marked = survivors.select(
        "load_day",
        "customer_id",
        first_seen.alias("__new"),
        null_safe_differs([F.col(a) for a in attrs], prev).alias("__changed"),
    )
    per_load = marked.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("__new")).alias("new_customers"),
        F.count_if(~F.col("__new") & F.col("__changed")).alias("changed"),
        F.count_if(~F.col("__new") & ~F.col("__changed")).alias("unchanged"),
    )
    return rows.join(per_load, "load_day").select(
        "load_day", "rows", "customers", "new_customers", "changed", "unchanged"
    )


def late_product_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product changes that landed after a newer change of the same product.

    For each row, a window over the product's rows in landing order gives
    the greatest ``updated_at`` among rows landed strictly earlier; the row
    is late when that is newer than its own.  No row pairs are formed.
    """
    raw = read_raw(spark, source_dir, "raw_products").where(F.col("product_id").isNotNull())
    landed = F.unix_micros(F.col("landed_at"))
    w = (
        Window.partitionBy("product_id")
        .orderBy(landed)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    marked = raw.withColumn("__newest_before", F.max("updated_at").over(w))
    late = marked.where(F.col("__newest_before") > F.col("updated_at"))
    return late.select("product_id", "updated_at", "landed_at", F.col("__newest_before").alias("overtaken_by"))



def fact_orders_as_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders fact keyed to the dimension versions valid when each order was placed.

    DimCustomerKey is the key of the customer history version valid at the
    order date, DimProductKey and UnitPrice those of the product version
    valid then (the earliest version for an order placed before it).  An
    order without a date takes the current versions.
    """
    o = reports.orders(spark, source_dir)
    customers = dim_customers_history(spark, source_dir)
    products = gold.dim_products_frame(silver.curated_products(spark, source_dir))
    at = F.coalesce(F.col("order_date"), F.lit("9000-01-01 00:00:00").cast("timestamp")).alias("__at")
    dated = o.select("*", at)
    dated = valid_at(dated, customers, "customer_id", "__at", ["DimCustomerKey"])
    dated = valid_at(dated, products.withColumnRenamed("price", "__price"), "product_id", "__at", ["DimProductKey", "__price"])
    unit = F.col("__price").try_cast(gold.MONEY)
    return dated.select(
        "order_id", "order_date", "year", "quantity", "total_amount", "DimCustomerKey", "DimProductKey",
        unit.alias("UnitPrice"), (unit * F.col("quantity")).try_cast(gold.MONEY).alias("ExtendedAmount"),
    )
