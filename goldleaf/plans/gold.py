"""Gold: the star schema -- customer and product dimensions and the orders fact.

``*_frame`` functions compute a table's full contents as a lazy plan; the
``build_*`` jobs apply a batch to the table's current state (create on the
first run, upsert afterwards) and publish the next state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.columns import midnight_utc, utc_day
from goldleaf.operators.merge import changed_partitions, in_partitions, partitions_of, touched_partitions, upsert, without_keys
from goldleaf.operators.quality import expect_all_or_drop
from goldleaf.operators.scd import CURRENT, scd1_apply, scd2_keyed, scd2_versions
from goldleaf.plans import silver
from goldleaf.sources.tables import Warehouse

DIM_CUSTOMERS = "gold.dimcustomers"
DIM_PRODUCTS = "gold.dimproducts"
FACT_ORDERS = "gold.factorders"
PRODUCTS_STAGE = "gold.dimproducts_stage"

CUSTOMER_ATTRS = ["email", "city", "state", "domains", "full_name"]
DIM_CUSTOMER_COLUMNS = ["customer_id", *CUSTOMER_ATTRS, "DimCustomerKey", "update_date", "create_date"]

# Validation rules of the product dimension: name -> SQL predicate.
PRODUCT_RULES = {
    "rule 1": "product_id IS NOT NULL",
    "rule 2": "product_name IS NOT NULL",
}
PRODUCT_TRACKED = ["product_name", "category", "brand", "price"]
DIM_PRODUCT_COLUMNS = [
    "DimProductKey", "product_id", "product_name", "category", "brand", "price", "discounted_price",
    "EffectiveDate", "EndDate", "RecordStatus",
]

FACT_COLUMNS = [
    "order_id", "order_date", "year", "quantity", "total_amount",
    "DimCustomerKey", "DimProductKey", "UnitPrice", "ExtendedAmount",
]
MONEY = "decimal(18,2)"


# Customers (type 1) ---------------------------------------------------------

def customer_loads(silver_customers: DataFrame) -> DataFrame:
    """Silver customer rows with their load: the UTC day they landed, run at 00:00."""
    day = utc_day(F.col("landed_at"))
    return silver_customers.withColumn("load_day", day).withColumn("run_ts", midnight_utc(day))


def dim_customers_apply(target: DataFrame | None, silver_customers: DataFrame) -> DataFrame:
    """Next state of the customer dimension after the loads in ``silver_customers``."""
    changes = customer_loads(silver_customers).select("customer_id", *CUSTOMER_ATTRS, "run_ts")
    return scd1_apply(target, changes, "customer_id", CUSTOMER_ATTRS, "run_ts", "DimCustomerKey").select(
        *DIM_CUSTOMER_COLUMNS
    )


def dim_customers_frame(silver_customers: DataFrame) -> DataFrame:
    return dim_customers_apply(None, silver_customers)


def build_dim_customers(warehouse: Warehouse, silver_customers: DataFrame) -> DataFrame:
    """Create the dimension on the first run, upsert on later runs, never renumbering.

    Columns that other jobs added to the dimension stay with their customers.
    """
    warehouse.create_namespaces()
    current = warehouse.current(DIM_CUSTOMERS)
    rows = dim_customers_apply(current, silver_customers)
    added = [c for c in current.columns if c not in DIM_CUSTOMER_COLUMNS] if current is not None else []
    if added:
        held = current.select(F.col("DimCustomerKey").alias("__held"), *added)
        rows = rows.join(held, F.col("DimCustomerKey") == F.col("__held"), "left").drop("__held")
    return warehouse.publish(DIM_CUSTOMERS, rows)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 customer dimension built from every weekly load, keys and audit times included.

    The first run creates the dimension from all loads but the latest; the
    latest load is then upserted, and applied once more, which changes
    nothing.
    """
    warehouse = Warehouse.fresh(spark, "dim-customers")
    silver_rows = silver.build_silver(
        spark, warehouse, "customers", silver.bronze_rows(spark, source_dir, "customers")
    )
    day = utc_day(F.col("landed_at"))
    last_day = silver_rows.agg(F.max(day)).first()[0]
    if last_day is None:
        return build_dim_customers(warehouse, silver_rows)
    build_dim_customers(warehouse, silver_rows.where(day < F.lit(last_day)))
    latest = silver_rows.where(day == F.lit(last_day))
    build_dim_customers(warehouse, latest)
    return build_dim_customers(warehouse, latest)


# Products (type 2) ----------------------------------------------------------

def product_stage_frame(silver_products: DataFrame) -> DataFrame:
    return expect_all_or_drop(silver_products, PRODUCT_RULES)


def product_versions(stage: DataFrame) -> DataFrame:
    """Versions of each product from validated stage rows, sequenced by ``updated_at``."""
    return scd2_versions(stage, ["product_id"], "updated_at", PRODUCT_TRACKED, keep=["discounted_price"])


def dim_products_apply(stage_rows: DataFrame, previous: DataFrame | None, current_max: int | None = None) -> DataFrame:
    """Keyed versions of the products in ``stage_rows`` (all of their stage rows).

    A product known only as a placeholder (it has no dates) leaves its key to its current version.
    """
    versions = product_versions(stage_rows)
    if previous is not None:
        named = previous.where("EffectiveDate IS NULL").select(F.col("product_id").alias("__named"), "DimProductKey")
        heirs = versions.where("EndDate IS NULL").join(named, F.col("product_id") == F.col("__named"))
        known = ["product_id", "EffectiveDate", "DimProductKey"]
        previous = previous.where("EffectiveDate IS NOT NULL").select(known).unionByName(heirs.select(known))
    keyed = scd2_keyed(versions, ["product_id"], "DimProductKey", previous, current_max=current_max)
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def dim_products_frame(silver_products: DataFrame) -> DataFrame:
    return dim_products_apply(product_stage_frame(silver_products), None)


def current_products(dim_products: DataFrame) -> DataFrame:
    return dim_products.where(F.col("RecordStatus") == CURRENT)


# Fact -------------------------------------------------------------------------

def fact_orders_frame(orders: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Orders with customer and current-product surrogate keys and measures.

    Orphans keep NULL keys.  Both lookups are sort-merge joins, and adaptive
    skew handling splits the hot customer's partition.  Spark would judge a
    dimension by its compressed files and broadcast one that takes many times as
    much memory in every task.
    """
    cust = dim_customers.select(F.col("customer_id").alias("__cid"), "DimCustomerKey")
    prod = current_products(dim_products).select(
        F.col("product_id").alias("__pid"), "DimProductKey", F.col("price").alias("__price")
    )
    cust, prod = cust.hint("merge"), prod.hint("merge")
    # NULL ids find a member only if the dimension has one for them.
    joined = orders.join(cust, orders["customer_id"].eqNullSafe(cust["__cid"]), "left").join(
        prod, orders["product_id"].eqNullSafe(prod["__pid"]), "left"
    )
    unit = F.col("__price").try_cast(MONEY)
    return joined.select(
        "order_id",
        "order_date",
        "year",
        "quantity",
        "total_amount",
        "DimCustomerKey",
        "DimProductKey",
        unit.alias("UnitPrice"),
        (unit * F.col("quantity")).try_cast(MONEY).alias("ExtendedAmount"),
    )


FACT_PARTITION = "year"


#: Of a table's rows, those that a batch may replace (True) or all others (False).
Among = Callable[[DataFrame, bool], DataFrame]


def build_fact_orders(
    warehouse: Warehouse, fact_batch: DataFrame, keys=("order_id",), gone: DataFrame | None = None, among: Among | None = None
) -> DataFrame:
    """Create the fact on the first run; upsert on ``keys`` afterwards, and delete the orders in ``gone``.

    The fact is partitioned by order year.  An upsert rewrites only the
    years the batch writes to or moves rows out of; other years keep their
    files.  ``among`` is as in ``upsert_partitioned``.
    """
    warehouse.create_namespaces()
    batch = fact_batch.select(*FACT_COLUMNS)
    return upsert_partitioned(warehouse, FACT_ORDERS, batch, list(keys), FACT_PARTITION, gone, among).select(*FACT_COLUMNS)


def upsert_partitioned(
    warehouse: Warehouse, name: str, batch: DataFrame, keys: list[str], column: str, gone: DataFrame | None = None, among: Among | None = None
) -> DataFrame:
    """Upsert ``batch`` into a table partitioned by ``column``, rewriting only touched partitions.

    Touched partitions are those the batch writes to and those its keys
    currently live in (a row can move to another partition).  Those that already
    hold just the batch's rows are left alone.  Rows whose key is
    in ``gone``, and not in the batch, are deleted.  Where the caller knows among
    which rows all the batch's keys are, ``among`` tells them from the others,
    which then aren't shuffled.  Creates the table on the first run.
    """
    current = warehouse.current(name)
    if current is None:
        return warehouse.publish_partitions(name, batch, column)
    # The batch feeds both the partition lookup and the merge; keep it once.
    batch = kept = batch.persist()
    try:
        if gone is None:
            batch = batch.where(in_partitions(column, changed_partitions(current, batch, column)))
        touched = touched_partitions(current, batch, keys, column)
        if gone is not None:
            touched = list({*touched, *partitions_of(current, gone, keys, column)})
        before = current.where(in_partitions(column, touched)).select(*batch.columns)
        if gone is not None:
            before = without_keys(before, gone, keys)
        if among is None:
            after = upsert(before, batch, keys)
        else:
            after = among(before, False).unionByName(upsert(among(before, True), batch, keys))
        return warehouse.publish_partitions(name, after, column, touched)
    finally:
        kept.unpersist()
