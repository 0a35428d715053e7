"""Silver: cleansed, curated tables built from bronze.

Each ``*_frame`` function is the cleansing transform as a lazy DataFrame
plan over bronze rows; each job function writes that plan over the silver
folder and registers it by name.  Query functions take the folder of raw
tables, derive bronze rows with the same typing rules the ingest stream
applies, and run the job in a fresh warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.columns import email_domain, full_name, parse_day, parse_day_timestamp
from goldleaf.functions.sql_functions import register_discount
from goldleaf.operators.dedupe import asc_last, dealt_by_key, desc_last, keep_first
from goldleaf.session import use_utc
from goldleaf.sources.landing import RESCUED, bronze_frame, read_dataset
from goldleaf.sources.tables import Warehouse

ORDERS_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount", "year"]
CUSTOMERS_COLUMNS = ["customer_id", "email", "city", "state", "domains", "full_name", "landed_at"]
PRODUCTS_COLUMNS = [
    "product_id", "product_name", "category", "brand", "price", "updated_at", "discounted_price",
]
REGIONS_COLUMNS = ["region_id", "region"]

SILVER_TABLES = {
    "orders": "silver.orders_silver",
    "customers": "silver.customers_silver",
    "products": "silver.products_silver",
    "regions": "silver.regions_silver",
}


def bronze_rows(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """Bronze rows of a dataset derived in one batch plan from its raw table."""
    use_utc(spark)
    return bronze_frame(read_dataset(spark, source_dir, dataset), dataset)


# Orders ---------------------------------------------------------------------

def latest_order_rows(bronze: DataFrame, *per: str) -> DataFrame:
    """One bronze row per order_id (and per value of the ``per`` columns): the latest landing, then a fixed tie-break."""
    order = [
        *desc_last("landed_at", "source_file"),
        *asc_last("total_amount", "quantity", "customer_id", "product_id", "order_date"),
    ]
    return keep_first(dealt_by_key(bronze, "order_id"), ["order_id", *per], order)


def silver_orders_frame(bronze: DataFrame, *landing: str) -> DataFrame:
    """One row per order with a parsed date (midnight UTC) and its year, and the named landing columns."""
    latest = latest_order_rows(bronze.drop(RESCUED))
    day = parse_day(F.col("order_date"))
    return latest.select(
        "order_id",
        "customer_id",
        "product_id",
        parse_day_timestamp(F.col("order_date")).alias("order_date"),
        F.col("quantity").cast("int").alias("quantity"),
        "total_amount",
        F.year(day).alias("year"),
        *landing,
    )


def curated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_orders_frame(bronze_rows(spark, source_dir, "orders"))


# Customers ------------------------------------------------------------------

def silver_customers_frame(bronze: DataFrame) -> DataFrame:
    """Every bronze customer row with e-mail domain and full name."""
    return bronze.select(
        "customer_id",
        "email",
        "city",
        "state",
        email_domain(F.col("email")).alias("domains"),
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "landed_at",
    )


def curated_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_customers_frame(bronze_rows(spark, source_dir, "customers"))


# Products -------------------------------------------------------------------

def silver_products_frame(spark: SparkSession, bronze: DataFrame, *landing: str) -> DataFrame:
    """Every bronze product row with the discounted price from the SQL function, and the named landing columns."""
    fn = register_discount(spark)
    return bronze.select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "price",
        "updated_at",
        F.expr(f"{fn}(price)").alias("discounted_price"),
        *landing,
    )


def curated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_products_frame(spark, bronze_rows(spark, source_dir, "products"))


# Regions --------------------------------------------------------------------

def silver_regions_frame(bronze: DataFrame) -> DataFrame:
    return bronze.drop(RESCUED).select(*REGIONS_COLUMNS)


# Jobs -----------------------------------------------------------------------

def publish_silver(warehouse: Warehouse, dataset: str, frame: DataFrame) -> DataFrame:
    """Overwrite the dataset's silver folder and register it if not yet registered."""
    warehouse.create_namespaces()
    return warehouse.overwrite(frame, "silver", dataset, register_as=SILVER_TABLES[dataset])


def silver_frame(spark: SparkSession, dataset: str, bronze: DataFrame) -> DataFrame:
    """The cleansing transform of a dataset, as a lazy plan over its bronze rows."""
    if dataset == "orders":
        return silver_orders_frame(bronze)
    if dataset == "customers":
        return silver_customers_frame(bronze)
    if dataset == "products":
        return silver_products_frame(spark, bronze)
    if dataset == "regions":
        return silver_regions_frame(bronze)
    raise ValueError(f"unknown dataset {dataset!r}")


def build_silver(spark: SparkSession, warehouse: Warehouse, dataset: str, bronze: DataFrame) -> DataFrame:
    """Overwrite a dataset's silver folder from bronze and register it."""
    return publish_silver(warehouse, dataset, silver_frame(spark, dataset, bronze))


def _silver_job(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark, f"silver-{dataset}")
    return build_silver(spark, warehouse, dataset, bronze_rows(spark, source_dir, dataset))


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated orders: one row per order, parsed date and year, written and registered."""
    return _silver_job(spark, source_dir, "orders")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with e-mail domain and full name, written and registered."""
    return _silver_job(spark, source_dir, "customers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with a discounted price from a session SQL function, written and registered."""
    return _silver_job(spark, source_dir, "products")


def silver_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions without rescued data, written, registered and read back by path."""
    return _silver_job(spark, source_dir, "regions")
