"""The whole flow, raw files to a validated star schema, and layer registration.

Jobs run as plain calls in order, each after the previous one finished:
bronze ingest of every dataset (the four ingest streams run side by side),
the four silver jobs, the customer dimension, the streaming product
dimension and the orders fact.  Sanity checks over the gold tables close
the run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.plans import gold, silver
from goldleaf.plans.star import Star, build_products_streaming, changed_keys, null_key_counts
from goldleaf.sources.ingest import BATCH, load_bronze_all, read_bronze
from goldleaf.sources.landing import RAW_TABLES
from goldleaf.sources.tables import Warehouse
from goldleaf.session import use_utc

DATASETS = list(RAW_TABLES)
#: The load that brought a silver product row.
LANDING_BATCH = "landing_batch"


def sanity_checks(star: Star) -> DataFrame:
    """Row counts of the gold tables and NULL foreign keys of the fact."""
    spark = star.fact.sparkSession
    counts = [
        star.dim_customers.agg(F.count(F.lit(1)).alias("value")).select(F.lit("dimcustomers_rows").alias("check_name"), "value"),
        star.dim_products.agg(F.count(F.lit(1)).alias("value")).select(F.lit("dimproducts_rows").alias("check_name"), "value"),
        star.fact.agg(F.count(F.lit(1)).alias("value")).select(F.lit("factorders_rows").alias("check_name"), "value"),
    ]
    nulls = null_key_counts(star.fact)
    fk = nulls.select(
        F.explode(
            F.array(
                F.struct(F.lit("null_customer_fk").alias("check_name"), F.col("NullCustomerFK").alias("value")),
                F.struct(F.lit("null_product_fk").alias("check_name"), F.col("NullProductFK").alias("value")),
            )
        ).alias("c")
    ).select("c.check_name", "c.value")
    out = reduce(DataFrame.unionByName, [*counts, fk])
    return spark.createDataFrame(out.collect(), "check_name string, value bigint")


def run_medallion(spark: SparkSession, landing_root: str, warehouse: Warehouse) -> DataFrame:
    """Bronze, silver and gold in order; returns the sanity checks.

    Rerunning over the same landing folder lands nothing new and gives the
    same gold tables: dimensions and fact are upserted, not appended.
    """
    return sanity_checks(refresh(spark, landing_root, warehouse))


def refresh(spark: SparkSession, landing_root: str, warehouse: Warehouse) -> Star:
    """Land new files, write silver anew, and bring dimensions and fact up to date."""
    use_utc(spark)
    warehouse.create_namespaces()
    bronze = load_bronze_all(spark, DATASETS, landing_root, warehouse)
    for name, frame in bronze.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)
        warehouse.register(f"bronze.{name}", warehouse.path("bronze", name), columns=columns, nested=True)
    return refresh_from_bronze(spark, warehouse)


def refresh_from_bronze(spark: SparkSession, warehouse: Warehouse) -> Star:
    """Silver, dimensions and fact as bronze now has them."""
    bronze = {name: read_bronze(spark, warehouse, name) for name in DATASETS if name != "products"}
    silver_tables = {name: silver.build_silver(spark, warehouse, name, frame) for name, frame in bronze.items()}
    # The batch that brought a row tells the product stage what is new in the rewritten table.
    products = read_bronze(spark, warehouse, "products", everything=True).withColumnRenamed(BATCH, LANDING_BATCH)
    silver.publish_silver(warehouse, "products", silver.silver_products_frame(spark, products, LANDING_BATCH))
    dim_c = gold.build_dim_customers(warehouse, silver_tables["customers"])
    dim_p, _ = build_products_streaming(spark, warehouse, LANDING_BATCH)
    fact = gold.build_fact_orders(warehouse, gold.fact_orders_frame(silver_tables["orders"], dim_c, dim_p))
    return Star(warehouse, silver_tables["orders"], dim_c, dim_p, fact)


def refresh_checks(spark: SparkSession, landing_root: str, warehouse: Warehouse) -> DataFrame:
    """Run the flow over what has landed since the last run; the sizes of its tables, and ``changed_keys``.

    ``changed_keys`` counts customers and product versions that were there before
    the run and now have another surrogate key: reports that stored a key would break.
    """
    keyed = {gold.DIM_CUSTOMERS: (["customer_id"], "DimCustomerKey"), gold.DIM_PRODUCTS: (["product_id", "EffectiveDate"], "DimProductKey")}
    before = {name: warehouse.snapshot(name) for name in keyed}
    star = refresh(spark, landing_root, warehouse)
    tables = {f"bronze_{name}_rows": read_bronze(spark, warehouse, name) for name in DATASETS}
    tables["products_stage_rows"] = warehouse.current(gold.PRODUCTS_STAGE)
    changed = [changed_keys(old, warehouse.current(name), *keyed[name]) for name, old in before.items() if old is not None]
    rows = [(name, table.count()) for name, table in tables.items()]
    rows += [*map(tuple, sanity_checks(star).collect()), ("changed_keys", sum(c.count() for c in changed))]
    return spark.createDataFrame(rows, "check_name string, value bigint")


def register_layers(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Create the layer namespaces and name each silver folder, idempotently."""
    warehouse.create_namespaces()
    for dataset, name in silver.SILVER_TABLES.items():
        warehouse.register(name, warehouse.path("silver", dataset))
    counts = [
        spark.table(warehouse.named(name)).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in silver.SILVER_TABLES.values()
    ]
    return reduce(DataFrame.unionByName, counts)


def register_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the four silver jobs, then register the layers twice; counts read through the names."""
    wh = Warehouse.fresh(spark, "layers")
    for name in DATASETS:
        wh.overwrite(silver.silver_frame(spark, name, silver.bronze_rows(spark, source_dir, name)), "silver", name)
    register_layers(spark, wh)
    result = register_layers(spark, wh)
    return spark.createDataFrame(result.collect(), "table_name string, row_count bigint")
