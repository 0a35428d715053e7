"""Gold jobs: dimensions, the orders fact and their sanity checks.

Each query function builds what it needs in a fresh warehouse from the raw
tables: silver tables, then dimensions, then the fact, publishing each
table state and registering it by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.columns import utc_day
from goldleaf.operators.merge import null_safe_match
from goldleaf.operators.quality import rule_failure_counts
from goldleaf.plans import gold, silver
from goldleaf.sources.tables import Warehouse
from goldleaf.streaming.products import RUN, rule_log, run_history, run_stage

STAGE = "dimproducts_stage"


@dataclass
class Star:
    """Published gold tables of one warehouse."""

    warehouse: Warehouse
    orders: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    fact: DataFrame


def build_products_streaming(spark: SparkSession, warehouse: Warehouse, sequence: str | None = None) -> tuple[DataFrame, dict]:
    """Stage stream, then history stream, from silver products into the product dimension.

    Where silver is rewritten between runs, ``sequence`` names its column that
    tells new rows from rewritten ones; see ``run_stage``.
    """
    failures = stage_products(spark, warehouse, sequence)
    dim = run_history(spark, warehouse.path("gold", STAGE), warehouse.checkpoint("products_history"), warehouse)
    return dim, failures


def stage_products(spark: SparkSession, warehouse: Warehouse, sequence: str | None = None) -> dict[str, int]:
    """Run the stage stream over the warehouse's silver products and name the stage table."""
    stage_dir = warehouse.path("gold", STAGE)
    failures = run_stage(spark, warehouse.path("silver", "products"), stage_dir, warehouse.checkpoint("products_stage"), sequence=sequence)
    columns = [f for f in spark.read.parquet(stage_dir).schema.fields if f.name != RUN]
    warehouse.register(gold.PRODUCTS_STAGE, stage_dir, columns=", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns), nested=True)
    return failures


def changed_keys(before: DataFrame, after: DataFrame, natural: list[str], surrogate: str) -> DataFrame:
    """Members of a dimension that have another surrogate key than before."""
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in (*natural, surrogate)])
    same = null_safe_match(after, old, natural, [f"old_{c}" for c in natural])
    return after.join(old, same).where(F.col(surrogate) != F.col(f"old_{surrogate}")).select(*natural)


def build_star(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, streaming: bool = False) -> Star:
    """Silver tables, both dimensions and the fact, published in order."""
    wh = warehouse or Warehouse.fresh(spark, "star")
    wh.create_namespaces()
    silver_tables = {
        name: silver.build_silver(spark, wh, name, silver.bronze_rows(spark, source_dir, name))
        for name in ("orders", "customers", "products")
    }
    dim_c = gold.build_dim_customers(wh, silver_tables["customers"])
    if streaming:
        dim_p, _ = build_products_streaming(spark, wh)
    else:
        dim_p = wh.publish(gold.DIM_PRODUCTS, gold.dim_products_frame(silver_tables["products"]))
    fact = gold.build_fact_orders(wh, gold.fact_orders_frame(silver_tables["orders"], dim_c, dim_p))
    return Star(wh, silver_tables["orders"], dim_c, dim_p, fact)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated type 2 product dimension kept current from the silver products stream.

    Both streams are restarted once from their checkpoints; with no new
    input the restart adds no stage rows and no versions.
    """
    wh = Warehouse.fresh(spark, "dim-products")
    silver.build_silver(spark, wh, "products", silver.bronze_rows(spark, source_dir, "products"))
    build_products_streaming(spark, wh)
    dim, _ = build_products_streaming(spark, wh)
    return dim


def products_stage_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product rows passing both not-null rules, persisted as a streaming table."""
    wh = Warehouse.fresh(spark, "products-stage")
    silver.build_silver(spark, wh, "products", silver.bronze_rows(spark, source_dir, "products"))
    for _ in range(2):  # the restart from the checkpoint repeats no rows
        stage_products(spark, wh)
    return wh.current(gold.PRODUCTS_STAGE).select(*silver.PRODUCTS_COLUMNS)


def products_stage_rule_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many product rows each rule dropped in every yearly run of the stage, from its stored log.

    Before each run, silver products is written anew from all rows landed so far;
    the stage takes only those of the run's year.
    """
    wh = Warehouse.fresh(spark, "products-rule-log")
    year = F.year(utc_day(F.col("landed_at")))
    bronze = silver.bronze_rows(spark, source_dir, "products").withColumn("landing_year", year)
    for (last,) in bronze.select("landing_year").distinct().orderBy("landing_year").collect():
        landed = bronze.where(F.col("landing_year") <= last)
        silver.publish_silver(wh, "products", silver.silver_products_frame(spark, landed, "landing_year"))
        stage_products(spark, wh, "landing_year")
    counts = ["rule_name", "failed_rows", "passed_rows", "total_rows"]
    return rule_log(spark, wh.path("gold", STAGE)).select(F.col("last_sequence").cast("int").alias("landing_year"), *counts)


def product_rule_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each product rule, and failing any rule, over silver products."""
    return rule_failure_counts(silver.curated_products(spark, source_dir), gold.PRODUCT_RULES)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders fact with customer and current product keys and measures, upserted on order_id.

    The batch is applied a second time through the upsert path, which
    leaves the table as it was.
    """
    star = build_star(spark, source_dir)
    batch = gold.fact_orders_frame(star.orders, star.dim_customers, star.dim_products)
    return gold.build_fact_orders(star.warehouse, batch)


def gold_row_counts_of(star: Star) -> DataFrame:
    counts = [
        star.dim_customers.select(F.lit("dimcustomers").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
        star.dim_products.select(F.lit("dimproducts").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
        star.fact.select(F.lit("factorders").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def gold_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each gold table."""
    return gold_row_counts_of(build_star(spark, source_dir))


def null_key_counts(fact: DataFrame) -> DataFrame:
    """Fact rows with a NULL customer key and with a NULL product key, in one pass (0 when none)."""
    return fact.agg(
        F.count_if(F.col("DimCustomerKey").isNull()).cast("long").alias("NullCustomerFK"),
        F.count_if(F.col("DimProductKey").isNull()).cast("long").alias("NullProductFK"),
    )


def fact_null_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_key_counts(build_star(spark, source_dir).fact)


def fact_upsert_composite(spark: SparkSession, source_dir: str, cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Upsert two fact batches matching on order id and both keys, null-safely.

    Batch 1 holds the orders landed before the cutoff, batch 2 all orders,
    both resolved against dimensions built from all data.  Batch 2 is applied
    twice to show that reapplying a batch changes nothing.
    """
    wh = Warehouse.fresh(spark, "fact-composite")
    wh.create_namespaces()
    dim_c = gold.build_dim_customers(wh, silver.curated_customers(spark, source_dir))
    dim_p = wh.publish(gold.DIM_PRODUCTS, gold.dim_products_frame(silver.curated_products(spark, source_dir)))
    bronze = silver.bronze_rows(spark, source_dir, "orders")
    early = bronze.where(F.col("landed_at") < F.to_timestamp(F.lit(cutoff)))
    keys = ("order_id", "DimCustomerKey", "DimProductKey")
    batch = lambda landed: gold.fact_orders_frame(silver.silver_orders_frame(landed), dim_c, dim_p)
    gold.build_fact_orders(wh, batch(early), keys)
    # Stored, so that its second run doesn't resolve all orders anew.
    stored = f"{wh.root}/_batches/all"
    batch(bronze).write.parquet(stored)
    for _ in range(2):
        fact = gold.build_fact_orders(wh, spark.read.parquet(stored), keys)
    return fact

