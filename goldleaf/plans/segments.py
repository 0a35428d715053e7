"""Customer groupings for marketing and sales: purchase scores, and sales regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators.dedupe import asc_last, desc_last, keep_first
from goldleaf.operators.ranking import value_ranks
from goldleaf.plans import gold, silver
from goldleaf.plans.gold import MONEY
from goldleaf.session import checkpoint_root
from goldleaf.sources.landing import read_raw
from goldleaf.sources.tables import Warehouse

#: Scores run from 1 to this.
GRADES = 5


def with_score(rows: DataFrame, measure: str, name: str, total: int) -> DataFrame:
    """Add ``name``: 1 plus GRADES times the share of rows with a lower ``measure``, rounded down."""
    ranks = value_ranks(rows, None, measure, ascending=True).select("of_value", "n_before")
    score = F.floor(F.col("n_before") * GRADES / F.lit(total)).cast("int") + 1
    return rows.join(ranks, rows[measure].eqNullSafe(ranks["of_value"])).select(*rows.columns, score.alias(name))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buyer's last order, number of orders and spend, each scored from 1 to 5 against all buyers.

    Orders without a customer or a valid day are left out.  Buyers with equal
    values have equal scores.
    """
    orders = silver.curated_orders(spark, source_dir).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    cents = F.coalesce(F.col("total_amount").cast(MONEY), F.lit(0).cast(MONEY))
    buyers = orders.groupBy("customer_id").agg(
        F.max("order_date").cast("date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(cents).cast(MONEY).alias("spend"),
    )
    checkpoint_root(spark)
    buyers = buyers.checkpoint()
    total = buyers.count()
    scored = with_score(buyers, "last_order_date", "recency_score", total)
    scored = with_score(scored, "orders", "frequency_score", total)
    return with_score(scored, "spend", "spend_score", total)


def customer_regions(landed: DataFrame, regions: DataFrame) -> DataFrame:
    """(customer_id, region_id): each customer's latest region, NULL if it names none that exists."""
    latest = keep_first(landed, ["customer_id"], [*desc_last("landed_at", "source_file"), *asc_last("region_id")])
    known = regions.select(F.col("region_id").cast("long").alias("known"))
    return latest.join(known, F.col("region_id") == F.col("known"), "left").select("customer_id", F.col("known").cast("int").alias("region_id"))


def assign_regions(warehouse: Warehouse, assigned: DataFrame) -> DataFrame:
    """Publish the customer dimension with ``region_id``, taken from (customer_id, region_id) rows."""
    customers = warehouse.current(gold.DIM_CUSTOMERS).drop("region_id")
    of = assigned.select(F.col("customer_id").alias("assigned_id"), "region_id")
    return warehouse.publish(gold.DIM_CUSTOMERS, customers.join(of, F.col("customer_id") == F.col("assigned_id"), "left").drop("assigned_id"))


def customer_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and revenue of each sales region, and of those without one.

    Orders are summed by customer before they meet the dimension, so a customer
    with very many orders is one row there.
    """
    wh = Warehouse.fresh(spark, "regions")
    gold.build_dim_customers(wh, silver.curated_customers(spark, source_dir))
    regions = read_raw(spark, source_dir, "raw_regions").select("region_id", "region")
    customers = assign_regions(wh, customer_regions(read_raw(spark, source_dir, "raw_customer_regions"), regions))

    amount = F.sum(F.col("total_amount").cast("decimal(38,10)")).alias("revenue")
    bought = silver.curated_orders(spark, source_dir).groupBy(F.col("customer_id").alias("buyer")).agg(F.count(F.lit(1)).alias("orders"), amount)
    members = customers.select("customer_id", F.col("region_id").alias("of"), F.lit(1).alias("member"))
    joined = members.join(bought, F.col("customer_id") == F.col("buyer"), "full")
    totals = joined.groupBy("of").agg(F.count("member").alias("customers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.sum("revenue").cast("double").alias("revenue"))
    every = regions.unionByName(spark.createDataFrame([(None, None)], regions.schema.simpleString()[7:-1].replace(":", " ")))
    found = every.join(totals, F.col("region_id").eqNullSafe(F.col("of")), "left")
    return found.select("region_id", "region", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("customers", "orders")], "revenue")
