"""Values that the first load could only rescue, read again by a more lenient rule.

Bronze keeps the text of every value that didn't fit its column.  Quantities such as
``3.0`` or ``1e2`` are whole numbers all the same, so they can be had from there,
without the landed files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.columns import whole_number
from goldleaf.plans import gold, silver
from goldleaf.plans.withdrawal import rewrite_bronze
from goldleaf.sources.ingest import read_bronze
from goldleaf.sources.landing import RESCUED
from goldleaf.sources.tables import Warehouse

QUANTITY = "quantity"


def recovered() -> Column:
    """The quantity that a bronze row's rescued text names, or NULL."""
    return whole_number(F.get_json_object(RESCUED, f"$.{QUANTITY}"))


def with_recovered(rows: DataFrame) -> DataFrame:
    """Bronze rows with their recovered quantities, no longer rescued.

    Rescued values of other columns stay, as text.
    """
    others = F.map_filter(F.from_json(RESCUED, "map<string,string>"), lambda column, _: column != QUANTITY)
    rest = F.when(F.size(others) > 0, F.to_json(others))
    return rows.withColumns({
        QUANTITY: F.coalesce(recovered(), F.col(QUANTITY)),
        RESCUED: F.when(recovered().isNull(), F.col(RESCUED)).otherwise(rest),
    })


def recover_quantities(warehouse: Warehouse) -> DataFrame:
    """Recover rescued quantities in bronze orders, silver orders and the fact; return the orders concerned.

    One row per order with a recovered row: how many such rows it has, its quantity and
    extended amount as they now are, and whether its quantity in silver changed.  Bronze is
    written last: if the job stops before, the next run finds the same rows and does all of it.
    """
    spark = warehouse.spark
    landed = read_bronze(spark, warehouse, "orders", everything=True)
    rows = landed.where(recovered().isNotNull())
    stored = spark.read.parquet(warehouse.path("silver", "orders")).select("order_id", F.col(QUANTITY).alias("before"))
    folder = f"{warehouse.root}/_recoveries/{uuid.uuid4().hex}"
    rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("recovered_rows")).join(stored, "order_id").write.parquet(folder)
    found = spark.read.parquet(folder)

    if not found.isEmpty():
        orders = silver.build_silver(spark, warehouse, "orders", with_recovered(read_bronze(spark, warehouse, "orders")))
        dimensions = warehouse.current(gold.DIM_CUSTOMERS), warehouse.current(gold.DIM_PRODUCTS)
        gold.build_fact_orders(warehouse, gold.fact_orders_frame(orders.join(found, "order_id", "left_semi"), *dimensions))
        rewrite_bronze(warehouse, "orders", rows, with_recovered)

    fact = warehouse.current(gold.FACT_ORDERS).select("order_id", QUANTITY, "ExtendedAmount")
    changed = ~F.col(QUANTITY).eqNullSafe(F.col("before"))
    return found.join(fact, "order_id").select("order_id", "recovered_rows", QUANTITY, "ExtendedAmount", changed.alias("changed"))
