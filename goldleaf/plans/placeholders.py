"""Dimension members for ids that orders name and the dimensions lack.

Without them such orders have NULL keys and drop out of every inner join.  A
placeholder has a key and an id, and no attributes.  Its dates are NULL, which
tells it from members that have landed.  All orders without an id share one
placeholder, whose id is NULL.

When its customer or product lands, the placeholder's key passes to it (see
``scd1_apply`` and ``dim_products_apply``), so facts that hold the key stay right.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators.keys import assign_new_keys, max_key
from goldleaf.operators.merge import null_safe_match, sent_if_few, without_keys
from goldleaf.operators.scd import CURRENT
from goldleaf.plans import gold
from goldleaf.plans.star import Star, build_star
from goldleaf.sources.tables import Warehouse


def add_placeholders(warehouse: Warehouse, name: str, members: DataFrame, ids: DataFrame, surrogate: str, **values: str) -> DataFrame:
    """Publish a dimension with a placeholder for each id that ``members``, its current ones, lack.

    ``values`` are set in the placeholders; their other columns are NULL.  If no id
    is missing, nothing is written.
    """
    key = ids.columns[0]
    missing = without_keys(ids.distinct(), members, [key])
    dimension = warehouse.current(name)
    if missing.isEmpty():
        return dimension
    keyed = assign_new_keys(missing, [F.col(key).asc_nulls_first()], surrogate, max_key(dimension, surrogate))
    fixed = {key: F.col(key), surrogate: F.col(surrogate)} | {c: F.lit(v) for c, v in values.items()}
    rows = keyed.select(*[fixed.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in dimension.schema.fields])
    return warehouse.publish(name, dimension.unionByName(rows))


def lacks_key(fact: DataFrame, lacking: bool) -> DataFrame:
    """The fact's rows that lack a customer or a product, or all others."""
    either = F.col("DimCustomerKey").isNull() | F.col("DimProductKey").isNull()
    return fact.where(either if lacking else ~either)


def orders_of_placeholders(orders: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Orders whose customer or product is a placeholder."""
    found = orders
    for members, dated, key in ((dim_customers, "create_date", "customer_id"), (gold.current_products(dim_products), "EffectiveDate", "product_id")):
        ids = members.where(F.col(dated).isNull()).select(F.col(key).alias(f"__{key}"), F.lit(True).alias(f"__no_{key}"))
        found = found.join(sent_if_few(ids), null_safe_match(orders, ids, [key], [f"__{key}"]), "left")
    return found.where("__no_customer_id OR __no_product_id").select(orders.columns)


def complete_keys(star: Star) -> Star:
    """The star schema with a customer and a product for every order; running it again adds none.

    Only orders that lack a key in the fact get their keys anew.
    """
    wh = star.warehouse
    dim_c, dim_p = wh.current(gold.DIM_CUSTOMERS), wh.current(gold.DIM_PRODUCTS)
    dim_c = add_placeholders(wh, gold.DIM_CUSTOMERS, dim_c, star.orders.select("customer_id"), "DimCustomerKey")
    dim_p = add_placeholders(
        wh, gold.DIM_PRODUCTS, gold.current_products(dim_p), star.orders.select("product_id"), "DimProductKey", RecordStatus=CURRENT
    )
    lacking = lacks_key(wh.current(gold.FACT_ORDERS), True).select("order_id")
    folder = f"{wh.root}/_placeholders/{uuid.uuid4().hex}"
    orders_of_placeholders(star.orders, dim_c, dim_p).write.parquet(folder)
    orders = star.orders.sparkSession.read.parquet(folder)
    if not without_keys(lacking, orders, ["order_id"]).isEmpty():
        orders = star.orders  # some members have landed since the fact was built
    ids = lacking.select(F.col("order_id").alias("__lacking"))
    orders = orders.join(ids, null_safe_match(orders, ids, ["order_id"], ["__lacking"]), "left_semi")
    fact = gold.build_fact_orders(wh, gold.fact_orders_frame(orders, dim_c, dim_p), among=lacks_key)
    return Star(wh, star.orders, dim_c, dim_p, fact)


def enforce_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order of the fact with its customer and product, and whether these are placeholders."""
    star = complete_keys(build_star(spark, source_dir))
    customers = star.dim_customers.select(F.col("DimCustomerKey").alias("c"), "customer_id", F.col("create_date").isNull().alias("customer_placeholder"))
    products = gold.current_products(star.dim_products)
    products = products.select(F.col("DimProductKey").alias("p"), "product_id", F.col("EffectiveDate").isNull().alias("product_placeholder"))
    joined = star.fact.join(customers, F.col("DimCustomerKey") == F.col("c")).join(products, F.col("DimProductKey") == F.col("p"))
    return joined.select("order_id", "DimCustomerKey", "DimProductKey", "customer_id", "product_id", "customer_placeholder", "product_placeholder")
