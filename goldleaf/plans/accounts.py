"""Customer accounts that belong to one person.

People open a second account, or an order names a known customer in another
spelling.  Two accounts are one person's if their ids or any of their e-mail
addresses are alike: equal but for case and surrounding white space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.columns import trim_space
from goldleaf.operators.components import smallest_reachable
from goldleaf.operators.merge import null_safe_match, sent_if_few
from goldleaf.plans import gold
from goldleaf.plans.star import Star, build_star

#: Exactly one @, and text on both sides of it.
ADDRESS_PATTERN = r"^[^@]+@[^@]+$"


def alike(text: str) -> Column:
    """What alike ids or addresses have in common."""
    return F.upper(trim_space(text))


def persons(accounts: DataFrame, landed: DataFrame) -> DataFrame:
    """(customer_id, person) for all ``accounts``; accounts linked directly or through others have the same person.

    ``landed`` has customer_id and email from any load.  Accounts that share an id or
    address are linked to the smallest of them, so one that very many accounts share
    makes one link for each.  Most accounts share none and have no link.
    """
    # The first letter keeps ids and addresses apart.
    ids = accounts.select("customer_id", F.concat(F.lit("1"), alike("customer_id")).alias("shared"))
    addresses = landed.where("customer_id IS NOT NULL").select("customer_id", alike("email").alias("address")).where(F.col("address").rlike(ADDRESS_PATTERN))
    had = ids.unionByName(addresses.select("customer_id", F.concat(F.lit("2"), "address").alias("shared")))
    shared = had.groupBy("shared").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last")).where("b <> last")
    links = had.join(shared, "shared").select(F.col("customer_id").alias("a"), "b")
    found = smallest_reachable(links)
    person = F.coalesce("root", "customer_id").alias("person")
    return accounts.join(found, F.col("customer_id") == F.col("node"), "left").select("customer_id", person)


def merge_accounts(star: Star) -> DataFrame:
    """Store each account's ``person_key`` in the customer dimension and the fact; return all accounts.

    The key is the lowest that any of the person's accounts has.  The dimension keeps
    all members and their own keys; in the fact, only orders whose key changes are
    written.  A later refresh of the fact gives these orders their accounts' own keys
    again, so merge after it.
    """
    wh, spark = star.warehouse, star.warehouse.spark
    customers = wh.current(gold.DIM_CUSTOMERS)
    sold = star.orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    earlier = F.col("person_key") if "person_key" in customers.columns else F.lit(None).cast("long")
    members = customers.where("customer_id IS NOT NULL").select("customer_id", "DimCustomerKey", earlier.alias("earlier_key"))
    accounts = members.join(sold, "customer_id", "full")
    linked = accounts.join(persons(accounts, spark.read.parquet(wh.path("silver", "customers"))), "customer_id")
    totals = linked.groupBy("person").agg(
        F.min("DimCustomerKey").alias("person_key"), F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")
    )
    # Kept as it is now: the dimension that it is read from gets a new state below.
    folder = f"{wh.root}/_accounts/{uuid.uuid4().hex}"
    linked.drop("orders").join(totals, "person").select("customer_id", "DimCustomerKey", "person_key", "accounts", "orders", "earlier_key").write.parquet(folder)
    merged = spark.read.parquet(folder)

    keys = merged.select(F.col("customer_id").alias("account"), F.col("person_key").alias("of_person"))
    keyed = customers.drop("person_key").join(keys, F.col("customer_id") == F.col("account"), "left")
    wh.publish(gold.DIM_CUSTOMERS, keyed.withColumn("person_key", F.coalesce("of_person", "DimCustomerKey")).drop("account", "of_person"))

    changed = merged.where("NOT person_key <=> DimCustomerKey")
    moved = changed.select("customer_id", F.col("person_key").alias("DimCustomerKey"))
    orders = star.orders.join(sent_if_few(moved.select("customer_id")), "customer_id", "left_semi")
    # In the fact, their orders have the account's own key, the person's, or the one that an earlier run gave the person.
    keyed_anew = merged.where("NOT person_key <=> DimCustomerKey OR earlier_key <> DimCustomerKey")
    held = sent_if_few(keyed_anew.select(F.explode(F.array("DimCustomerKey", "person_key", "earlier_key")).alias("held_key")).distinct())

    def of_moved(fact: DataFrame, are: bool) -> DataFrame:
        return fact.join(held, null_safe_match(fact, held, ["DimCustomerKey"], ["held_key"]), "left_semi" if are else "left_anti")

    gold.build_fact_orders(wh, gold.fact_orders_frame(orders, moved, wh.current(gold.DIM_PRODUCTS)), among=of_moved)
    return merged.drop("earlier_key")


def merge_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account with its person's key, number of accounts and orders."""
    return merge_accounts(build_star(spark, source_dir))
