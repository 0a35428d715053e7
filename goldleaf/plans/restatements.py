"""How reported revenue changed after the fact, as late orders and corrections landed.

Reports over curated orders show what has landed so far.  An order that lands
late, or lands again with another amount or date, changes months that were
reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions.columns import month_start, parse_day, utc_day
from goldleaf.plans import silver
from goldleaf.plans.gold import MONEY
from goldleaf.sources.landing import RESCUED


def order_changes(bronze: DataFrame) -> DataFrame:
    """(order_month, report_month, orders, revenue): what each landing month adds to and takes from order months.

    An order stands as its latest row says.  Of the rows that landed in one month
    only the last can stand at its end, and it replaces the one of the month
    before in which the order landed: that one's count and amount are taken back.
    """
    landed = bronze.drop(RESCUED).withColumn("report_month", month_start(utc_day("landed_at")))
    amount = F.coalesce(F.col("total_amount").try_cast("decimal(38,2)"), F.lit(0))
    states = silver.latest_order_rows(landed, "report_month").select(
        "order_id", "report_month", F.struct(month_start(parse_day("order_date")).alias("order_month"), amount.alias("amount")).alias("state")
    )
    states = states.withColumn("before", F.lag("state").over(Window.partitionBy("order_id").orderBy("report_month")))
    entry = lambda state, sign: F.struct(
        F.col(f"{state}.order_month").alias("order_month"), F.lit(sign).alias("orders"), (F.col(f"{state}.amount") * F.lit(sign)).alias("revenue")
    )
    entries = states.select("report_month", F.inline(F.array(entry("state", 1), entry("before", -1))))
    return entries.where("order_month IS NOT NULL").groupBy("order_month", "report_month").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


def monthly_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue of each order month at the end of every month in which they changed.

    Amounts are rounded to cents before they are added up; missing and infinite
    ones add nothing.  The last row of an order month is what curated orders hold now.
    """
    changes = order_changes(silver.bronze_rows(spark, source_dir, "orders")).where("orders <> 0 OR revenue <> 0")
    so_far = Window.partitionBy("order_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "order_month",
        "report_month",
        F.sum("orders").over(so_far).alias("orders"),
        F.sum("revenue").over(so_far).cast(MONEY).alias("revenue"),
        F.col("revenue").cast(MONEY).alias("revenue_change"),
    )
