"""Expected orders of the coming year, for stock and staff planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.plans.reports import current_product_attributes, orders

#: A year counts this much of what the year after it counts.
FADING = 0.5


def monthly_forecast(history: DataFrame, year: int) -> DataFrame:
    """(category, month_number, forecast) for ``year``, from (category, year, month_number, orders) of earlier years.

    A category is expected to have its orders of the year before, times the growth
    from year to year, spread over the months like those of past years.  Growth and
    months are taken from all categories together, because one category has few orders
    a month, and recent years count more.  Rows of ``year`` or later are ignored.
    """
    past = history.where(F.col("year") < year)
    weight = F.pow(F.lit(FADING), F.lit(year - 1) - F.col("year"))
    # A year's orders are the base of the next one's growth, and weigh as much as that year's.
    base = F.when(F.col("year") < year - 1, F.col("orders") * weight / FADING)
    growth = past.agg(
        F.sum(F.col("orders") * weight).alias("weighed"),
        F.sum(base).alias("base"),
    ).select(F.coalesce(F.col("weighed") / F.col("base"), F.lit(1.0)).alias("growth"), "weighed")
    months = past.groupBy("month_number").agg(F.sum(F.col("orders") * weight).alias("of_month"))
    level = past.groupBy("category").agg(F.coalesce(F.sum(F.when(F.col("year") == year - 1, F.col("orders"))), F.lit(0)).alias("level"))
    # One row of growth, twelve of months: neither grows with the data.
    calendar = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_number")).join(F.broadcast(months), "month_number", "left")
    expected = F.col("level") * F.col("growth") * F.coalesce("of_month", F.lit(0)) / F.col("weighed")
    return calendar.join(F.broadcast(growth)).select("category", "month_number", expected.alias("forecast"))


def category_order_forecast(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Each category's expected orders in every month of a year, beside the real ones and those of the year before.

    Orders of unknown products form a category of their own, whose name is NULL.
    Categories that had no order before the year are left out.
    """
    # Orders are summed by product first: the catalogue is all that meets its categories.
    sold = orders(spark, source_dir).where("order_date IS NOT NULL")
    sold = sold.groupBy("product_id", "year", F.month("order_date").alias("month_number")).agg(F.count(F.lit(1)).alias("orders"))
    products = current_product_attributes(spark, source_dir).select(F.col("product_id").alias("known_id"), "category")
    history = sold.join(products, F.col("product_id") == F.col("known_id"), "left")
    history = history.groupBy("category", "year", "month_number").agg(F.sum("orders").alias("orders"))

    of_year = lambda y: F.coalesce(F.sum(F.when(F.col("year") == y, F.col("orders"))), F.lit(0))
    counts = history.groupBy(F.col("category").alias("c"), F.col("month_number").alias("m")).agg(
        of_year(year).alias("actual"), of_year(year - 1).alias("last_year")
    )
    same = F.col("category").eqNullSafe(F.col("c")) & (F.col("month_number") == F.col("m"))
    return monthly_forecast(history, year).join(counts, same, "left").select(
        "category",
        F.make_date(F.lit(year), F.col("month_number"), F.lit(1)).alias("month"),
        "forecast",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("actual", "last_year")],
    )
