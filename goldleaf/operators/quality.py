"""Data-quality rules (expectations) and table profiles.

A rule set maps a rule name to a SQL predicate.  A row passes a rule only
when the predicate is TRUE; NULL counts as a failure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.functions.columns import is_blank

ALL_RULES = "all rules"


def passes(rule: str) -> Column:
    return F.coalesce(F.expr(rule), F.lit(False))


def passes_all(rules: Mapping[str, str]) -> Column:
    out = F.lit(True)
    for predicate in rules.values():
        out = out & passes(predicate)
    return out


def expect_all_or_drop(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Rows passing every rule; the filter works on batches and streams alike."""
    return df.where(passes_all(rules))


def rule_failure_counts(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule, plus ``all rules``: failed, passed and total rows, in one pass."""
    aggs = [F.count_if(~passes(p)).alias(f"r{i}") for i, p in enumerate(rules.values())]
    aggs.append(F.count_if(~passes_all(rules)).alias("rall"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    counts = df.agg(*aggs)
    names = list(rules.keys()) + [ALL_RULES]
    cols = [f"r{i}" for i in range(len(rules))] + ["rall"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule_name"), F.col(c).alias("failed_rows")) for n, c in zip(names, cols)])
    )
    return counts.select(stacked.alias("r"), "total").select(
        F.col("r.rule_name").alias("rule_name"),
        F.col("r.failed_rows").cast("long").alias("failed_rows"),
        (F.col("total") - F.col("r.failed_rows")).cast("long").alias("passed_rows"),
        F.col("total").cast("long").alias("total_rows"),
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: total, NULL and blank rows, and distinct non-NULL values, in one pass.

    Distinct counts are exact; Spark plans them as one expand-and-aggregate
    over all columns.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & is_blank(c)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("null_rows"),
                F.col(f"b{i}").cast("long").alias("blank_rows"),
                F.col(f"d{i}").cast("long").alias("distinct_values"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return row.select(F.explode(entries).alias("e"), "total").select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("total").cast("long").alias("total_rows"),
        "e.null_rows",
        "e.blank_rows",
        "e.distinct_values",
    )
