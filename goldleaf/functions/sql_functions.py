"""Named scalar functions callable from SQL and from column expressions.

SQL-bodied functions are inlined by the optimizer, so they cost nothing
over writing the expression by hand.  The Python variant exists for logic
that SQL cannot express; it is Arrow-batched, never row-at-a-time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Discounted price: 90% of the price, unrounded.
DISCOUNT_FUNCTION = "discount_func"
DISCOUNT_RATE = "0.90"
UPPER_FUNCTION = "upper_func"
PY_UPPER_FUNCTION = "py_upper_func"


def register_discount(spark: SparkSession, name: str = DISCOUNT_FUNCTION) -> str:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_price DOUBLE) "
        f"RETURNS DOUBLE RETURN p_price * {DISCOUNT_RATE}"
    )
    return name


def register_upper(spark: SparkSession, name: str = UPPER_FUNCTION) -> str:
    """Full Unicode upper case (e.g. 'ß' becomes 'SS'); NULL stays NULL."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_text STRING) RETURNS STRING RETURN upper(p_text)"
    )
    return name


@F.pandas_udf(T.StringType())
def _py_upper(values: pd.Series) -> pd.Series:
    return values.str.upper()


def register_python_upper(spark: SparkSession, name: str = PY_UPPER_FUNCTION) -> str:
    """The same upper-casing as a vectorised Python function, NULL-safe."""
    spark.udf.register(name, _py_upper)
    return name
