"""Raw landing tables and the bronze typing rules.

Each raw dataset lands as Parquet files whose rows carry the file they came
in (``source_file``) and its arrival time (``landed_at``).  Bronze keeps
every landed row, typed to the declared schema; a value that does not fit
its declared type becomes NULL and its original text is kept as JSON in
``_rescued_data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.functions.columns import strict_int
from goldleaf.session import use_utc

RESCUED = "_rescued_data"

# Raw table of each dataset name.
RAW_TABLES = {
    "orders": "raw_orders",
    "customers": "raw_customers",
    "products": "raw_products",
    "regions": "raw_regions",
}

# Declared bronze types that differ from the landed ones.
DECLARED_TYPES = {
    "orders": {"quantity": T.IntegerType()},
    "customers": {},
    "products": {},
    "regions": {},
}


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Batch scan of one raw table stored as ``<source_dir>/<table>.parquet``.

    Landed times are UTC, so the session computes days and months in UTC.
    """
    use_utc(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def read_dataset(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    return read_raw(spark, source_dir, RAW_TABLES[dataset])


def declared_schema(landed: T.StructType, overrides: dict[str, T.DataType]) -> T.StructType:
    """The landed schema with declared types swapped in."""
    return T.StructType(
        [T.StructField(f.name, overrides.get(f.name, f.dataType), True) for f in landed.fields]
    )


_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
_FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)


def _typed(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """The value in the target type, or NULL when it does not fit."""
    if source == target:
        return value
    if isinstance(source, T.StringType) and isinstance(target, _INTEGRAL):
        return strict_int(value, target.simpleString())
    if isinstance(source, _FRACTIONAL) and isinstance(target, _INTEGRAL):
        whole = value == F.floor(value)
        return F.when(whole, value.try_cast(target)).otherwise(F.lit(None).cast(target))
    return value.try_cast(target)


def conform(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Type a landed frame to the expected schema, rescuing misfits.

    Columns come out in expected order, then ``_rescued_data``.  A value
    whose conversion fails becomes NULL and is kept, as landed, in the JSON
    object of ``_rescued_data``; so is any landed column the schema does not
    name.  A clean row has a NULL ``_rescued_data``.  Missing columns are
    NULL.  No row is dropped.
    """
    landed = {f.name.lower(): f for f in df.schema.fields}
    out: list[Column] = []
    misfits: list[Column] = []
    for field in expected.fields:
        src = landed.get(field.name.lower())
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = F.col(f"`{src.name}`")
        typed = _typed(raw, src.dataType, field.dataType)
        out.append(typed.alias(field.name))
        if src.dataType != field.dataType:
            misfits.append(F.when(raw.isNotNull() & typed.isNull(), raw).alias(field.name))
    expected_names = {f.name.lower() for f in expected.fields}
    for name, src in landed.items():
        if name not in expected_names and name != RESCUED:
            misfits.append(F.col(f"`{src.name}`").alias(src.name))
    if misfits:
        as_json = F.to_json(F.struct(*misfits))
        rescued = F.when(as_json != "{}", as_json)
    else:
        rescued = F.lit(None).cast("string")
    return df.select(*out, rescued.alias(RESCUED))


def bronze_frame(raw: DataFrame, dataset: str) -> DataFrame:
    """Bronze rows of a raw dataset, typed and rescued, as one batch plan."""
    expected = declared_schema(raw.schema, DECLARED_TYPES[dataset])
    return conform(raw, expected)
