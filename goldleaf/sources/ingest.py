"""Incremental file ingest into bronze.

A landing folder is read as a stream of new files.  The stream's checkpoint
remembers which files were landed, so a rerun reads only new files.  Each run
drains what is there and stops (``availableNow``); bronze is read back only
after the stream has finished.

The landed schema is inferred the first time a dataset is seen and stored;
it stays the expected one.  A later file is read with its own schema: values
of changed columns are typed to the expected type where they fit, and what
doesn't fit or has no column is kept in ``_rescued_data``.

Bronze has a sub-folder for each micro-batch, so a replayed batch replaces its
own output.  Two further columns, which ``read_bronze`` leaves out unless asked,
tell the batch of a row and how its file's schema differed.

Rows may be taken back or blanked later (``goldleaf.plans.withdrawal``,
``goldleaf.plans.erasure``).  Each load looks up what was, so that the same
files, landed again, don't bring it back.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from goldleaf.session import file_stream
from goldleaf.sources.landing import DECLARED_TYPES, RESCUED, conform, declared_schema
from goldleaf.sources.tables import Warehouse, read_if_any

#: Bronze columns besides the landed ones: the batch that brought a row, and how its file's schema differed.
BATCH, DRIFT = "_batch", "_drift"
#: What tells who a customer is, in any layer.
PERSONAL_COLUMNS = ["email", "domains", "full_name", "first_name", "last_name", "city", RESCUED]


def _read_stored_schema(spark: SparkSession, location: str) -> T.StructType | None:
    try:
        rows = spark.read.text(location).collect()
    except Exception as err:  # an absent folder is the first sight of the dataset
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if not rows:
        return None
    return T.StructType.fromJson(json.loads(rows[0][0]))


def landing_schema(spark: SparkSession, landing_dir: str, location: str) -> T.StructType:
    """Schema of a landing folder: inferred on first sight, then reused.

    Inference reads file footers only.  The schema is stored as one line of
    JSON text under ``location`` (shared storage), written with Spark so it
    works on any file system Spark can write.
    """
    stored = _read_stored_schema(spark, location)
    if stored is not None:
        return stored
    inferred = spark.read.option("recursiveFileLookup", "true").parquet(landing_dir).schema
    spark.createDataFrame([(inferred.json(),)], "schema string").coalesce(1).write.mode(
        "overwrite"
    ).text(location)
    return inferred


def _check_name(dataset: str) -> None:
    if not dataset or not dataset.strip():
        raise ValueError("a dataset name is required")


def _start(spark: SparkSession, dataset: str, landing_root: str, warehouse: Warehouse) -> StreamingQuery:
    landing_dir = f"{landing_root.rstrip('/')}/{dataset}"
    landed = landing_schema(spark, landing_dir, warehouse.schema_location(dataset))
    expected = declared_schema(landed, DECLARED_TYPES.get(dataset, {}))
    return stream_to_bronze(
        spark, landing_dir, warehouse.path("bronze", dataset), warehouse.checkpoint(f"bronze_{dataset}"), expected, landed,
        prepare=lambda rows: without_taken_back(warehouse, dataset, rows),
    )


def taken_back_location(warehouse: Warehouse, dataset: str) -> str:
    """Where the names of files are kept that must not land again."""
    return f"{warehouse.root}/_withdrawn/{dataset}"


def blanked_location(warehouse: Warehouse, dataset: str) -> str:
    """Where the keys are kept whose values must not land again; other columns there name what is blanked."""
    return f"{warehouse.root}/_erased/{dataset}"


def blank(rows: DataFrame, keys: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The rows, with NULL in these columns where ``keys`` has the row's key."""
    listed = keys.select(F.col(key).alias("__listed")).distinct()
    joined = rows.join(listed, rows[key] == listed["__listed"], "left")
    found = F.col("__listed").isNotNull()
    return joined.select(*[F.when(~found, rows[c]).alias(c) if c in columns else rows[c] for c in rows.columns])


def without_taken_back(warehouse: Warehouse, dataset: str, rows: DataFrame) -> DataFrame:
    """Bronze rows without those of withdrawn files, and without erased values."""
    files = read_if_any(warehouse.spark, taken_back_location(warehouse, dataset))
    if files is not None:
        rows = rows.join(files.select("source_file").distinct(), "source_file", "left_anti").select(rows.columns)
    erased = read_if_any(warehouse.spark, blanked_location(warehouse, dataset))
    if erased is not None:
        key, *_ = erased.columns
        rows = blank(rows, erased, key, [c for c in PERSONAL_COLUMNS if c in rows.columns])
    return rows


def read_bronze(spark: SparkSession, warehouse: Warehouse, dataset: str, everything: bool = False) -> DataFrame:
    """A dataset's landed rows; with ``everything``, also their batch and how their files' schemas differed."""
    rows = spark.read.parquet(warehouse.path("bronze", dataset))
    return rows if everything else rows.drop(BATCH, DRIFT)


def load_bronze(
    spark: SparkSession, dataset: str, landing_root: str, warehouse: Warehouse
) -> DataFrame:
    """Land one named dataset, known or not; the name selects source, target and checkpoint.

    ``landing_root/<dataset>`` is the landing folder; bronze goes to the
    warehouse's ``bronze/<dataset>`` folder with its own checkpoint and
    stored schema.  Columns that appear or change type later lose no value.  An empty name is rejected before anything is read.
    The bronze folder is read back only after the stream has finished.
    """
    _check_name(dataset)
    _start(spark, dataset, landing_root, warehouse).awaitTermination()
    return read_bronze(spark, warehouse, dataset)


def load_bronze_all(
    spark: SparkSession, datasets: list[str], landing_root: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Land several datasets at once: their streams run side by side, each with its own checkpoint."""
    for dataset in datasets:
        _check_name(dataset)
    queries = [_start(spark, d, landing_root, warehouse) for d in datasets]
    for query in queries:
        query.awaitTermination()
    return {d: read_bronze(spark, warehouse, d) for d in datasets}


# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def files_by_schema(paths: DataFrame) -> list[list[str]]:
    """New files in groups of one schema; footers are read by the executors.

    Only (schema text, path) pairs come back, one per new file of the
    micro-batch, and the number of distinct schemas is small.  Where pyarrow
    can't open the storage, Spark reads the footers one by one.
    """
    out = T.StructType([T.StructField("path", T.StringType()), T.StructField("schema", T.StringType())])

    def footers(batches):
        import pandas as pd
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def footer_schema(path: str) -> str | None:
            if path.startswith("file:") and not path.startswith("file://"):
                path = "file://" + path[len("file:"):]
            try:
                fs, inner = pafs.FileSystem.from_uri(path)
            except (pa.ArrowException, OSError):
                return None
            with fs.open_input_file(inner) as f:
                return pq.read_schema(f).remove_metadata().to_string()

        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"], "schema": [footer_schema(p) for p in pdf["path"]]})

    groups: dict[str, list[str]] = {}
    for row in paths.select("path").mapInPandas(footers, out).collect():
        schema = row["schema"] or paths.sparkSession.read.parquet(row["path"]).schema.json()
        groups.setdefault(schema, []).append(row["path"])
    return [sorted(files) for files in groups.values()]


def schema_drift(found: T.StructType, usual: T.StructType) -> Column:
    """Which columns have another type than usual or are new, in alphabetical order; NULL if none."""
    known = {f.name.lower(): f.dataType for f in usual.fields}
    changed = sorted(f.name for f in found.fields if known.get(f.name.lower(), f.dataType) != f.dataType)
    new = sorted(f.name for f in found.fields if f.name.lower() not in known)
    named = F.struct(F.lit(",".join(changed)).alias("changed_columns"), F.lit(",".join(new)).alias("new_columns"))
    return F.when(F.lit(bool(changed or new)), named)


def stream_to_bronze(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    expected: T.StructType,
    landed: T.StructType | None = None,
    max_files_per_batch: int | None = 10_000,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> StreamingQuery:
    """Start appending every not-yet-landed file of a folder to bronze; it stops when drained.

    A file stream can only read files of one schema, so the stream carries
    just the paths of new files (``binaryFile`` source, content never read).
    Each micro-batch groups its new files by their own schema (footers read
    on the executors), reads each group with that schema in one scan and
    conforms it to the expected schema (misfits and new columns go to
    ``_rescued_data``).  Only the micro-batch's file list reaches the driver;
    ``max_files_per_batch`` bounds it.  ``landed`` is the usual schema of files,
    if it isn't the expected one; ``prepare`` may change rows before they are written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = []
        for files in files_by_schema(batch):
            rows = spark.read.parquet(*files)
            parts.append(conform(rows, expected).withColumn(DRIFT, schema_drift(rows.schema, landed or expected)))
        if parts:
            prepare(reduce(DataFrame.unionByName, parts)).write.mode("overwrite").parquet(f"{bronze_dir}/{BATCH}={batch_id}")

    listing = (
        file_stream(spark, BINARY_FILE_SCHEMA).format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_batch:
        listing = listing.option("maxFilesPerTrigger", str(max_files_per_batch))
    return (
        listing.load(landing_dir)
        .select("path")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def ingest_drifting(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    expected: T.StructType,
    max_files_per_batch: int | None = 10_000,
) -> DataFrame:
    """Land a folder whose files change column types or add columns, under a schema given by the caller."""
    stream_to_bronze(spark, landing_dir, bronze_dir, checkpoint_dir, expected, max_files_per_batch=max_files_per_batch).awaitTermination()
    with_rescue = T.StructType([*expected.fields, T.StructField(RESCUED, T.StringType())])
    return spark.read.schema(with_rescue).option("recursiveFileLookup", "true").parquet(bronze_dir)


def schema_drift_report(bronze: DataFrame) -> DataFrame:
    """Per landed file: columns whose type changed or that are new, its rows, and those with rescued values.

    ``bronze`` holds everything that ``read_bronze`` can give.
    """
    names = [F.coalesce(F.col(f"{DRIFT}.{c}"), F.lit("")).alias(c) for c in ("changed_columns", "new_columns")]
    return bronze.groupBy("source_file", *names).agg(F.count(F.lit(1)).alias("rows"), F.count(RESCUED).alias("rescued_rows"))
