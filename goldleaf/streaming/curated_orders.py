"""Curated orders kept current from the bronze order stream.

Instead of recomputing silver orders over all of bronze on every run, each
micro-batch of newly landed bronze rows is cleansed (one row per order, the
latest landing winning) and upserted into the curated table, which is
partitioned by order year so a batch rewrites only the years it touches.
Replaying a micro-batch upserts the same rows again and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.session import file_stream
from goldleaf.plans.corrections import CURATED_ORDERS, apply_order_batch
from goldleaf.plans.silver import ORDERS_COLUMNS
from goldleaf.sources.tables import Warehouse


def run_curated_orders(
    spark: SparkSession,
    bronze_dir: str,
    checkpoint_dir: str,
    warehouse: Warehouse,
    target: str = CURATED_ORDERS,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert every not-yet-seen bronze order file into the curated table; return it."""
    schema = spark.read.parquet(bronze_dir).schema
    reader = file_stream(spark, schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_order_batch(warehouse, batch, target)

    query = (
        reader.parquet(bronze_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = warehouse.current(target)
    if current is None:
        raise RuntimeError("the curated orders stream published no state")
    return current.select(*ORDERS_COLUMNS)
