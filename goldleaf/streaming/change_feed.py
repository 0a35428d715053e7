"""Streaming readers of a table's change feed.

A change feed row has a commit id (``commit_version``), an operation
(``change_type``: insert, update_preimage, update_postimage, delete), the
key and the new values.  A commit is never split across files, so it is
never split across micro-batches either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.session import file_stream
from goldleaf.sources.tables import Warehouse

INSERT = "insert"
PREIMAGE = "update_preimage"
DELETE = "delete"
FEED_COLUMNS = ["commit_version", "change_type", "product_id", "price", "commit_ts"]


def _feed_stream(spark: SparkSession, feed_dir: str, schema: T.StructType) -> DataFrame:
    return file_stream(spark, schema).option("recursiveFileLookup", "true").parquet(feed_dir)


def insert_only_commits(batch: DataFrame) -> DataFrame:
    """Rows of the commits whose every row is an insert."""
    changing = batch.where(F.col("change_type") != F.lit(INSERT)).select("commit_version").distinct()
    return batch.join(changing, "commit_version", "left_anti")


def run_append_only(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str, schema: T.StructType
) -> DataFrame:
    """Keep the commits that only insert, skipping any commit that changes rows.

    Each micro-batch's kept rows are written to a folder named by batch id,
    so a replayed batch overwrites its own output instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        insert_only_commits(batch.select(*FEED_COLUMNS)).write.mode("overwrite").parquet(
            f"{out_dir}/batch-{batch_id:09d}"
        )

    query = (
        _feed_stream(spark, feed_dir, schema)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out_dir).select(*FEED_COLUMNS)


def latest_change_per_key(changes: DataFrame) -> DataFrame:
    """Per product: the row of the last commit touching it (post-images, not pre-images).

    ``max`` over a struct led by the commit id is an ordinary partial
    aggregate, so it is idempotent under replay and works as streaming state.
    """
    rows = changes.where(F.col("change_type") != F.lit(PREIMAGE))
    last = F.max(F.struct("commit_version", "change_type", "price", "commit_ts")).alias("last")
    return rows.groupBy("product_id").agg(last)


def current_from_latest(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("last.change_type") != F.lit(DELETE)).select(
        "product_id",
        F.col("last.price").alias("price"),
        F.col("last.commit_version").alias("last_version"),
        F.col("last.commit_ts").alias("last_commit_ts"),
    )


def run_apply_changes(
    spark: SparkSession,
    feed_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    warehouse: Warehouse,
    target: str = "gold.product_prices",
) -> DataFrame:
    """Keep a current price per product by applying the feed in commit order.

    The per-product latest change is streaming aggregation state (kept in
    the checkpoint's state store, restored on restart); after each
    micro-batch the full state, deletes included as tombstones, is published
    as the table's next state.  The current prices drop the tombstones.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.publish(target, batch)

    query = (
        latest_change_per_key(_feed_stream(spark, feed_dir, schema))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = warehouse.current(target)
    if state is None:
        raise RuntimeError("the change feed stream published no state")
    return current_from_latest(state)
