"""Interim tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from goldleaf.session import new_run_root


def written(frame: DataFrame, label: str) -> DataFrame:
    """The rows, written as a table in the shared folder and read again.

    What follows then starts from files that outlive any executor, and Spark
    knows their size when it chooses how to join.
    """
    path = f"{new_run_root(frame.sparkSession, label)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
