"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.session import new_run_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link: the smallest node that links lead to from it.

    ``links`` has columns a and b of one type, in any direction; nodes linked to
    themselves only are left out.  Each round points every node at the smallest
    of its parents, links its other parents to that one, then does the same for
    the parents themselves, so that paths shrink to a power.  Joins have one row
    a node on one side, so a node with very many links can be split.  What a round
    leaves is written to the shared folder, where it outlives any executor.
    """
    spark = links.sparkSession
    folder, rounds = new_run_root(spark, "links"), 0
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).where("node <> parent").distinct()
    while True:
        edges.write.parquet(f"{folder}/{rounds}")
        edges, rounds = spark.read.schema(edges.schema).parquet(f"{folder}/{rounds}"), rounds + 1
        least = edges.groupBy("node").agg(F.min("parent").alias("root"))
        up = least.select(F.col("node").alias("parent"), F.col("root").alias("above"))
        state = edges.join(up, "parent", "left").agg(F.count("*").alias("n"), F.count_distinct("node").alias("nodes"), F.count("above").alias("open")).first()
        if state.n == state.nodes and not state.open:
            return edges.select("node", F.col("parent").alias("root"))
        joined = edges.join(least, "node")
        pairs = F.array(F.struct("node", F.col("root").alias("parent")), F.struct(F.col("parent").alias("node"), F.col("root").alias("parent")))
        stars = joined.select(F.inline(pairs)).where("node <> parent").distinct()
        least = stars.groupBy("node").agg(F.min("parent").alias("above")).withColumnRenamed("node", "parent")
        edges = stars.join(least, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent")).distinct()
