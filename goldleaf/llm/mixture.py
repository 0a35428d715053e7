"""Mixing sources to target weights, in whole blocks of equal size."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.tables import written

#: No document is used more often than this.
REPEATS = 3
BLOCK = 32
SHARD = 2_000_000


def apportion(rows: DataFrame, group: list[str], share: str, seats: str) -> DataFrame:
    """The rows with ``quota``: whole seats by highest quotients share / 1, / 3, / 5 ... within each group.

    This is Sainte-Lague's method.  Rounding every share by a divisor that is
    slightly too large leaves at most one seat a row; only these are dealt out
    one by one.  ``rows`` has a unique column ``key``, which also breaks ties.
    """
    all_ = Window.partitionBy(*group)
    n, total = F.count("*").over(all_), F.sum(share).over(all_)
    room = F.greatest(F.col(seats) - n / 2, F.lit(0))
    first = F.when(total > 0, F.greatest(F.floor(F.col(share) / total * room + 0.5), F.lit(0))).otherwise(0).cast("long")
    rows = rows.withColumns({"q_first": first, "q_more": F.when(total > 0, F.ceil(F.col(share) / total * (n + 1)) + 1).otherwise(0).cast("int")})
    rows = rows.withColumn("q_left", F.col(seats) - F.sum("q_first").over(all_))
    quotient = F.col(share) / (2 * (F.col("q_first") + F.col("nth")) + 1)
    next_ = rows.where("q_more > 0").select(*group, "key", "q_left", share, "q_first", F.explode(F.sequence(F.lit(0), F.col("q_more") - 1)).alias("nth"))
    best = next_.withColumn("place", F.row_number().over(all_.orderBy(quotient.desc(), "key", "nth"))).where("place <= q_left")
    won = best.groupBy(*group, "key").agg(F.count("*").alias("q_won"))
    keys = [*group, "key"]
    won = won.select(*[F.col(c).alias(f"w_{c}") for c in keys], "q_won")
    joined = rows.join(won, reduce(and_, [F.col(c).eqNullSafe(F.col(f"w_{c}")) for c in keys]), "left")
    kept = [c for c in rows.columns if not c.startswith("q_")]
    return joined.select(*kept, (F.col("q_first") + F.coalesce("q_won", F.lit(0))).alias("quota"))


def targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, weight, source_size) with ``target``: the total by weight, no more than REPEATS times a source.

    What a full source leaves goes to the others by weight.  Sources fill up in
    the order of size by weight, so running sums show which do.
    """
    fill = F.col("source_size") * REPEATS / F.col("weight")
    order = Window.orderBy(fill, F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(F.col("source_size") * REPEATS).over(before), F.lit(0))) / F.sum("weight").over(after)
    # The first source that doesn't fill up sets the level of all after it.
    rows = sizes.withColumns({"level": level, "fill": fill})
    rows = rows.withColumn("level", F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "level"))).over(every)["level"])
    return rows.select("source", "weight", "source_size", F.least(F.col("source_size") * REPEATS * 1.0, F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, size: Column, weights: DataFrame | None = None, seed: int = 7) -> DataFrame:
    """The documents with ``mix``: size, source_size, target, taken and start.

    ``weights`` has a row (source, weight) for each source; by default sources
    weigh 1, 2, 3, repeating, in the order of their names, null last.  Each
    source is dealt into shards of about SHARD words.  Blocks of BLOCK words go
    to sources, and from sources to their shards, by highest quotients.  A shard
    lays its documents in a seeded random order and takes its blocks from the
    start, going round again where they are more than it has.  So a document is
    taken whole, up to REPEATS times, but for the one in which a quota ends:
    ``taken`` counts its words, repeats included.

    A document of size zero or null is never taken.  A source whose name is null
    is one of its own.  Repeated rows and ids are documents of their own.  All
    columns are returned; one named mix is replaced.  Runs over the same rows agree.
    """
    row = [c for c in docs.columns if c.lower() != "mix"]
    name = docs["source"].cast("string")
    docs = docs.select(F.struct(*[docs[c] for c in row]).alias("row"), name.alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), docs["doc_id"]).alias("draw"))
    # Of each document only its size is shuffled; texts are read once more at the end, where they meet small tables.
    sizes = written(docs.groupBy("source", "draw", "size").agg(F.count("*").alias("copies")), "mix-sizes")
    words = F.col("size") * F.col("copies")
    sources = sizes.groupBy("source").agg(F.sum(words).alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", (place - 1) % 3 + 1)
    else:
        sources = sources.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")), "left").fillna({"weight": 0}).where("weight > 0").drop("named")
    sources = written(targets(sources).withColumn("shards", F.greatest(F.ceil(F.col("source_size") / SHARD), F.lit(1))), "mix-sources")

    seats = sources.withColumns({"key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "seats": F.round(F.sum("target").over(Window.partitionBy()) / BLOCK), "all": F.lit(0)})
    quotas = apportion(seats, ["all"], "target", "seats").select(F.col("source").alias("from"), "source_size", "target", "shards", F.col("quota").alias("source_quota"))
    quotas = written(quotas, "mix-quotas")
    in_shards = lambda rows: rows.join(quotas, F.col("source").eqNullSafe(F.col("from"))).withColumn("shard", F.pmod(F.col("draw"), F.col("shards")))
    placed = in_shards(sizes)

    shards = placed.groupBy("from", "shard", "source_quota").agg(F.sum(words).alias("shard_size")).withColumn("key", F.col("shard"))
    shards = apportion(shards, ["from"], "shard_size", "source_quota")
    shards = shards.select(F.col("from").alias("of"), F.col("shard").alias("nth"), "shard_size", F.least(F.col("quota") * BLOCK, F.col("shard_size") * REPEATS).alias("take"))
    of_shard = F.col("from").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("nth"))
    line = Window.partitionBy("from", "shard").orderBy(F.xxhash64("draw"), "draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    place = F.struct(F.xxhash64("draw").alias("at"), "draw", "size")
    # The one place in each shard's order where its last round ends, and how many words that round takes there.
    ends = placed.join(shards, of_shard).withColumn("left", F.col("take") % F.col("shard_size") - (F.sum(words).over(line) - words))
    ends = ends.where((F.col("left") >= 0) & (F.col("left") < words))
    ends = written(ends.select("of", "nth", F.floor(F.col("take") / F.col("shard_size")).alias("rounds"), place.alias("end"), "left", "copies"), "mix-ends")

    out = in_shards(docs).join(ends, of_shard, "left").withColumns({"place": place, "before": F.lit(0)})
    if not ends.where("copies > 1").isEmpty():
        # Rows that share an id and a size share a place; where a round ends among them, they take turns.
        tied = F.coalesce((F.col("place") == F.col("end")) & (F.col("copies") > 1), F.lit(False))
        turns = F.row_number().over(Window.partitionBy("from", "shard").orderBy(F.xxhash64(F.to_json("row")))) - 1
        out = out.where(~tied).unionByName(out.where(tied).withColumn("before", turns))
    here = F.greatest(F.least(F.col("left") - F.col("before") * F.col("size"), F.col("size")), F.lit(0))
    last = F.when(F.col("place") < F.col("end"), F.col("size")).when(F.col("place") == F.col("end"), here).otherwise(0)
    out = out.withColumn("taken", (F.coalesce("rounds", F.lit(0)) * F.col("size") + last).cast("long"))
    return out.select(*[F.col("row")[c].alias(c) for c in row], F.struct("size", "source_size", "target", "taken").alias("mix"))
