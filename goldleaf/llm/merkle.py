"""A Merkle tree over a table: one digest that any change of a row changes, and a proof for every row.

Each source has a tree of its own, whose leaves are its rows; the trees' roots are
the leaves of one more tree.  A manifest so tells which sources of two copies of a
corpus differ before any row is compared, and a row can be checked against the
root alone, with its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.positions import placed
from goldleaf.llm.tables import written

#: Nodes that share a parent.
ARITY = 16
STEP = "struct<before:string,after:string>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row, in hex: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def siblings_text(proof: Column) -> Column:
    """All siblings of a proof, one after another."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """The nodes with ``up``, their parent's place, and ``step``, the digests of siblings before and after them.

    Nodes are joined with themselves on the parent's place, which is computed from
    their own; siblings are those at an offset from 1 to arity - 1 within the run
    (for two of them, where the last bit differs).  So each node crosses the network
    once, not once for each sibling, and no key has more than ``arity`` rows.
    """
    nodes = nodes.withColumn("up", F.expr(f"at div {arity}"))
    others = nodes.select(F.col("tree").alias("s_tree"), F.col("up").alias("s_up"), F.col("at").alias("s_at"), F.col("digest").alias("s_digest"))
    offset = F.pmod(F.col("s_at") - F.col("at"), F.lit(arity))
    joined = nodes.join(others, (F.col("tree") == F.col("s_tree")) & (F.col("up") == F.col("s_up")) & (offset > 0), "left")
    found = F.collect_list(F.when(F.col("s_at").isNotNull(), F.struct("s_at", "s_digest")))
    rows = joined.groupBy(*nodes.columns).agg(F.sort_array(found).alias("found"))
    side = lambda keep: F.array_join(F.transform(F.filter("found", keep), lambda s: s["s_digest"]), "")
    step = F.struct(side(lambda s: s["s_at"] < F.col("at")).alias("before"), side(lambda s: s["s_at"] > F.col("at")).alias("after"))
    return rows.withColumn("step", step).drop("found")


def grown(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The levels of all trees, from the leaves up: (tree, at, last, digest) each, without trees that ended below."""
    levels, last = [leaves], leaves.agg(F.max("last")).first()[0] or 0
    while last:
        first = with_siblings(levels[-1].select("tree", "at", "last", "digest").where("last > 0"), arity).where(f"at % {arity} = 0")
        digest = F.sha2(F.concat("step.before", "digest", "step.after"), 256)
        levels.append(written(first.select("tree", F.col("up").alias("at"), F.expr(f"last div {arity}").alias("last"), digest.alias("digest")), "merkle-level"))
        last //= arity
    return levels


def proven(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``top`` (what their tree's root has in ``tops``) and ``proof``, which ends with the root's own.

    ``tops`` has a row (tree, top, proof) for each tree.
    """
    above = None
    for level in reversed(levels):
        ended = level.where("last = 0").select("tree", "at").join(tops, "tree").select("tree", "at", "top", "proof")
        # A root has no siblings in its tree, so its proof is the one from above it.
        own = level.where("last = 0").join(ended.drop("at"), "tree").select(*level.columns, "top", "proof")
        if above is not None:
            parents = above.select(F.col("tree").alias("u_tree"), F.col("at").alias("u_at"), "top", F.col("proof").alias("u_proof"))
            inner = with_siblings(level.where("last > 0"), arity).join(parents, (F.col("tree") == F.col("u_tree")) & (F.col("up") == F.col("u_at")))
            own = own.union(inner.select(*level.columns, "top", F.concat(F.array("step"), "u_proof")))
        above = own if level is levels[0] else written(own, "merkle-proofs")
    return above


def manifest(docs: DataFrame, columns: list[str], keep: dict[str, Column] | None = None, arity: int = ARITY) -> DataFrame:
    """doc_id, leaf, subroot, root and proof of every row, and the columns of ``keep``.

    A row's leaf is the digest of its ``columns``.  Within a source leaves ascend by
    doc_id.  Every ``arity`` consecutive nodes of a level, or what is left at its end,
    become the digest of their digests, until one remains: the subroot.  Subroots in
    the order of their sources, null first, give the root in the same way.  ``proof``
    lists for each step from the leaf to the root the siblings before and after.

    ``keep`` names further expressions over ``docs`` to return, such as the digest of
    another copy of the row, for ``folded``.  Texts are read once and not shuffled.
    Null values and empty texts have digests of their own.  Rows without an id come
    first; rows that share an id follow each other by digest, and repeated rows are
    leaves as often as they occur.  An empty table has no root and gives no rows.
    """
    kept = F.struct(*[c.alias(name) for name, c in (keep or {}).items()], F.lit(0).alias("-"))
    tree = F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit(""))  # keeps the order, null first
    leaves = written(docs.select(tree.alias("tree"), docs["doc_id"].alias("doc_id"), row_digest([docs[c] for c in columns]).alias("digest"), kept.alias("kept")), "merkle-leaves")
    levels = grown(placed(leaves, "tree", [F.col("doc_id").asc_nulls_first(), F.col("digest")]), arity)

    ends = [level.where("last = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest") for level in levels]
    subroots = ends[0]
    for more in ends[1:]:
        subroots = subroots.union(more)
    upper = grown(placed(subroots, "tree", [F.col("of")]), arity)
    no_steps = F.array().cast(f"array<{STEP}>")
    root = upper[-1].where("last = 0").select("tree", F.col("digest").alias("top"), no_steps.alias("proof"))
    tops = proven(upper, root, arity).select(F.col("of").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")
    tops = written(tops, "merkle-tops")
    return proven(levels, tops, arity).select("doc_id", F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof", *[F.col("kept")[name].alias(name) for name in keep or {}])
