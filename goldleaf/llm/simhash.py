"""Near duplicates by SimHash: fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.tables import written
from goldleaf.operators.components import smallest_reachable

BITS = 64
#: Fingerprints are split into so many parts; see link_fingerprints.
PARTS = 5
#: Blocks up to this size are joined with themselves, larger ones are linked by shared neighbours.
PAIRED = 32
SEED = 42
HASHES_AT_ONCE = 1 << 16
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text over its word shingles, repeats included, as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle has one shingle; one without words gives zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first[i : i + HASHES_AT_ONCE], last[i : i + HASHES_AT_ONCE])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), values], ["doc_id", "fingerprint"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(each, "doc_id long, fingerprint long")


def blocks(distance: int) -> Column:
    """An array of keys, of which fingerprints within the distance share one at least.

    Of PARTS parts, ``distance`` differing bits leave PARTS - distance untouched;
    there is a key for every choice of so many.
    """
    edges = np.linspace(0, BITS, PARTS + 1).round().astype(int).tolist()
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    chosen = [signed(sum(c)) for c in combinations(masks, PARTS - distance)]
    return F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(chosen)])


def link_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the distance (1 or 2) of each other.

    Fingerprints are joined within blocks of equal parts and their distance is
    verified.  A block with more than PAIRED members would give a pair for each
    two of them; there each member instead names all fingerprints one bit away
    from it, and those that name the same one are within two bits, so they are
    linked to the smallest of them.  Both ways find every link.
    """
    keyed = distinct.select("fingerprint", F.inline(blocks(distance)))
    keyed = keyed.join(keyed.groupBy("part", "bits").agg(F.count("*").alias("size")).where("size > 1"), ["part", "bits"])
    keyed = written(keyed, "simhash-blocks")
    small = keyed.where(F.col("size") <= PAIRED)
    a, b = small.select("part", "bits", F.col("fingerprint").alias("a")), small.select("part", "bits", F.col("fingerprint").alias("b"))
    pairs = a.join(b, ["part", "bits"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")

    crowded = keyed.where(F.col("size") > PAIRED).select("fingerprint").distinct()
    flips = [1 << i for i in range(BITS - 1)] + [-(1 << (BITS - 1))]
    if distance == 1:
        # The neighbour must be a member itself.
        near = crowded.select(F.col("fingerprint").alias("a"), F.explode(F.transform(F.array(*map(F.lit, flips)), lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("b"))
        return pairs.union(near.join(crowded.select(F.col("fingerprint").alias("b")), "b").select("a", "b"))
    near = crowded.select("fingerprint", F.explode(F.transform(F.array(*map(F.lit, [0, *flips])), lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("near"))
    stars = near.join(near.groupBy("near").agg(F.min("fingerprint").alias("least"), F.count("*").alias("size")).where("size > 1"), "near")
    return pairs.union(stars.where("fingerprint <> least").select(F.col("least").alias("a"), F.col("fingerprint").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Documents whose fingerprints differ in at most ``distance`` bits (1 or 2)
    are linked; component_id is the smallest id that links lead to, its own
    included.  Null and empty texts have fingerprint zero and are linked like
    others; rows without an id get one only from their component.  Repeated rows
    give repeated rows.  Columns besides doc_id and text are ignored.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    prints = written(fingerprints(docs, shingle), "simhash")
    # Copies meet here, so that from now on there is a row for each fingerprint.
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = smallest_reachable(link_fingerprints(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    component = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(component, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
