"""Document fingerprints from content-defined chunks."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.tables import written
from goldleaf.llm.tokens import parts_of

#: Bytes of a chunk: none ends before LEAST, cuts are rarer before NORMAL and more frequent after, MOST ends any.
LEAST, NORMAL, MOST = 16, 48, 512
EARLY_BITS, LATE_BITS = 7, 4
#: A random number for each byte.
GEAR = np.random.default_rng(1985).integers(0, 2**32, 256, dtype=np.uint32)
#: Documents of neighbouring ids that are handled together, about, and how many such parts there are at most.
NEIGHBOURS, MOST_PARTS = 5000, 20_000


def boundaries(data: bytes) -> list[int]:
    """Where chunks end.

    The gear hash of a position depends on the 32 bytes before it only, so an
    insertion moves cuts near it and leaves all later ones at the same content.
    """
    values = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):
        values[shift:] = values[shift:] + (values[:-shift] << np.uint32(shift))
    late = np.flatnonzero(values >> np.uint32(32 - LATE_BITS) == 0) + 1
    early = late[values[late - 1] >> np.uint32(32 - EARLY_BITS) == 0].tolist()
    late = late.tolist()
    ends, at, n = [], 0, len(data)
    while n - at > LEAST:
        i = bisect_left(early, at + LEAST)
        if i < len(early) and early[i] <= at + NORMAL:
            at = early[i]
        else:
            i = bisect_left(late, at + NORMAL)
            at = min(late[i] if i < len(late) else n, at + MOST, n)
        ends.append(at)
    if at < n:
        ends.append(n)
    return ends


def chunk_set(text: str) -> np.ndarray:
    """The sorted set of a text's chunks: 48 bits of digest, 16 of length."""
    data = text.encode()
    ends = boundaries(data)
    return np.unique(np.array([xxhash.xxh64_intdigest(data[a:b]) >> 16 << 16 | (b - a) for a, b in zip([0, *ends], ends)], np.uint64))


def weight(chunks: np.ndarray) -> int:
    return int((chunks & np.uint64(0xFFFF)).sum())


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the chunks that both have."""
    return weight(np.intersect1d(a, b, assume_unique=True))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """How much of a lies in b, by length."""
    return shared(a, b) / weight(a) if len(a) else float(not len(b))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The smaller of both containments: 1 for equal sets, and low where one text is a small part of the other."""
    return min(containment(a, b), containment(b, a))


def encode(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").tobytes().hex()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row; see ``likeness`` and ``containment`` for comparing them. A null text is an empty one."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [encode(chunk_set(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(each, "doc_id long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, part, extra, is_next), dealt and sorted so that after each row of a part comes the one with the next smaller id.

    Parts are ranges of ids that hold about equally many documents, however the ids
    are spread.  Only ids are read to find the ranges; the row that begins a part is
    also sent to the part before it, as ``extra``, and the very first to the last part.
    Rows without an id come last.  A part is read in order, not loaded, so an id that
    very many rows share needs no more memory than others.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    parts = min(MOST_PARTS, rows.count() // NEIGHBOURS + 1)
    cuts = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [1.0], 10 * parts)).first()[0] or []
    bounds = np.unique(np.array(cuts, np.int64))

    def range_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), side="left"))

    part = F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(F.pandas_udf(range_of, "long")(F.coalesce("doc_id", F.lit(0))))
    rows = rows.withColumn("part", part)
    heads = rows.groupBy("part").agg(F.max("doc_id").alias("head"))
    before = F.lead("part").over(Window.orderBy("part"))
    last = F.min("part").over(Window.partitionBy())
    heads = heads.withColumn("to", F.coalesce(before, last)).select(F.col("part").alias("of"), "head", "to")
    # As a table its size is known, so that texts aren't shuffled for this join while it is small.
    heads = written(heads, "chunk-heads")
    joined = rows.join(heads, F.col("part") == F.col("of"))
    own = F.struct("part", F.lit(False).alias("extra"))
    sent = F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.array(own, F.struct(F.col("to").alias("part"), F.lit(True).alias("extra")))).otherwise(F.array(own))
    return joined.select("doc_id", "text", F.inline(sent))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """For every row, how its fingerprint compares with that of an edited text and of the next document.

    The edit replaces the last third of the text's characters by the first as
    many of the next document, in falling order of ids; the first follows the
    last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  A null text is an empty one;
    two empty texts are alike.  Rows with equal ids follow each other by text.
    Columns besides doc_id and text are ignored.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in parts_of(batch):
                rows = []
                for doc, text, nth, extra in zip(*[part.column(c).to_pylist() for c in ("doc_id", "text", "part", "extra")], strict=True):
                    chunks = chunk_set(text)
                    if held and held[2] == nth:
                        third = len(held[1]) // 3
                        edited = held[1][: len(held[1]) - third] + text[:third]
                        other = chunk_set(edited)
                        rows.append((held[0], len(held[1]), hashlib.sha256(edited.encode()).hexdigest(), encode(held[3]), encode(other), likeness(held[3], other), likeness(held[3], chunks)))
                    held = None if extra else (doc, text, nth, chunks)
                if rows:
                    yield made(rows)

    dealt = with_next(docs)
    dealt = dealt.repartition("part").sortWithinPartitions("part", "extra", F.col("doc_id").desc_nulls_last(), "text")
    return dealt.mapInArrow(each, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
