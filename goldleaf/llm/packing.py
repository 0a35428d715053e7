"""Packing tokenised documents into sequences of equal length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from goldleaf.llm.tokens import WordIds, parts_of

#: Sequences that a task keeps open.
OPEN = 4096
PIECES = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class Bins:
    """Open sequences by free space, in one number with a bit for each space that some sequence has.

    A piece goes where it leaves the least space.  If too many are open, the
    fullest closes first: it is the one that the fewest pieces would still fit.
    """

    def __init__(self, length: int, first_id: int, most_open: int = OPEN) -> None:
        self.length, self.next_id, self.most_open = length, first_id, most_open
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]
        self.spaces, self.open = 0, 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of this size, and its place there."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open >= self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence, self.next_id = self.length, self.next_id, self.next_id + 1
        if left := space - size:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.length - space

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0) -> DataFrame:
    """A row for each piece of a document: its ids (little-endian, 32 bits each) and its place in a sequence.

    A document is its token ids followed by ``end``; only documents longer than
    ``length`` are cut.  ``start`` counts the document's ids before the piece;
    sequences have no gaps.  Every task packs what it reads by bounded-space best
    fit, the longest pieces of a batch first, so nothing is shuffled and the
    waste is a share of the few sequences open at its end.  ``tokenizer`` is the
    text of a tokenizer file.

    A null or empty text is ``end`` alone.  Repeated rows are packed as often as
    they occur; columns besides doc_id and text are ignored.
    """
    stop = np.array([end], "<u4").tobytes()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        bins = Bins(length, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in parts_of(batch):
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), words.texts([t or "" for t in part.column("text").to_pylist()]), strict=True):
                    ids += stop
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        rows.append((doc, piece, at // 4, ids[at : at + 4 * length]))
                rows.sort(key=lambda r: len(r[3]), reverse=True)
                places = [bins.place(len(r[3]) // 4) for r in rows]
                doc, piece, start, ids = zip(*rows, strict=True)
                sequence, offset = zip(*places, strict=True)
                long = lambda x: pa.array(x, pa.int64())
                columns = [long(doc), pa.array(piece, pa.int32()), long(start), long([len(i) // 4 for i in ids]), long(sequence), long(offset), pa.array(ids, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(each, PIECES)
