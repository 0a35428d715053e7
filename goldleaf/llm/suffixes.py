"""Removing passages that an earlier document already has.

A byte goes if it lies in a string of ``width`` bytes that also starts in a
document with a smaller id.  No machine can sort all suffixes of a corpus, so
they are dealt out by content: within every string of ``width`` bytes the
16-byte gram with the smallest hash is its anchor, and equal strings have equal
anchors.  The steps, each over groups of bounded size:

1. Documents are dealt into shards.  Each shard reports its anchors to buckets
   by anchor, which answer with those that other shards have too.
2. For these, a shard sends the text around each anchor to the anchor's bucket,
   once for each different text, with the smallest document id that has it.  A
   passage in very many documents so arrives once a shard, not once a document.
3. The bucket sorts all suffixes that start in these texts: a mergesort in which
   two suffixes are compared by a binary search for their common extension over
   polynomial prefix hashes.  Neighbours that agree over ``width`` bytes are
   compared byte by byte, and the smallest document id of equal ones decides.
4. The shard marks the strings found, joins them into spans and cuts these out.

The shards' texts are shuffled once; all steps read that same exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.arrays import BASE, PrefixHashes, column, equal_bytes, ranges, text_bytes, words_at

GRAM = 16
#: Strings handled at once, so that a very long text needs no more memory than others.
SLICE = 1 << 20
#: Bytes of text that a shard holds on average; a task loads one shard at a time.
SHARD_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max
LONGEST_WIDTH = 64 + GRAM - 1  # the strings of an anchor are marked in 64 bits

REQUEST = "bucket int, shard int, grams binary"
ANSWER = "shard int, bucket int, grams binary"
CONTEXTS = "bucket int, shard int, keys binary, grams binary, ids binary, before binary, counts binary, bytes binary"
MARKS = "shard int, keys binary, marks binary"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each position."""
    words = words_at(data)
    h = words[:-8] * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(31)
    h += words[8:]
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    return h


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its first smallest one."""
    low, at, reach = values, np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        later = low[step:] < low[:-step]
        at = np.where(later, at[step:], at[:-step])
        low = np.minimum(low[step:], low[:-step])
        reach += step
    return at


class Runs:
    """The strings of ``width`` bytes of some texts, in runs of neighbours with the same anchor.

    first: where a run's first string starts; count: its strings; before: from
    there to the anchor; gram: the anchor's hash; doc: the text's number; key: a
    hash of all bytes that the run covers, left out unless ``keyed``.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, width: int, keyed: bool = True) -> None:
        parts = [part for at in range(0, max(0, len(data) - width + 1), SLICE) if (part := self._slice(data, ends, width, at, keyed)) is not None]
        empty = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
        self.first, self.count, self.before, self.gram, self.key = map(np.concatenate, zip(*parts)) if parts else empty
        self.doc = np.searchsorted(ends[1:], self.first, side="right")

    @staticmethod
    def _slice(data: np.ndarray, ends: np.ndarray, width: int, at: int, keyed: bool) -> tuple[np.ndarray, ...] | None:
        data = data[at : at + SLICE + width - 1]
        grams = gram_hashes(data)
        anchor = first_smallest(grams, width - GRAM + 1)
        # Strings that would reach into the next text don't count.
        low, high = np.searchsorted(ends, [at, at + len(data) + width], side="left")
        crossing = np.zeros(len(anchor) + 1, np.int32)
        inner = ends[max(1, low) : high] - at
        before = np.maximum(ends[max(1, low) - 1 : high - 1] - at, inner - width + 1)
        np.add.at(crossing, np.clip(before, 0, len(anchor)), 1)
        np.add.at(crossing, np.clip(inner, 0, len(anchor)), -1)
        anchor[np.cumsum(crossing[:-1]) > 0] = -1
        first = np.flatnonzero(np.diff(anchor, prepend=-2))
        count = np.diff(first, append=len(anchor))
        keep = anchor[first] >= 0
        first, count = first[keep], count[keep]
        if not len(first):
            return None
        if not keyed:
            return first + at, count, anchor[first] - first, grams[anchor[first]], grams[:0]
        hashes = PrefixHashes(data)
        size = count + width - 1
        # Multiplied up to one power, so that the hash doesn't depend on the place.
        key = (hashes.sums[first + size] - hashes.sums[first]) * _inverse_powers(len(data))[first]
        key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + size.astype(np.uint64)
        return first + at, count, anchor[first] - first, grams[anchor[first]], key


def _inverse_powers(n: int) -> np.ndarray:
    """1 / BASE ** i modulo 2 ** 64 for each i below n."""
    powers = np.full(n, pow(int(BASE), -1, 2**64), np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def anchor_keys(grams: np.ndarray, buckets: int) -> np.ndarray:
    """An anchor's bucket, and 32 bits that nearly always tell it from others there."""
    return (grams >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | grams & np.uint64(0xFFFFFFFF)


def _by_bucket(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that gets any of these anchors, and their positions."""
    if not len(keys):
        return
    bucket = (keys >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for i, j in zip(cuts, [*cuts[1:], len(order)], strict=True):
        yield int(bucket[order[i]]), order[i:j]


def _numbers(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in a binary column, and the row of each."""
    packed = [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
    return (np.concatenate(packed) if packed else np.zeros(0, kind)), np.repeat(np.arange(len(packed)), [len(x) for x in packed])


def _spans(row: np.ndarray, rows: int) -> np.ndarray:
    """From where to where each row's numbers lie."""
    at = np.searchsorted(row, np.arange(rows + 1))
    return np.stack([at[:-1], at[1:]], axis=1)


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(list(values), kinds[kind]) for (name, kind), values in zip(fields, columns, strict=True)})


class Shard:
    """The texts of one shard with their runs of strings.

    Rows are put in order first: each step reads them anew, in any order, and
    must find the same runs.
    """

    def __init__(self, table: pa.Table, width: int, keyed: bool = True) -> None:
        table = self.table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))
        self.data, self.ends = text_bytes(column(table, "text"))
        self.ids = column(table, "doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        self.runs = Runs(self.data, self.ends, width, keyed)
        self.width = width

    def texts(self) -> tuple[np.ndarray, np.ndarray]:
        """For each run, a run over equal bytes in the document with the smallest id."""
        runs, ids = self.runs, self.ids[self.runs.doc]
        order = np.lexsort((ids, runs.key))
        new = np.diff(runs.key[order], prepend=~runs.key[order[:1]]) != 0
        leader = np.empty(len(order), np.int64)
        leader[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else order
        others = np.flatnonzero(leader != np.arange(len(leader)))
        size = runs.count + self.width - 1
        same = (size[others] == size[leader[others]])
        same[same] = equal_bytes(words_at(self.data), runs.first[others[same]], runs.first[leader[others[same]]], size[others[same]])
        leader[others[~same]] = others[~same]
        return leader, ids

    def shared_here(self) -> np.ndarray:
        """The anchors that several documents of this shard have."""
        ids = self.ids[self.runs.doc]
        order = np.lexsort((ids, self.runs.gram))
        gram, doc = self.runs.gram[order], ids[order]
        return np.unique(gram[1:][(gram[1:] == gram[:-1]) & (doc[1:] != doc[:-1])])


def sort_suffixes(hashes: PrefixHashes, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int) -> np.ndarray:
    """An order that sorts the suffixes from ``starts`` by their first ``depth`` bytes within each group.

    ``groups`` is sorted.  All groups are merged level by level at once: each
    suffix finds its rank in the neighbouring run by binary search.
    """
    n = len(starts)
    begin = np.flatnonzero(np.diff(groups, prepend=~groups[:1]))
    size = np.diff(begin, append=n)
    order = np.arange(n)
    run = 1
    while run < size.max(initial=0):
        large = size > run
        at = ranges(begin[large], size[large])
        base, length = np.repeat(begin[large], size[large]), np.repeat(size[large], size[large])
        place = at - base
        left = place // run % 2 == 0
        pair = place // (2 * run) * 2 * run
        other = np.where(left, pair + run, pair)
        low = np.minimum(other, length)
        high = np.minimum(other + run, length)
        floor = low.copy()
        own = starts[order[at]]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            there = starts[order[base[open_] + middle]]
            mine = own[open_]
            agree = hashes.common(there, mine, depth)
            last = np.minimum(agree, depth - 1)
            a, b = data[there + last], data[mine + last]
            before = np.where(agree == depth, ~left[open_], a < b)
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
            open_ = open_[low[open_] < high[open_]]
        merged = order.copy()
        merged[base + pair + (place - pair) % run + (low - floor)] = order[at]
        order = merged
        run *= 2
    return order


def mark_repeats(table: pa.Table, width: int) -> pa.Table:
    """For a bucket's texts, the strings that a document with a smaller id has too, as a bit each."""
    key, row = _numbers(table, "keys", np.uint64)
    gram, _ = _numbers(table, "grams", np.uint64)
    ids, _ = _numbers(table, "ids", np.int64)
    before, _ = _numbers(table, "before", np.uint8)
    count, _ = _numbers(table, "counts", np.uint8)
    data, _ = _numbers(table, "bytes", np.uint8)
    before, count = before.astype(np.int64), count.astype(np.int64)
    size = count + width - 1
    first = np.cumsum(size) - size
    every = np.where(count == 64, ~np.uint64(0), (np.uint64(1) << (count.astype(np.uint64) % np.uint64(64))) - np.uint64(1))
    marks = np.zeros(len(key), np.uint64)

    # Of equal texts only the one with the smallest id is sorted; the others repeat it whole.
    order = np.lexsort((ids, key))
    new = np.diff(key[order], prepend=~key[order[:1]]) != 0
    leader = np.empty(len(order), np.int64)
    leader[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else order
    others = np.flatnonzero(leader != np.arange(len(leader)))
    same = size[others] == size[leader[others]]
    words = words_at(data)
    same[same] = equal_bytes(words, first[others[same]], first[leader[others[same]]], size[others[same]])
    leader[others[~same]] = others[~same]
    later = ids > ids[leader]
    marks[later] = every[later]

    led = np.flatnonzero(leader == np.arange(len(leader)))
    led = led[np.argsort(gram[led], kind="stable")]
    hashes = None
    # Anchors by whole groups, as many at once as make about a slice.
    cuts = np.flatnonzero(np.diff(gram[led], prepend=~gram[led[:1]]))
    sizes = np.diff(cuts, append=len(led))
    led = led[np.repeat(sizes > 1, sizes)]
    cuts = np.flatnonzero(np.diff(gram[led], prepend=~gram[led[:1]]))
    strings = np.concatenate([[0], np.cumsum(count[led])])
    while len(cuts):
        n = max(1, int(np.searchsorted(strings[[*cuts[1:], len(led)]], strings[cuts[0]] + SLICE)))
        part = led[cuts[0] : cuts[n] if n < len(cuts) else len(led)]
        cuts = cuts[n:]
        hashes = hashes or PrefixHashes(data)
        text = np.repeat(part, count[part])
        nth = ranges(np.zeros(len(part), np.int64), count[part])
        starts = first[text] + nth
        # Equal strings have their anchor at the same distance.
        distance = before[text] - nth
        # They also begin and end alike, which leaves few strings to compare in full.
        group = gram[text] + distance.astype(np.uint64)
        for end in (words[starts], words[starts + width - 8]):
            group = (group ^ end) * BASE
            group ^= group >> np.uint64(32)
        order = np.argsort(group)
        group = group[order]
        alone = np.diff(group, prepend=~group[:1]) != 0
        alone &= np.append(alone[1:], True)
        order, groups = order[~alone], group[~alone]
        if not len(order):
            continue
        text, nth, starts = text[order], nth[order], starts[order]
        order = sort_suffixes(hashes, data, starts, groups, width)
        text, nth, starts = text[order], nth[order], starts[order]
        equal = np.zeros(len(starts), bool)
        near = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        near = near[hashes.same(starts[near - 1], starts[near], width)]
        equal[near] = equal_bytes(words, starts[near - 1], starts[near], width)
        begin = np.flatnonzero(~equal)
        smallest = np.repeat(np.minimum.reduceat(ids[text], begin), np.diff(begin, append=len(text)))
        found = smallest < ids[text]
        np.bitwise_or.at(marks, text[found], np.uint64(1) << nth[found].astype(np.uint64))

    shards, rows = table.column("shard").to_pylist(), []
    for i, (low, high) in enumerate(_spans(row, len(shards))):
        own = low + np.flatnonzero(marks[low:high])
        if len(own):
            rows.append((shards[i], key[own].tobytes(), marks[own].tobytes()))
    return _rows(rows, MARKS)


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """The documents with ``kept`` (binary), what is left of their UTF-8 bytes, ``n_removed`` and ``n_spans``.

    Every byte goes that lies in a string of ``width`` bytes which also starts
    in a document with a smaller ``doc_id``; overlaps count, matches never cross
    documents, and strings are judged on the input.  A null text is an empty one.
    Rows without an id come last; rows with equal ids, or both without, don't
    remove anything from each other.  Very long texts are
    handled whole, in the memory of one task.  Columns besides ``doc_id`` and ``text`` are
    returned as they are; ones named kept, n_removed or n_spans are replaced.
    """
    if not GRAM + 8 <= width <= LONGEST_WIDTH:
        raise ValueError(f"width must be from {GRAM + 8} to {LONGEST_WIDTH}")
    size = docs.agg(F.sum(F.octet_length(docs["text"].cast("string")))).first()[0]
    shards = max(1, -(-(size or 0) // SHARD_BYTES))
    others = [c for c in docs.columns if c not in ("doc_id", "text", "kept", "n_removed", "n_spans")]
    rest = F.struct(*[docs[c] for c in others]) if others else F.struct(F.lit(0).alias("none"))
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"),
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), rest.alias("rest"),
    )

    def request(table: pa.Table) -> pa.Table:
        keys = np.unique(anchor_keys(Shard(table, width, keyed=False).runs.gram, shards))
        shard = table.column("shard")[0].as_py()
        return _rows([(b, shard, keys[i].astype(np.uint32).tobytes()) for b, i in _by_bucket(keys)], REQUEST)

    def answer(table: pa.Table) -> pa.Table:
        grams, row = _numbers(table, "grams", np.uint32)
        bucket = table.column("bucket")[0].as_py()
        _, inverse, n = np.unique(grams, return_inverse=True, return_counts=True)
        shared = n[inverse] > 1
        shard = table.column("shard").to_pylist()
        found = [grams[low:high][shared[low:high]] for low, high in _spans(row, len(shard))]
        return _rows([(s, bucket, own.tobytes()) for s, own in zip(shard, found, strict=True) if len(own)], ANSWER)

    def contexts(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _rows([], CONTEXTS)
        own = Shard(table, width)
        runs = own.runs
        low, row = _numbers(answers, "grams", np.uint32)
        bucket = column(answers, "bucket").to_numpy(zero_copy_only=False).astype(np.uint64)
        keys = anchor_keys(runs.gram, shards)
        shared = np.concatenate([bucket[row] << np.uint64(32) | low, anchor_keys(own.shared_here(), shards)])
        leader, ids = own.texts()
        send = np.flatnonzero((leader == np.arange(len(leader))) & np.isin(keys, shared))
        shard, rows = table.column("shard")[0].as_py(), []
        for bucket, i in _by_bucket(keys[send]):
            i = send[i]
            text = own.data[ranges(runs.first[i], runs.count[i] + width - 1)]
            rows.append((bucket, shard, runs.key[i].tobytes(), runs.gram[i].tobytes(), ids[i].tobytes(), runs.before[i].astype(np.uint8).tobytes(), runs.count[i].astype(np.uint8).tobytes(), text.tobytes()))
        return _rows(rows, CONTEXTS)

    def cut(table: pa.Table, marked: pa.Table) -> pa.Table:
        own = Shard(table, width)
        table, runs = own.table, own.runs
        leader, ids = own.texts()
        change = np.zeros(len(own.data) + 1, np.int32)
        whole = ids > ids[leader]
        np.add.at(change, runs.first[whole], 1)
        np.add.at(change, runs.first[whole] + runs.count[whole] + width - 1, -1)
        keys, _ = _numbers(marked, "keys", np.uint64)
        marks, _ = _numbers(marked, "marks", np.uint64)
        if len(keys):
            order = np.argsort(keys)
            keys, marks = keys[order], marks[order]
            rest = np.flatnonzero(~whole)
            at = np.minimum(np.searchsorted(keys, runs.key[rest]), len(keys) - 1)
            hit = keys[at] == runs.key[rest]
            rest, at = rest[hit], at[hit]
            nth = ranges(np.zeros(len(rest), np.int64), runs.count[rest])
            found = np.repeat(marks[at], runs.count[rest]) >> nth.astype(np.uint64) & np.uint64(1) != 0
            starts = (np.repeat(runs.first[rest], runs.count[rest]) + nth)[found]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + width, -1)
        gone = np.cumsum(change[:-1]) > 0
        new = gone.copy()
        new[1:] &= ~gone[:-1]
        inner = own.ends[:-1][(own.ends[:-1] < len(gone))]
        new[inner] = gone[inner]
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[own.ends])
        removed, spans = total(gone), total(new)
        at = np.concatenate([[0], np.cumsum(np.diff(own.ends) - removed)]).astype(np.int64)
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), table.num_rows, [None, pa.py_buffer(at), pa.py_buffer(own.data[~gone])]).cast(pa.binary())
        return pa.table([table.column("doc_id"), table.column("text"), table.column("rest"), kept, pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["doc_id", "text", "rest", "kept", "n_removed", "n_spans"])

    asked = texts.groupBy("shard").applyInArrow(request, REQUEST)
    answers = asked.groupBy("bucket").applyInArrow(answer, ANSWER)
    sent = texts.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(contexts, CONTEXTS)
    marks = sent.groupBy("bucket").applyInArrow(lambda table: mark_repeats(table, width), MARKS)
    out = texts.drop("shard").schema
    out = out.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    result = texts.groupBy("shard").cogroup(marks.groupBy("shard")).applyInArrow(cut, out)
    order = [F.col("rest")[c].alias(c) if c in others else F.col(c) for c in docs.columns if c in others or c in ("doc_id", "text")]
    return result.select(*order, "kept", "n_removed", "n_spans")
