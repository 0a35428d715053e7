"""Text columns as numpy byte arrays, and hashes over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.default_rng(20240229)
#: A random 64-bit value for each byte; a polynomial over them tells texts apart.
BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


def column(table: pa.Table, name: str) -> pa.Array:
    """A column as one array."""
    values = table.column(name).combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], values.type)
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row (null: none), and where each text starts and the last ends."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), 0, (1,))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PrefixHashes:
    """Polynomial hashes of all prefixes of a byte array, which give the hash of any part at once."""

    def __init__(self, data: np.ndarray) -> None:
        self.powers = np.full(len(data) + 1, BASE, np.uint64)
        self.powers[0] = 1
        np.cumprod(self.powers, out=self.powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[:-1], out=self.sums[1:])

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the parts of this length that start at a and b have equal hashes."""
        return (self.sums[a + length] - self.sums[a]) * self.powers[b] == (self.sums[b + length] - self.sums[b]) * self.powers[a]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How far the texts from a and b agree, up to ``most`` bytes: a binary search over lengths."""
        low = np.zeros(len(a), np.int64)
        step = 1 << (most.bit_length() - 1)
        while step:
            longer = low + step
            fits = longer <= most
            longer[~fits] = low[~fits]
            low = np.where(fits & self.same(a, b, longer), longer, low)
            step >>= 1
        return low


def equal_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Whether the parts from a and b hold the same bytes; each is eight bytes long at least."""
    length = np.broadcast_to(np.asarray(length, np.int64), a.shape)
    same = np.ones(len(a), bool)
    for step in range(0, int(length.max(initial=0)), 8):
        at = np.minimum(step, length - 8)
        same &= words[a + at] == words[b + at]
    return same
