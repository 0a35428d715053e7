"""Whitening vectors: their leading components, each with variance one and none correlated.

Covariances come from variances alone.  For two dimensions a and b,
Cov(a, b) = (Var(a + b) - Var(a) - Var(b)) / 2, so Spark adds up one square for each
dimension and for each sum of two.  Entries are whole numbers, so all sums are exact,
whatever the order in which tasks add them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Vectors whose squares are added up at once.
SLICE = 512
SUMS = "length int, place int, n long, total decimal(38,0)"


def entries(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of the usable vectors, their rows and their entries as whole numbers.

    Vectors that are null, or hold null or infinite entries or none at all, aren't usable.
    """
    vectors = vectors.cast(pa.large_list(pa.float64()))
    size = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(size[size > 0]):
        row = np.flatnonzero(size == length)
        values = vectors.take(pa.array(row)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        good = np.isfinite(values).all(axis=1)
        scaled = np.floor(values[good] * SCALE) + SHIFT
        whole = scaled.astype(np.int64) if np.abs(scaled).max(initial=0) < 2**62 else np.array([int(x) for x in scaled.flat], object).reshape(scaled.shape)
        yield row[good], whole


def wide(values: np.ndarray, most: int) -> np.ndarray:
    """The numbers in 64 bits if none is above ``most``, else as Python's, which have no limit."""
    return values if values.dtype != object and np.abs(values).max(initial=0) <= most else values.astype(object)


def centred(x: np.ndarray, centre: list[int], most: int) -> np.ndarray:
    """x - centre, fit for sums that must not overflow; see ``wide``."""
    small = all(abs(c) < 2**61 for c in centre)
    return wide(wide(x, 2**61) - np.array(centre, np.int64 if small else object), most)


def sums_frame(length: int, n: int, totals: np.ndarray) -> pa.RecordBatch:
    places = len(totals)
    total = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
    return pa.record_batch([pa.array([length] * places, pa.int32()), pa.array(range(places), pa.int32()), pa.array([n] * places, pa.int64()), total], ["length", "place", "n", "total"])


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` finds.

    n: vectors; sums: of each dimension's whole numbers; eigenvalues, falling, and
    eigenvectors (as columns) of their covariance; trace: the sum of all eigenvalues.
    """

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    eigenvectors: np.ndarray
    trace: float


def _added(partial: DataFrame) -> DataFrame:
    return partial.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def fit(rows: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """The leading components of all usable vectors of the most frequent length, the longer one on ties.

    The first pass adds up the entries, the second the squares of centred ones.  The
    driver gets one number for each pair of dimensions.  Components without variance
    are left out, so there are none if no vector is usable or all are equal.
    """
    vectors = rows.select(rows[column].alias("vector"))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for _, x in entries(batch.column("vector")):
                n, total = found.get(x.shape[1], (0, np.zeros(x.shape[1], object)))
                found[x.shape[1]] = n + len(x), total + wide(x, 2**40).sum(axis=0).astype(object)
        for length, (n, total) in found.items():
            yield sums_frame(length, n, total)

    by_length = _added(vectors.mapInArrow(totals, SUMS)).groupBy("length").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums"))
    most = by_length.where("n > 0").orderBy(F.col("n").desc(), F.col("length").desc()).first()
    if most is None:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    n, sums = most.n, [int(s.total) for s in most.sums]
    # Near the mean numbers are small; what rounding it leaves is taken off exactly below.
    centre = [(2 * s + n) // (2 * n) for s in sums]
    a, b = np.triu_indices(len(sums), 1)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(len(sums) + len(a), object)
        for batch in batches:
            for _, x in entries(batch.column("vector")):
                for part in (x[i : i + SLICE] for i in range(0, len(x), SLICE) if x.shape[1] == len(sums)):
                    y = centred(part, centre, 2**25)
                    both = y[:, a] + y[:, b]
                    total += np.concatenate([(y * y).sum(axis=0), (both * both).sum(axis=0)]).astype(object)
                    count += len(part)
        yield sums_frame(len(sums), count, total)

    squared = [int(r.total) for r in _added(vectors.mapInArrow(squares, SUMS)).orderBy("place").collect()]
    off = [s - n * c for s, c in zip(sums, centre, strict=True)]
    # n squared times the variance of each dimension, and of each sum of two.
    single = [n * q - o * o for q, o in zip(squared, off)]
    covariance = np.diag([v / n**2 for v in single])
    for i, j, q in zip(a.tolist(), b.tolist(), squared[len(sums) :], strict=True):
        both = n * q - (off[i] + off[j]) ** 2
        covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n**2)
    values, vectors_ = np.linalg.eigh(covariance)
    values, vectors_ = values[::-1], vectors_[:, ::-1]
    used = min(components, int((values > values[0] * len(sums) * np.finfo(float).eps).sum())) if values[0] > 0 else 0
    return Whitening(n, sums, values[:used], vectors_[:, :used], sum(single) / n**2)


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows with usable vectors, with ``white``: ``values``, a number for each component, and ``deviation``.

    ``deviation`` is the sum over dimensions of (n * x - sum) squared, an exact measure
    of how far a vector lies from the mean.  Rows whose vector is null, holds null or
    infinite entries, or has another length than the model, are left out.  Equal
    vectors get equal values.  All columns are returned; one named white is replaced.
    """
    names = [c for c in rows.columns if c.lower() != "white"]
    packed = rows.select(F.struct(*[rows[c] for c in names]).alias("row"), rows[column].alias("vector"))
    n, dimensions = model.n, len(model.sums)
    centre = [s // n for s in model.sums]
    rest = np.array([s % n for s in model.sums], np.int64)
    turn = model.eigenvectors / np.sqrt(model.eigenvalues)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, x in entries(batch.column("vector")):
                if x.shape[1] != dimensions:
                    continue
                near = centred(x, centre, 2**61 // n)
                far = wide(near * n - rest, isqrt(2**62 // dimensions))
                deviation = pa.array([Decimal(int(d)) for d in (far * far).sum(axis=1)], pa.decimal128(38, 0))
                values = (near.astype(float) - rest / n) @ turn
                ends = pa.array(np.arange(len(x) + 1) * turn.shape[1], pa.int32())
                white = pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["deviation", "values"])
                yield pa.record_batch([batch.column("row").take(pa.array(row)), white], ["row", "white"])

    schema = packed.select("row").schema.add("white", StructType.fromDDL("deviation decimal(38,0), `values` array<double>"))
    out = packed.mapInArrow(each, schema)
    return out.select(*[F.col("row")[c].alias(c) for c in names], "white")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the covariance of whitened rows is from the identity at most; None without rows or components."""
    value = lambda i: F.col("white.values")[i]
    errors = [F.abs(F.covar_pop(value(i), value(j)) - int(i == j)) for i in range(components) for j in range(i, components)]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0] if errors else None
