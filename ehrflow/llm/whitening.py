"""Whitening of embeddings: components without correlation, each with variance 1."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrflow.llm.spans import shuffle_parts
from ehrflow.llm.textblocks import binary_column
from ehrflow.operators.sums import collected, summed_rows
from ehrflow.sources.tables import written

COMPONENTS = 32
#: Entries become whole steps of this size, counted from ``-OFFSET``.
STEPS = 64
OFFSET = 1_000_000
#: Rows of a batch that are worked on at once.
ROWS = 4096


def matrices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows of a binary column as whole numbers, each with its first row."""
    values = batch.column(column)
    for first in range(0, batch.num_rows, ROWS):
        part = values.slice(first, ROWS).to_pylist()
        yield first, np.frombuffer(b"".join(part), np.int64).reshape(len(part), -1)


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``: the vectors in whole steps, eight bytes an entry.

    Vectors that are null or hold null or non-finite entries go, and so do
    empty ones, those of another length than most, and those with entries
    beyond what eight bytes hold.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) >= float(2**62 // STEPS)))
    rows = rows.filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~broken)
    # One row for each length that occurs.
    common = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(np.array(batch.column(1).flatten()) * STEPS).astype(np.int64) + OFFSET
            yield pa.RecordBatch.from_arrays([batch.column(0), binary_column(x.view(np.uint8), np.arange(batch.num_rows + 1) * common["size"] * 8, pa.binary())], names=["vec_id", "x"])

    return rows.filter(F.size("vector") == (common["size"] if common else 0)).mapInArrow(run, "vec_id bigint, x binary")


class Centre:
    """The exact mean of whole vectors: ``sums`` over ``n`` of them."""

    def __init__(self, n: int, sums: list[int]) -> None:
        self.n, self.sums = n, sums

    def distances(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each entry less its sum, in long numbers where they suffice and in Python's otherwise."""
        largest = self.n * max(int(x.max()), -int(x.min())) + max(map(abs, self.sums))
        if largest < 2**63:
            return x * self.n - np.array(self.sums, np.int64)
        return x.astype(object) * self.n - np.array(self.sums, object)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.distances(x).astype(np.float64) / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sums of the squared distances; null where a long number can't hold one."""
        far = self.distances(x)
        if far.dtype == object or (far.astype(np.float64) ** 2).sum(1).max() >= 2**62:
            exact = (far.astype(object) ** 2).sum(1)
            return [int(v) if v < 2**63 else None for v in exact]
        return (far * far).sum(1).tolist()


def fit_centre(distinct: DataFrame) -> Centre | None:
    """The exact weighted mean of distinct vectors (``x``, ``weight``)."""

    def part(batch: pa.RecordBatch) -> np.ndarray:
        weight = batch.column(1).to_numpy()
        total = 0
        for first, x in matrices(batch, 0):
            w = weight[first : first + len(x), None]
            # Sums of the entries' upper and lower halves do not run over where those of whole entries might.
            total = total + np.stack([((x >> 31) * w).sum(0), ((x & (2**31 - 1)) * w).sum(0), np.full(x.shape[1], w.sum())])
        return total

    total = collected(summed_rows(distinct.select("x", "weight"), part, np.int64), np.int64)
    return None if total is None else Centre(int(total[2, 0]), [(int(high) << 31) + int(low) for high, low in zip(total[0], total[1])])


def gram(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted products of all pairs of columns."""
    return (values * weight[:, None]).T @ values


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, fit_weight: str = "counts") -> DataFrame:
    """Project vectors on the principal components of their covariance, each scaled to variance 1.

    Entries count in whole steps (see ``quantised``, also for the vectors that
    take no part).  Equal vectors are grouped: the covariance weighs each with
    its count, or with one if ``fit_weight`` is ``one``, and each is whitened
    once and joined back.  Returns a row per vector and component, numbered
    from 1 by falling variance: ``vec_id``, ``component``, ``n`` (the weights'
    sum), ``deviation`` (the exact sum over all entries of the squared
    distance of ``n`` times the entry from the entry's sum; null beyond 64
    bits), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the result's covariance is from the
    identity, at most).  Components without variance are left out, so vectors
    that are all equal give no rows.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    rows = written(quantised(vectors), "whole-vectors")
    weight = F.lit(1).cast("bigint") if fit_weight == "one" else F.count("*")
    distinct = written(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    centre = fit_centre(distinct)
    if centre is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def covariance(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch.column(1).to_numpy()
        return sum(gram(centre.centred(x), weights[first : first + len(x)]) for first, x in matrices(batch, 0))

    variance, axes = np.linalg.eigh(collected(summed_rows(distinct.select("x", "weight"), covariance)) / centre.n)
    trace, order = variance.sum(), np.argsort(-variance)[:components]
    order = order[variance[order] > len(variance) * np.finfo(float).eps * variance.max()]
    scaled = axes[:, order] / np.sqrt(variance[order])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in matrices(batch, 0):
                out = centre.centred(x) @ scaled
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]), pa.array(out.reshape(-1)))
                own = [batch.column(i).slice(first, len(x)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(centre.deviations(x), pa.int64()), lists], names=["x", "weight", "deviation", "values"])

    white = written(distinct.select("x", "weight").mapInArrow(whiten, "x binary, weight bigint, deviation bigint, values array<double>"), "white-vectors")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        values = np.array(batch.column(0).flatten()).reshape(batch.num_rows, -1)
        return gram(np.hstack([values, np.ones((len(values), 1))]), batch.column(1).to_numpy())

    if not len(order):
        return vectors.sparkSession.createDataFrame([], schema)
    second = collected(summed_rows(white.select("values", "weight"), moments)) / centre.n
    error = np.abs(second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1]) - np.eye(len(order))).max()
    shares = F.array(*[F.lit(float(v / trace)) for v in variance[order]])
    each = rows.join(white.select("x", "deviation", "values"), "x").select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(centre.n).cast("bigint").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
