"""Sums of small matrices over all rows of a table.

Statistics of a model (gradients, products of columns) are small matrices
that each row adds to.  Tasks add up their own rows in Arrow batches, further
tasks add the tasks' matrices row by row, and only the total goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = {np.float64: "double", np.int64: "bigint"}


def matrix_batch(matrix: np.ndarray) -> pa.RecordBatch:
    """The rows of a matrix, numbered as ``i``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).reshape(-1)))
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(matrix), dtype=np.int32)), lists], names=["i", "row"])


def add_matrices(tasks: DataFrame) -> DataFrame:
    """Add up matrices given by their rows (``i``, ``row``), one or none from each task."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                row = row.values.to_numpy()
                totals[i] = totals[i] + row if i in totals else row.copy()
        for i, row in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), matrix_batch(row[None, :]).column(1)], names=["i", "row"])

    return tasks.repartition("i").mapInArrow(added, tasks.schema)


def summed_rows(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: type = np.float64) -> DataFrame:
    """The rows (``i``, ``row``) of the sum of the matrices that ``part`` gives for each batch; none without rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield matrix_batch(total)

    return add_matrices(rows.mapInArrow(partial, f"i int, row array<{KINDS[kind]}>"))


def collected(matrix: DataFrame, kind: type = np.float64) -> np.ndarray | None:
    """A small matrix from its rows; None without any."""
    table = matrix.toArrow().sort_by("i")
    return np.array(table.column("row").to_pylist(), kind) if len(table) else None
