"""Cutting byte spans out of texts, and the marks that say which.

A span is one 64-bit number: its first byte in the upper half, the byte after
its last in the lower.  A document is known by its id and a 32-bit print of
its text, so rows that share an id but not the text are told apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrflow.llm.textblocks import Block, binary_column, text_blocks


def keyed(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``print`` and ``text`` (null counts as empty) of every row."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.hash(text).alias("print"), text.alias("text"), *more)


def span(start: Column, end: Column) -> Column:
    return F.shiftleft(start.cast("bigint"), 32).bitwiseOR(end.cast("bigint"))


def block_rows(docs: DataFrame, schema: str, kernel: Callable[[], Callable[[Block], dict[str, np.ndarray]]]) -> DataFrame:
    """Run a kernel over blocks of keyed texts; it returns columns and, as ``row``, the document of each value."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = kernel()
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                out = of(block)
                row = pa.array(block.first + out["row"])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), *(pa.array(out[n]) for n in names)], names=["doc_id", "print", *names])

    return docs.select("doc_id", "print", "text").mapInArrow(run, f"doc_id bigint, print int, {schema}")


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Take the union of its spans out of each text of ``keyed`` documents.

    ``spans`` has one row per document: ``doc_id``, ``print`` and ``spans``.
    Returns per row of ``docs`` ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept`` (the remaining bytes) and
    the other columns of ``docs``.
    """
    extra = [c for c in docs.columns if c not in ("doc_id", "print", "text")]
    marks = spans.select(F.col("doc_id").alias("of"), F.col("print").alias("of_print"), "spans")
    joined = docs.join(marks, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print")), "left").select("doc_id", "text", "spans", *extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            counts = np.diff(lists.offsets.to_numpy()) * np.asarray(lists.is_valid())
            flat, until = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate([[0], np.cumsum(counts)])
            for block in text_blocks(batch.column(1)):
                n, first = len(block.starts), block.first
                own = flat[until[first] : until[first + n]]
                base = np.repeat(block.starts, counts[first : first + n])
                depth = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(depth, base + (own >> 32), 1)
                np.add.at(depth, base + (own & 0xFFFFFFFF), -1)
                gone = np.cumsum(depth[:-1]) > 0
                before = np.concatenate([[0], np.cumsum(gone)])
                removed = before[block.ends] - before[block.starts]
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                some = block.starts[block.starts < block.ends]
                opens[some] = gone[some]
                runs = np.concatenate([[0], np.cumsum(opens)])
                size = block.ends - block.starts
                kept = binary_column(block.data[~gone], np.concatenate([[0], np.cumsum(size - removed)]), pa.binary())
                rest = [batch.column(i).slice(first, n) for i in range(3, batch.num_columns)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(size), pa.array(removed), pa.array(runs[block.ends] - runs[block.starts]), kept, *rest],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *extra],
                )

    more = "".join(f", `{c}` {joined.schema[c].dataType.simpleString()}" for c in extra)
    return joined.mapInArrow(run, f"doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary{more}")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Join sorted batches and cut them anew, about ``rows`` long, where the key changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def shuffle_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
