"""Feature rows of whole documents for the text classifiers, and the bounded samples they are fitted on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrflow.llm.textblocks import BLOCK_ROWS, Block, Fingerprints, binary_column, fold_ascii, mix, text_blocks

GRAM_BUCKETS = 4096


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-9)[:, None]


def counted(block: Block, codes: np.ndarray, width: int, span: int) -> np.ndarray:
    """Counts of ``codes`` per document; a code stands for ``span`` bytes from its position on."""
    rows = len(block.starts)
    keep = np.ones(len(codes), bool)
    for back in range(1, span):  # those that reach into the next document
        at = block.ends - back
        keep[at[(at >= block.starts) & (at < len(codes))]] = False
    row = np.repeat(np.arange(rows), block.ends - block.starts)[: len(codes)]
    return np.bincount((row * width + codes)[keep], minlength=rows * width).reshape(rows, width)


def gram_features(block: Block) -> np.ndarray:
    """Square roots of hashed three-byte counts of the case-folded text, as unit vectors."""
    b = fold_ascii(block.data).astype(np.uint64)
    h = mix(b[:-2] | b[1:-1] << np.uint64(8) | b[2:] << np.uint64(16)) if len(b) > 2 else np.zeros(0, np.uint64)
    return unit_rows(np.sqrt(counted(block, (h % np.uint64(GRAM_BUCKETS)).astype(np.int64), GRAM_BUCKETS, 3)).astype(np.float32))


def shape_table() -> np.ndarray:
    """64 shapes of bytes: lower case and non-ASCII, upper case, digits, blanks, other controls, and each ASCII sign."""
    table = np.zeros(256, np.int64)
    table[:32], table[ord("A") : ord("Z") + 1], table[ord("0") : ord("9") + 1] = 1, 2, 3
    table[[9, 32]], table[10] = 4, 5
    signs = [b for b in range(33, 128) if not chr(b).isalnum()]
    table[signs] = np.arange(6, 6 + len(signs))
    return table


class ShapeFeatures:
    """How a text is written rather than what it says.

    Pairs of neighbouring byte shapes, and how varied the text is: the shares
    of distinct words and lines, the mean word length and the text's length.
    """

    width = 64 * 64 + 6

    def __init__(self) -> None:
        self.table, self.prints = shape_table(), Fingerprints()

    def distinct(self, block: Block, sums: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of stretches between ``breaks`` in each document, and the share of them that are distinct."""
        rows = len(block.starts)
        starts = np.unique(np.concatenate([block.starts[block.starts < block.ends], breaks + 1]))
        starts = starts[starts < len(block.data)]
        row = np.searchsorted(block.ends, starts, "right")
        ends = np.minimum(np.append(starts[1:], len(block.data)), block.ends[row]) if len(starts) else starts
        ends = ends - np.isin(ends - 1, breaks, assume_unique=False)
        some = ends > starts
        starts, ends, row = starts[some], ends[some], row[some]
        key = mix(self.prints.ranges(sums, starts, ends)) ^ mix(row.astype(np.uint64) + np.uint64(1))
        _, first = np.unique(key, return_index=True)
        n = np.bincount(row, minlength=rows)
        return n, np.bincount(row[first], minlength=rows) / np.maximum(n, 1)

    def __call__(self, block: Block) -> np.ndarray:
        shapes = self.table[block.data]
        pairs = unit_rows(np.sqrt(counted(block, shapes[:-1] * 64 + shapes[1:], 64 * 64, 2)).astype(np.float32))
        sums = self.prints.sums(block.data)
        words, distinct_words = self.distinct(block, sums, np.flatnonzero((shapes == 4) | (shapes == 5)))
        _, distinct_lines = self.distinct(block, sums, np.flatnonzero(shapes == 5))
        size = block.ends - block.starts
        # Long texts repeat words; the exponent of the growth of their vocabulary hardly depends on length.
        growth = np.log(np.maximum(distinct_words * words, 1)) / np.log(np.maximum(words, 2))
        more = np.stack([distinct_words, distinct_lines, growth, np.minimum(size / np.maximum(words, 1), 40) / 10, np.log1p(size) / 10, size == 0], 1)
        return np.hstack([pairs, more.astype(np.float32)])


def feature_rows(docs: DataFrame, featurise: Callable[[], Callable[[Block], np.ndarray]], label: Column) -> tuple[np.ndarray, list]:
    """Features and labels of a bounded sample, gathered on the driver.

    ``docs`` must be a sample whose size its caller bounds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = featurise()
        for batch in batches:
            for block in text_blocks(batch.column(1), block_rows=BLOCK_ROWS):
                x = features(block).astype(np.float16)
                offsets = np.arange(len(x) + 1) * x.shape[1] * 2 if len(x) else np.zeros(1, np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(x)), binary_column(x.reshape(-1), offsets, pa.binary())], names=["label", "features"])

    table = docs.select(label.cast("string").alias("label"), "text").mapInArrow(run, "label string, features binary").toArrow()
    labels = table.column("label").to_pylist()
    if not labels:
        return np.zeros((0, 0), np.float32), []
    return np.stack([np.frombuffer(x, np.float16) for x in table.column("features").to_pylist()]).astype(np.float32), labels


def sampled(docs: DataFrame, stratum: Column, rows_each: int, seed: int) -> DataFrame:
    """About ``rows_each`` documents of every stratum that is not null, picked by a hash of the id."""
    docs = docs.withColumn("stratum", stratum.cast("string"))
    counts = docs.groupBy("stratum").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return docs.join(F.broadcast(counts), "stratum").filter(draw * F.col("n") < rows_each)


def drawn(rows: DataFrame, id_col: str, most: int, total: int) -> DataFrame:
    """At most ``most`` of ``total`` rows, those with the smallest hashes of their id.

    Each task first drops what can hardly be among them, so that all tasks
    together send little more than ``most`` rows on, however many they are.
    """
    highest = min(2**63 - 1, int(1.5 * most / max(1, total) * 2**64) - 2**63)
    return rows.withColumn("draw", F.xxhash64(id_col)).filter(F.col("draw") <= highest).orderBy("draw").limit(most).drop("draw")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept out of all fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
