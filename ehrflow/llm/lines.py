"""Removal of passages of lines that stand earlier in the corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrflow.llm.spans import block_rows, cut_spans, keyed, span
from ehrflow.llm.textblocks import Block, Fingerprints, mix

WINDOW = 3
#: Copies of one window are compared in so many parts first.
PARTS = 32


def line_windows(lines: int = WINDOW):
    """Kernel: every stretch of ``lines`` consecutive lines, by two 64-bit prints.

    A stretch spans its line breaks.
    """
    first, second = Fingerprints(1), Fingerprints(2)

    def of(block: Block) -> dict[str, np.ndarray]:
        breaks = np.flatnonzero(block.data == 10)
        starts = np.unique(np.concatenate([block.starts[block.starts < block.ends], breaks + 1]))
        starts = starts[starts < len(block.data)]
        row = np.searchsorted(block.ends, starts, "right")
        # The line's end is its break or the end of the text.
        ends = np.minimum(np.append(starts[1:], len(block.data)), block.ends[row])
        low = np.arange(max(0, len(starts) - lines + 1))
        low = low[row[low] == row[low + lines - 1]]
        start, end, doc = starts[low], ends[low + lines - 1], row[low]
        text_end = end - ((end > start) & (block.data[end - 1] == 10))
        base = block.starts[doc]
        keys = [mix(f.ranges(f.sums(block.data), start, text_end)).view(np.int64) for f in (first, second)]
        return {"row": doc, "key": keys[0], "key2": keys[1], "start": start - base, "end": end - base}

    return of


def repeated_lines(docs: DataFrame, lines: int = WINDOW) -> DataFrame:
    """Spans of ``keyed`` documents whose ``lines`` consecutive lines stand earlier.

    Earlier is a smaller ``doc_id``, or the same text further up.  Windows
    overlap, so a longer repeated passage is covered whole; texts of fewer
    lines have none.  Copies are first compared within parts by document, and
    only each part's earliest goes on, so a window that very many documents
    share is no single group.
    """
    rows = block_rows(docs, "key bigint, key2 bigint, start bigint, end bigint", lambda: line_windows(lines))
    order = ["doc_id", "print", "start"]
    part = F.pmod(F.xxhash64("doc_id", "print"), F.lit(PARTS))
    within = rows.withColumn("part", part).withColumn("again", F.rank().over(Window.partitionBy("key", "key2", "part").orderBy(*order)) > 1)
    # Those known to be repeated are out of the contest: each goes to a group of its own.
    own = F.when(F.col("again"), F.xxhash64(*order)).otherwise(F.lit(0))
    final = within.withColumn("own", own).withColumn("again", F.col("again") | (F.rank().over(Window.partitionBy("key", "key2", "own").orderBy(*order)) > 1))
    return final.filter("again").groupBy("doc_id", "print").agg(F.collect_list(span(F.col("start"), F.col("end"))).alias("spans"))


def without_repeated_lines(docs: DataFrame, lines: int = WINDOW) -> DataFrame:
    """Cut passages of ``lines`` and more lines that stand earlier in the corpus.

    Returns every row of ``docs`` with ``text`` shortened, and ``n_bytes``,
    ``n_removed`` and ``n_spans``.  A null text becomes empty.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    own = keyed(docs, F.struct(*rest).alias("rest") if rest else F.lit(None).cast("struct<none:int>").alias("rest"), F.coalesce(F.col("text"), F.lit("")).endswith("\n").alias("closed"))
    cut = cut_spans(own, repeated_lines(own, lines)).withColumn("text", F.col("kept").cast("string"))
    # Where the last lines went, the break before them is left over.
    left_over = (F.col("n_removed") > 0) & ~F.col("closed") & F.col("text").endswith("\n")
    text = F.when(left_over, F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    return cut.select("doc_id", text.alias("text"), *[F.col("rest")[c].alias(c) for c in rest], "n_bytes", "n_removed", "n_spans")
