"""Removal of byte strings that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrflow.llm.maximal import padded, repeated_reach
from ehrflow.llm.spans import shuffle_parts, span, whole_groups
from ehrflow.llm.textblocks import Block, Fingerprints, binary_column, mix, runs_to_index, text_blocks
from ehrflow.sources.tables import written

#: Bytes of the content-defined anchors; every string of ``LENGTH`` bytes holds one.
ANCHOR = 24
LENGTH = 100
#: Occurrences of a core that one task compares; those of more frequent ones are spread.
CROWD_ROWS = 4000


def anchored_segments(block: Block, prints: Fingerprints, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Cover all windows of ``length`` bytes by segments that depend on content only.

    Each window belongs to the smallest anchor in it (the leftmost of equal
    ones), so equal windows belong to equal anchors at the same distance.  The
    windows of one anchor start in a row, and together they make its segment.
    """
    span = length - ANCHOR + 1
    n = len(block.data)
    if n < length:
        return {k: np.zeros(0, np.uint64 if k in ("gram", "segment") else np.int64) for k in ("row", "gram", "segment", "anchor", "low", "high")}
    sums = prints.sums(block.data)
    at = np.arange(n - ANCHOR + 1)
    gram = mix(prints.ranges(sums, at, at + ANCHOR))
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, np.int32)
    fits = block.ends - block.starts >= length
    np.add.at(inside, block.starts[fits], 1)
    np.add.at(inside, block.ends[fits] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(inside)[: len(anchor)])
    of = anchor[start]
    new = np.ones(len(start), bool)
    new[1:] = (of[1:] != of[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    low, high = start[first], start[np.append(first[1:], len(start)) - 1] if len(first) else start[first]
    row = np.searchsorted(block.ends, low, "right")
    return {"row": row, "gram": gram[of[first]], "segment": mix(prints.ranges(sums, low, high + length)), "anchor": of[first], "low": low, "high": high}


def segment_rows(length: int):
    """Kernel: the segments of a block, with those that stand earlier in the same block marked as ``known``.

    Marking them here keeps a passage that very many documents share from
    meeting in one group: a block sends each of its segments once.
    """
    prints = Fingerprints()

    def of(block: Block) -> dict[str, np.ndarray]:
        s = anchored_segments(block, prints, length)
        base = block.starts[s["row"]] if len(s["row"]) else s["row"]
        return s | {"low": s["low"] - base, "reach": s["high"] - s["low"], "lead": s["anchor"] - s["low"]}

    return of


def marked_segments(docs: DataFrame, length: int) -> DataFrame:
    """Per document the spans that repeat whole segments, and the segments to look into.

    Of equal segments all but the first are repeated from end to end.  First
    ones whose anchor also stands in other surroundings are ``contested``:
    some of their windows may repeat a part of another segment.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = segment_rows(length)
        for batch in batches:
            ids = batch.column(0).fill_null(-(2**63)).to_numpy()
            prints = batch.column(1).to_numpy()
            for block in text_blocks(batch.column(2)):
                s = kernel(block)
                row = block.first + s["row"]
                order = np.lexsort((s["low"], prints[row], ids[row], s["segment"]))
                same = np.zeros(len(order), bool)
                same[1:] = s["segment"][order[1:]] == s["segment"][order[:-1]]
                known = np.zeros(len(order), bool)
                known[order] = same
                # Of rows that repeat both id and text, none comes first.
                first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
                twin = (ids[row[order]] == ids[row[first]]) & (prints[row[order]] == prints[row[first]]) & (s["low"][order] == s["low"][first])
                known[order[twin]] = False
                gram = np.where(known, mix(s["gram"] + mix(row.astype(np.uint64) << np.uint64(32) | s["low"].astype(np.uint64))), s["gram"])
                place = s["low"] << 16 | s["reach"] << 8 | s["lead"]
                index = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(index), batch.column(1).take(index), pa.array(gram.view(np.int64)), pa.array(s["segment"].view(np.int64)), pa.array(place), pa.array(known)],
                    names=["doc_id", "print", "gram", "segment", "place", "known"],
                )

    rows = docs.select("doc_id", "print", "text").mapInArrow(run, "doc_id bigint, print int, gram bigint, segment bigint, place bigint, known boolean")
    anchor, equal = Window.partitionBy("gram"), Window.partitionBy("gram", "segment").orderBy("doc_id", "print", "place")
    low = F.shiftright("place", 16)
    marked = (
        rows.repartition(shuffle_parts(docs.sparkSession), "gram")
        .select(
            "doc_id", "print", "gram", "place",
            (F.col("known") | (F.rank().over(equal) > 1)).alias("again"),
            (F.min("segment").over(anchor) != F.max("segment").over(anchor)).alias("contested"),
        )
        .filter("again or contested")
    )
    end = low + F.shiftright("place", 8).bitwiseAND(F.lit(255)) + length
    return marked.groupBy("doc_id", "print").agg(
        F.collect_list(F.when(F.col("again"), span(low, end))).alias("spans"),
        F.collect_list(F.when(~F.col("again"), F.struct("gram", "place"))).alias("contested"),
    )


def surroundings(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """Contested segments, each under the one or two cores that its windows hold.

    A window has its anchor in its right or in its left half, and so holds the
    anchor with half of the other bytes on one side: its core.  Equal windows
    have equal cores, while an anchor that stands everywhere has many.  ``at``
    is where a core starts; ``left`` (read backwards) and ``right`` are the
    bytes around it that belong to windows of the segment.
    """
    wanted = marks.filter(F.size("contested") > 0).select(F.col("doc_id").alias("of"), F.col("print").alias("of_print"), "contested")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("print") == F.col("of_print"))
    need = around_core(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints()
        for batch in batches:
            lists = batch.column(3)
            counts = np.diff(lists.offsets.to_numpy())
            until = np.concatenate([[0], np.cumsum(counts)])
            grams, places = (part.to_numpy() for part in lists.flatten().flatten())
            for block in text_blocks(batch.column(2)):
                n = len(block.starts)
                own = slice(until[block.first], until[block.first + n])
                row = np.repeat(np.arange(n), counts[block.first : block.first + n])
                gram, place = grams[own], places[own]
                reach, lead = place >> 8 & 255, place & 255
                low = block.starts[row] + (place >> 16)
                sums = prints.sums(block.data)
                for ahead in (0, need + 1):
                    there = np.flatnonzero((lead >= ahead) & (lead - reach <= ahead + need))
                    start = (low + lead - ahead)[there]
                    end = start + length - need
                    left = np.minimum(start - low[there], need)
                    right = np.minimum((low + reach)[there] + length - end, need)
                    back = 2 * np.repeat(start, left) - 1 - runs_to_index(start, left)
                    sides = [binary_column(block.data[i], np.concatenate([[0], np.cumsum(size)]), pa.binary()) for i, size in ((back, left), (runs_to_index(end, right), right))]
                    index = pa.array(block.first + row[there])
                    core = mix(prints.ranges(sums, start, end)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(index), batch.column(1).take(index), pa.array(core), pa.array(gram[there]), pa.array(start - block.starts[row[there]]), *sides],
                        names=["doc_id", "print", "core", "gram", "at", "left", "right"],
                    )

    return docs.join(wanted, same).select("doc_id", "print", "text", "contested").mapInArrow(run, "doc_id bigint, print int, core bigint, gram bigint, at bigint, left binary, right binary")


def around_core(length: int) -> int:
    """Bytes of a window outside its core: the anchor starts in one of two ranges, each one longer than this."""
    return (length - ANCHOR) // 2


def repeats_of_cores(rows: DataFrame, length: int) -> DataFrame:
    """Spans around each core that an earlier occurrence of it shares, by maximal repeats."""
    need = around_core(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "core"):
            keys = [table.column(name).to_numpy() for name in ("core", "gram")]
            own = [table.column("doc_id").fill_null(-(2**63)).to_numpy(), table.column("print").to_numpy(), table.column("at").to_numpy()]
            changes = lambda columns: np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])
            # A row of the input that stands there twice is one occurrence.
            one = np.flatnonzero(changes(keys + own))
            group = np.cumsum(changes(keys))[one]
            left, right = (padded(table.column(name).combine_chunks().take(pa.array(one)), need) for name in ("left", "right"))
            again, before, after = repeated_reach(group, left, right, need)
            at, index = own[2][one[again]], pa.array(one[again])
            ends = at + length - need + after
            yield pa.RecordBatch.from_arrays(
                [table.column("doc_id").combine_chunks().take(index), table.column("print").combine_chunks().take(index), pa.array((at - before) << 32 | ends)], names=["doc_id", "print", "span"]
            )

    return (
        rows.repartition(shuffle_parts(rows.sparkSession), "core")
        .sortWithinPartitions("core", "gram", "doc_id", "print", "at")
        .mapInArrow(run, "doc_id bigint, print int, span bigint")
    )


def crowded_windows(rows: DataFrame, length: int) -> DataFrame:
    """Every window around the cores of ``rows``, by the ``n`` bytes to the left and the rest to the right."""
    need = around_core(length)
    fewest, most = F.greatest(F.lit(0), need - F.length("right")), F.length("left")
    return rows.withColumn("n", F.explode(F.sequence(fewest, most))).select(
        "doc_id", "print", "core", "gram", "at", "n",
        F.expr("substring(left, 1, n)").alias("left"), F.expr(f"substring(right, 1, {need} - n)").alias("right"),
        F.pmod(F.hash("doc_id", "print"), "parts").alias("part"),
    )


def repeats_of_crowded_cores(rows: DataFrame, length: int) -> DataFrame:
    """The same spans for cores with very many occurrences, window by window.

    All windows with the same bytes around the core are one repeated string.
    The first of them is found in ``parts`` parts and then among the firsts,
    so that no task needs all occurrences of a core or of a window.
    """
    same, first = ["core", "gram", "n", "left", "right"], ["doc_id", "print", "at"]
    in_part = crowded_windows(rows, length).withColumn("place", F.rank().over(Window.partitionBy(*same, "part").orderBy(*first)))
    of_all = in_part.filter("place = 1").withColumn("place", F.rank().over(Window.partitionBy(*same).orderBy(*first)))
    start = F.col("at") - F.col("n")
    return in_part.unionByName(of_all).filter("place > 1").select("doc_id", "print", span(start, start + length).alias("span"))


def contested_spans(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """Spans of contested segments whose windows stand in an earlier segment."""
    rows = written(surroundings(docs, marks, length), "anchor-surroundings")
    crowds = rows.groupBy("core").count().filter(F.col("count") > CROWD_ROWS)
    # Written, so that Spark knows the size of this table when it picks the join.
    crowds = written(crowds.select(F.col("core").alias("crowd"), F.ceil(F.col("count") / CROWD_ROWS).cast("int").alias("parts")), "crowded-anchors")
    crowded = F.col("core") == F.col("crowd")
    found = repeats_of_cores(rows.join(crowds, crowded, "left_anti"), length).unionByName(repeats_of_crowded_cores(rows.join(crowds, crowded), length))
    return found.groupBy("doc_id", "print").agg(F.collect_list("span").alias("more"))


def repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of ``keyed`` documents covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller ``doc_id``, or the same text further up.  Strings are
    judged on the input as it is, and never reach across documents.  Returns
    ``doc_id``, ``print`` and ``spans``, which may overlap.
    """
    marks = written(marked_segments(docs, length), "repeated-segments")
    more = contested_spans(docs, marks, length)
    same = F.col("doc_id").eqNullSafe(F.col("more_id")) & (F.col("print") == F.col("more_print"))
    return marks.join(more.withColumnsRenamed({"doc_id": "more_id", "print": "more_print"}), same, "left").select(
        "doc_id", "print", F.concat("spans", F.coalesce("more", F.array().cast("array<bigint>"))).alias("spans")
    )
