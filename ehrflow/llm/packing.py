"""Packing of tokenised documents into training sequences of fixed length.

Documents of one length are alike to a packer, so the plan is made from
the histogram of lengths (one count per length, however many documents
there are) and then dealt out to the documents by their rank within their
length.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrflow.llm.bpe import Encoder, Vocabulary
from ehrflow.llm.textblocks import binary_column, text_blocks

#: The split rule of byte-level vocabularies, as their libraries state it.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
#: Ranks within a length are counted in so many parts, so that a length which many documents share is not one group.
RANK_PARTS = 128
#: Fillings tried for one kind of sequence before the best one so far is taken.
SEARCH_STEPS = 4000
#: Lengths looked at, and kinds of sequences in a plan, when whole plans are searched.
PLAN_STEPS, PLAN_DEPTH = 600_000, 400


def word_encoder(vocabulary: Vocabulary):
    """Encode distinct words in one call; a line break, never part of a visible word, keeps them apart."""
    library = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    line_break = vocabulary.ids[b"\n"]

    def encode(words: list[bytes]) -> list:
        texts = [w.decode("utf-8", "surrogatepass") for w in words]
        shown = [i for i, (w, t) in enumerate(zip(words, texts)) if not t.isspace() and w not in vocabulary.special]
        ids = np.asarray(library.encode_to_numpy("\n".join(texts[i] for i in shown)))
        ends = np.append(np.flatnonzero(ids == line_break), len(ids))
        starts = np.append(0, ends[:-1] + 1)
        out: list = [None] * len(words)
        if len(ends) == len(shown):
            for i, a, b in zip(shown, starts.tolist(), ends.tolist()):
                out[i] = ids[a:b]
        return [([vocabulary.special[w]] if w in vocabulary.special else library.encode_ordinary(t)) if x is None else x for w, t, x in zip(words, texts, out)]

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut to ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers).  Only documents of more than ``capacity`` ids are cut; all
    pieces but the first are full.  A null or empty text is its end id alone;
    repeated rows are packed as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(vocabulary)
        encoder = Encoder(words, word_encoder(words))
        gc.disable()  # the word tables hold no cycles
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, offsets = encoder.encode(block)
                ids = np.insert(ids, offsets[1:], end_id).astype(np.uint32)
                total = np.diff(offsets) + 1
                count = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                length = np.where(piece == 0, (total - (count - 1) * capacity)[doc], capacity)
                at = np.concatenate([[0], np.cumsum(length)])
                start = at[:-1] - np.repeat(np.cumsum(total) - total, count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(block.first + doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), binary_column(ids, at * 4, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(run, PIECE_SCHEMA)


def best_completion(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """Lengths that fill ``room`` with the least waste, longest first.

    Depth-first branch and bound that starts with the best-fit filling as the
    best so far.  A branch is left once even all pieces it may still take
    would waste no less.  Longer pieces are tried first and only a smaller
    waste replaces the best, so a filling gives way to those that dominate it:
    what fits in the place of a longer piece can still be placed later.
    """
    best = best_fit(counts, lengths, room)
    waste = room - sum(best)
    # A filling of very many short pieces is too deep to search; it wastes something only if the pieces run out.
    if not waste or len(best) > 200:
        return best
    behind = np.cumsum([0, *(n * counts[n] for n in reversed(lengths))])[::-1].tolist()  # in all lengths from here on
    chosen: list[int] = []
    steps = SEARCH_STEPS

    def search(left: int, first: int) -> None:
        nonlocal best, waste, steps
        if left < waste:
            best, waste = chosen[:], left
        for i in range(first, len(lengths)):
            if not waste or steps <= 0 or left - behind[i] >= waste:
                return
            steps -= 1
            size = lengths[i]
            most = min(counts[size], left // size)
            for take in range(most, 0, -1):
                chosen.extend([size] * take)
                search(left - take * size, i + 1)
                del chosen[-take:]

    search(room, 0)
    return best


def best_fit(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """Take the longest piece that still fits, until none does."""
    out = []
    for size in lengths:
        take = min(counts[size], room // size)
        out += [size] * take
        room -= take * size
    return out


def plan_sequences(histogram: dict[int, int], capacity: int, complete=best_completion) -> list[tuple[list[int], int]]:
    """Kinds of sequences and how many of each: ``([lengths], times)``.

    The longest remaining piece opens a sequence and is completed; the same
    filling is then used as often as its pieces last, which empties at least
    one length or leaves fewer than a filling takes.
    """
    counts = {n: c for n, c in histogram.items() if c}
    lengths = sorted(counts, reverse=True)
    plan = []
    while lengths:
        largest = lengths[0]
        counts[largest] -= 1
        filling = [largest, *complete(counts, [n for n in lengths if counts[n]], capacity - largest)]
        counts[largest] += 1
        uses = {n: filling.count(n) for n in set(filling)}
        times = min(counts[n] // k for n, k in uses.items())
        for n, k in uses.items():
            counts[n] -= k * times
        lengths = [n for n in lengths if counts[n]]
        plan.append((filling, times))
    return plan


def undominated_fillings(counts: dict[int, int], lengths: list[int], room: int, most_waste: int, steps: list[int]) -> list[tuple[int, list[int]]]:
    """Fillings of ``room`` that waste at most ``most_waste``, with their waste, the least wasteful first.

    Left out are those that another one dominates: where a piece that is left
    over would still fit, or fit in the place of a shorter one.
    """
    found: list[tuple[int, list[int]]] = []
    behind = np.cumsum([0, *(n * counts[n] for n in reversed(lengths))])[::-1].tolist()
    chosen: list[int] = []

    def search(left: int, first: int) -> None:
        if left <= most_waste:
            steps[0] -= len(lengths)
            spare = [n for n in lengths if counts[n] > chosen.count(n)]
            if not any(n <= left or any(0 < n - used <= left for used in chosen) for n in spare):
                found.append((left, chosen[:]))
        for i in range(first, len(lengths)):
            if steps[0] <= 0 or left - behind[i] > most_waste:
                return
            steps[0] -= 1
            for take in range(min(counts[lengths[i]], left // lengths[i]), 0, -1):
                chosen.extend([lengths[i]] * take)
                search(left - take * lengths[i], i + 1)
                del chosen[-take:]

    search(room, 0)
    return sorted(found, key=lambda f: f[0])


def search_plans(histogram: dict[int, int], capacity: int, incumbent: list[tuple[list[int], int]], steps: int = PLAN_STEPS) -> list[tuple[list[int], int]]:
    """Branch and bound over whole plans, for one of fewer sequences than ``incumbent``.

    Every step completes the longest remaining piece in all undominated ways,
    and uses a filling as often as its pieces last, or once.  A branch is left
    when its waste so far leaves no room for a saving.  Plans that depart from
    the least wasteful fillings once are searched first, then those that do so
    twice, and so on.  The search ends when no plan can do with fewer, when all
    are tried, or after ``steps`` lengths looked at.
    """
    counts, budget = dict(histogram), [steps]
    best, bins = incumbent, sum(times for _, times in incumbent)
    least = -(-sum(n * c for n, c in counts.items()) // capacity)
    plan: list[tuple[list[int], int]] = []
    cut = False

    def branch(used: int, left: int, departures: int) -> None:
        nonlocal best, bins, cut
        lengths = [n for n in sorted(counts, reverse=True) if counts[n]]
        if not lengths:
            best, bins = plan[:], used
            return
        counts[lengths[0]] -= 1
        fillings = undominated_fillings(counts, [n for n in lengths if counts[n]], capacity - lengths[0], (bins - 1 - used) * capacity - left, budget)
        counts[lengths[0]] += 1
        for choice, (waste, rest) in enumerate(fillings):
            filling = [lengths[0], *rest]
            uses = {n: filling.count(n) for n in filling}
            top = min(counts[n] // k for n, k in uses.items())
            for once, times in enumerate(sorted({top, 1}, reverse=True)):
                if choice or once:
                    if not departures:
                        cut = True
                        return
                after = left - times * (capacity - waste)
                if bins == least or budget[0] <= 0 or len(plan) >= PLAN_DEPTH:
                    return
                if used + times - (-after // capacity) >= bins:
                    continue
                for n, k in uses.items():
                    counts[n] -= k * times
                plan.append((filling, times))
                branch(used + times, after, departures - bool(choice or once))
                plan.pop()
                for n, k in uses.items():
                    counts[n] += k * times

    for departures in range(sum(histogram.values()) * 2):
        cut = False
        branch(0, sum(n * c for n, c in histogram.items()), departures)
        if not cut or bins == least or budget[0] <= 0:
            break
    return best


def best_plan(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """The plan of fewest sequences that the search finds, from completed and from best-fit fillings on."""
    bins = lambda plan: sum(times for _, times in plan)
    fewest = -(-sum(n * c for n, c in histogram.items()) // capacity)
    best = plan_sequences(histogram, capacity)
    if bins(best) > fewest:
        best = min(best, plan_sequences(histogram, capacity, best_fit_filling), key=bins)
    return search_plans(histogram, capacity, best) if bins(best) > fewest else best


def best_fit_filling(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    return best_fit(counts, [n for n in lengths if n <= room], room)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and is read three times, so pass a written table.  Adds ``sequence_id``
    and ``offset``; the offsets of a sequence leave no gaps.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).alias("part")
    # At most capacity x RANK_PARTS rows, whatever the size of the corpus.
    counts = pieces.groupBy("length", part).agg(F.count("*").alias("n"))
    before = counts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    histogram = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for filling, times in best_plan(histogram, capacity):
        offset = 0
        for size in sorted(set(filling), reverse=True):
            uses = filling.count(size)
            rows.append((size, taken[size], taken[size] + uses * times, uses, sequence, offset))
            taken[size] += uses * times
            offset += uses * size
        sequence += times
    places = spark.createDataFrame(rows, "size bigint, low bigint, high bigint, uses bigint, sequence bigint, at bigint")
    ranked = (
        pieces.withColumn("part", part)
        .join(F.broadcast(before), ["length", "part"])
        .withColumn("rank", F.col("before") + F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1)
    )
    slot = F.col("rank") - F.col("low")
    return (
        ranked.join(F.broadcast(places), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .select(
            *[ranked[c] for c in pieces.columns],
            (F.col("sequence") + F.floor(slot / F.col("uses"))).cast("bigint").alias("sequence_id"),
            (F.col("at") + slot % F.col("uses") * F.col("length")).cast("bigint").alias("offset"),
        )
    )
