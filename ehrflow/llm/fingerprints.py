"""SimHash fingerprints of documents, and the search for those that differ in few bits.

Every word of a document votes on each bit of its fingerprint, for or
against by the word's hash, and weighs the more the more often it stands
there.  Documents that share most of their words so agree in most bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrflow.llm.spans import shuffle_parts
from ehrflow.llm.textblocks import BLOCK_ROWS, Block, Fingerprints, mix, text_blocks, word_prints
from ehrflow.sources.tables import written

BITS = 128
LANES = BITS // 8
DIGITS = BITS // 4
#: Bits in which two fingerprints may differ to count as near.
RADIUS = 3


class SimHash:
    """Fingerprints of the documents of a block, one row of bytes each; all zero without words."""

    def __init__(self) -> None:
        self.prints = Fingerprints()
        self.signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1

    def __call__(self, block: Block) -> np.ndarray:
        rows = len(block.starts)
        word, row = word_prints(block, self.prints)
        order = np.lexsort((word, row))
        word, row = word[order], row[order]
        first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (row[1:] != row[:-1]))[: len(word)])
        # Whole numbers add up to the same votes in any order, so equal texts get equal fingerprints.
        weight = 1 + np.floor(np.log2(np.diff(np.append(first, len(word)))))
        word, row = word[first], row[first]
        hashes = np.stack([mix(word ^ np.uint64(seed)) for seed in range(1, 1 + BITS // 64)], axis=1).view(np.uint8)
        # Votes are counted by byte value before they are dealt to that byte's bits.
        cell = (row[:, None] * LANES + np.arange(LANES)) * 256 + hashes
        votes = np.bincount(cell.reshape(-1), np.repeat(weight, LANES), rows * LANES * 256).reshape(-1, 256) @ self.signs
        return np.packbits(votes.reshape(rows, BITS) > 0, axis=1)


def hex_rows(prints: np.ndarray) -> list[str]:
    digits = prints.tobytes().hex()
    return [digits[at : at + DIGITS] for at in range(0, len(digits), DIGITS)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits."""
    return 1 - np.bitwise_count(a ^ b).sum(1) / BITS


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (32 hex digits) of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        simhash = SimHash()
        for batch in batches:
            for block in text_blocks(batch.column(1), block_rows=BLOCK_ROWS):
                ids = batch.column(0).slice(block.first, len(block.starts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hex_rows(simhash(block)), pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, fingerprint string")


def half_replaced(text: str, other: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


MEASURES = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def measured(simhash: SimHash, ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    """The measures of all given documents but the last, each edited with the text after it."""
    edited = [half_replaced(text, other) for text, other in zip(texts, texts[1:])]
    of = lambda column: np.concatenate([simhash(b) for b in text_blocks(pa.array(column, pa.large_string()), block_rows=BLOCK_ROWS)] or [np.zeros((0, LANES), np.uint8)])
    own, other = of(texts), of(edited)
    columns = [
        ids.slice(0, len(edited)),
        pa.array([len(text) for text in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        pa.array(hex_rows(own[:-1]), pa.string()),
        pa.array(hex_rows(other), pa.string()),
        pa.array(likeness(own[:-1], other)),
        pa.array(likeness(own[:-1], own[1:])),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in MEASURES.split(", ")])


def edit_response(docs: DataFrame) -> DataFrame:
    """How far each fingerprint moves when half of the text gives way to the next document's.

    The next document is the one with the next smaller id, and the first after
    the last; rows without id come last, and repeated ids in the order of a
    hash of their texts.  A null text counts as empty.  Returns per row
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the shares of bits that the fingerprint has in
    common with the edited text's (``near_edited``) and with the next
    document's (``near_next``).

    Tasks hold ranges of ids in order.  The first and the last text of each
    range are written beside the measures and paired across ranges afterwards.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    ranges = rows.repartitionByRange(shuffle_parts(docs.sparkSession), F.desc_nulls_last("doc_id")).sortWithinPartitions(F.desc_nulls_last("doc_id"), F.xxhash64("text"))

    def loose(range_no: pa.Scalar, last: bool, doc_id: pa.Scalar, text: str) -> pa.RecordBatch:
        names = ["range", "last", "text", "doc_id"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((range_no.as_py(), last, text, doc_id.as_py()), (pa.int32(), pa.bool_(), pa.string(), pa.int64()))], names=names)

    schema = f"{MEASURES}, range int, last boolean, text string"
    arrow = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64(), "int": pa.int32(), "boolean": pa.bool_()}[t]) for n, t in (part.split() for part in schema.split(", "))])

    def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
        """``batch`` with nulls for the columns that it lacks."""
        have = dict(zip(batch.schema.names, batch.columns))
        return pa.RecordBatch.from_arrays([have.get(f.name, pa.nulls(batch.num_rows, f.type)) for f in arrow], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        simhash, held, where = SimHash(), None, None
        for batch in batches:
            for block in text_blocks(batch.column(1), block_rows=BLOCK_ROWS):
                ids = batch.column(0).slice(block.first, len(block.starts))
                texts = batch.column(1).slice(block.first, len(ids)).to_pylist()
                if held is None:
                    where = batch.column(2)[0]
                    yield filled(loose(where, False, ids[0], texts[0]))
                else:
                    ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
                yield filled(measured(simhash, ids, texts))
                held = ids.slice(len(ids) - 1), texts[-1]
        if held is not None:
            yield filled(loose(where, True, held[0][0], held[1]))

    found = written(ranges.select("doc_id", "text", F.spark_partition_id().alias("range")).mapInArrow(run, schema), "edited-documents")
    # One number for each range that has rows.
    some = sorted(r["range"] for r in found.filter("last").select("range").collect())
    after = docs.sparkSession.createDataFrame(list(zip(some, some[1:] + some[:1])), "range int, next int")
    heads = found.filter("not last").select(F.col("range").alias("next"), F.col("text").alias("other"))
    pairs = found.filter("last").select("range", "doc_id", "text").join(after, "range").join(heads, "next").select("doc_id", "text", "other")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        simhash = SimHash()
        for batch in batches:
            for i in range(batch.num_rows):
                yield measured(simhash, batch.column(0).slice(i, 1), [batch.column(1)[i].as_py(), batch.column(2)[i].as_py()])

    inner = found.filter("last is null").drop("range", "last", "text")
    return inner.unionByName(pairs.mapInArrow(across, MEASURES))


def halves(fingerprint: str) -> list[Column]:
    """A fingerprint's hex digits as two signed numbers."""
    return [F.conv(F.substring(fingerprint, at, DIGITS // 2), 16, -10).cast("bigint") for at in (1, 1 + DIGITS // 2)]


def block_tables(radius: int, matched: int) -> Column:
    """The tables of a search, as rows to explode: the digits that must be equal, and those of which none may be.

    Fingerprints are cut into ``radius + matched`` blocks.  Bits that differ
    spoil at most ``radius`` of these, so at least ``matched`` are equal, and
    there is a table for each choice of so many.  A pair counts in the first
    of its tables only: there, all blocks left out before the last one taken differ.
    """
    cuts = [DIGITS * i // (radius + matched) for i in range(radius + matched + 1)]
    pieces = lambda blocks: F.array(*[F.struct(F.lit(cuts[b] + 1).alias("at"), F.lit(cuts[b + 1] - cuts[b]).alias("size")) for b in blocks]).cast("array<struct<at:int,size:int>>")
    tables = [F.struct(F.lit(i).alias("no"), pieces(take).alias("equal"), pieces([b for b in range(take[-1]) if b not in take]).alias("unequal")) for i, take in enumerate(combinations(range(radius + matched), matched))]
    return F.array(*tables)


def near_fingerprints(prints: DataFrame, is_query: Column, radius: int = RADIUS, matched: int = 1) -> DataFrame:
    """All fingerprints that differ from a query's in at most ``radius`` bits.

    ``prints`` has one row per document with ``fingerprint``; ``is_query``
    picks the queries among them.  Returns ``query`` and ``fingerprint``, both
    distinct, their ``distance`` in bits and ``documents``, how many have the
    latter; a query finds its own fingerprint too.  A larger ``matched`` makes
    more tables with longer keys, for collections whose size outgrows
    ``16 ** (32 * matched / (radius + matched))``.
    """
    if not 0 <= radius <= DIGITS - matched:
        raise ValueError(f"radius must lie between 0 and {DIGITS - matched}")
    distinct = prints.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(F.count("*").alias("documents"), F.max(F.coalesce(is_query, F.lit(False))).alias("asks"))
    high, low = halves("fingerprint")
    posts = written(distinct.select("*", high.alias("high"), low.alias("low")), "fingerprints").withColumn("table", F.explode(block_tables(radius, matched)))
    key = F.array_join(F.transform("table.equal", lambda b: F.substring("fingerprint", b["at"], b["size"])), "")
    posts = posts.select("fingerprint", "documents", "asks", "high", "low", F.col("table.no").alias("no"), key.alias("key"), F.col("table.unequal").alias("unequal"))
    asked = posts.filter("asks").select("no", "key", "unequal", F.col("fingerprint").alias("query"), F.col("high").alias("query_high"), F.col("low").alias("query_low"))
    distance = F.bit_count(F.col("high").bitwiseXOR(F.col("query_high"))) + F.bit_count(F.col("low").bitwiseXOR(F.col("query_low")))
    first = F.forall("unequal", lambda b: F.substring("fingerprint", b["at"], b["size"]) != F.substring("query", b["at"], b["size"]))
    return (
        posts.select("no", "key", "fingerprint", "documents", "high", "low").join(asked, ["no", "key"])
        .withColumn("distance", distance.cast("int")).filter((F.col("distance") <= radius) & first)
        .select("query", "fingerprint", "distance", "documents")
    )
