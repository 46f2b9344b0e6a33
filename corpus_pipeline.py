"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; the
stages before the last return documents again, with the same columns.  Every
column but ``text`` and the length ``n_chars`` keeps its value, whatever its
name.  Empty tables give empty tables, repeated rows are documents like any
others, and a null text counts as empty once a stage cuts texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrflow.llm.language import fit_languages, in_known_language
from ehrflow.llm.lines import without_repeated_lines
from ehrflow.llm.neardup import near_duplicates
from ehrflow.llm.packing import pack_pieces, token_pieces
from ehrflow.llm.queries import read_table, vocabulary_text
from ehrflow.llm.repeats import repeated_bytes
from ehrflow.llm.spans import cut_spans, keyed
from ehrflow.sources.tables import written


def in_one_column(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all columns but the text as ``row``, so that no name meets one of an operator's."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def documents_like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed`` texts and their ``row``; the length column follows the new text."""
    value = {"text": F.col("text"), "n_chars": F.length("text")}
    return changed.select(*[value.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the classifier can tell.

    Those without any letter go.  Where no document has a ``lang`` to learn
    from, all others stay.
    """
    return in_known_language(docs, fit_languages(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of three and more lines that an earlier document has."""
    return documents_like(docs, without_repeated_lines(in_one_column(docs)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    Rows without an id stay, and so do rows that share their id with one that stays.
    """
    dropped = near_duplicates(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter(~F.col("kept"))
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 100 and more bytes that stand earlier in the corpus."""
    own = keyed(in_one_column(docs), "row")
    cut = cut_spans(own, repeated_bytes(own)).select("row", F.expr("make_valid_utf8(cast(kept as string))").alias("text"))
    return documents_like(docs, cut)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens.

    One row for each piece of a document: its place (``sequence_id``,
    ``offset``) and its token ``ids``, little-endian unsigned 32-bit numbers.
    A sequence is the ids of its pieces in the order of their offsets.
    """
    return pack_pieces(written(token_pieces(docs, vocabulary_text()), "token-pieces"))


STAGES = [
    ("language identification", known_language),
    ("line de-duplication", without_repeated_passages),
    ("near-duplicate removal", one_of_each_group),
    ("substring de-duplication", without_repeated_strings),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
