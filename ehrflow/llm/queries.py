"""Jobs of this subpackage: one function per query, taking the session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrflow.llm.bpe import encode_documents
from ehrflow.llm.exact import exact_groups, fold_ascii_case
from ehrflow.llm.fingerprints import edit_response, near_fingerprints
from ehrflow.llm.labeller import extract_main_text, fit_labeller
from ehrflow.llm.language import fit_languages, identify_languages
from ehrflow.llm.lines import without_repeated_lines
from ehrflow.llm.manifest import dataset_manifest
from ehrflow.llm.neardup import near_duplicates
from ehrflow.llm.neighbours import nearest_neighbours
from ehrflow.llm.packing import pack_pieces, token_pieces
from ehrflow.llm.quality import fit_quality, score_quality
from ehrflow.llm.repeats import repeated_bytes
from ehrflow.llm.spans import cut_spans, keyed
from ehrflow.llm.whitening import whitened_vectors
from ehrflow.session import table_path
from ehrflow.sources.tables import written


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_text(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, but for the case of A-Z; the largest id stays."""
    return exact_groups(read_table(spark, data_dir, "documents"), keep="largest")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in training sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))


def packed_documents(docs: DataFrame) -> DataFrame:
    pieces = token_pieces(docs, vocabulary_text()).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(written(pieces, "token-pieces"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary_text())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the trusted ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_languages(docs))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of three and more lines that stand earlier in the corpus."""
    return without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def substring_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes and more of earlier text, and a digest of the rest."""
    docs = keyed(read_table(spark, data_dir, "documents"))
    return cut_spans(docs, repeated_bytes(docs)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they respond to edits; every hundredth document also counts its near ones.

    ``near_documents`` is the number of other documents whose fingerprint
    differs in three bits at most; it is null for the rest.
    """
    prints = written(edit_response(read_table(spark, data_dir, "documents")), "document-fingerprints")
    asks = F.coalesce(F.col("doc_id") % 100 == 0, F.lit(False))
    near = near_fingerprints(prints.select("doc_id", "fingerprint"), asks).groupBy(F.col("query").alias("fingerprint")).agg((F.sum("documents") - 1).alias("near_documents"))
    counted = prints.filter(asks).join(near, "fingerprint").select(*prints.columns, "near_documents")
    return counted.unionByName(prints.filter(~asks), allowMissingColumns=True)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, and which documents fail it after some texts were lower-cased."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    seen = {"text": F.when(tampered, fold_ascii_case(F.col("text"))).otherwise(F.col("text"))}
    return dataset_manifest(read_table(spark, data_dir, "documents"), seen).drop("copied")


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors on the 32 strongest principal components, each with variance 1."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))
