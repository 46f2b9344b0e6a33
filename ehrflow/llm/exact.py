"""Exact de-duplication by sorting the documents' contents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A text that holds more than one in so many rows is sorted in several parts.
CROWD_SHARE = 2000
CROWD_ROWS = 1000
CROWD_PARTS = 64
#: Characters of a text by which ranges are split; texts that begin alike are told apart by a print.
SPLITTER_CHARS = 32


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does just that where all characters are ASCII, and is much faster."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_groups(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text", crowd_rows: int = CROWD_ROWS) -> DataFrame:
    """Find texts that are equal but for the case of A-Z, and the row that stays.

    Rows are range-partitioned by content at sampled splitters and sorted, so
    that equal texts are neighbours; neighbours are compared in full.  A text
    that a large share of all rows holds would make one very long run: it is
    cut into parts by id, and its totals come from a count by digest.

    ``keep`` is ``smallest`` or ``largest`` id.  Returns one row per row of
    ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the folded text.  A null text counts as empty.  Of rows
    that repeat both text and id, one is kept.
    """
    largest = keep == "largest"
    rows = docs.select(
        docs[id_col].cast("bigint").alias("doc_id"), fold_ascii_case(F.coalesce(docs[text_col], F.lit(""))).alias("content")
    ).withColumn("text_sha256", F.sha2(F.col("content").cast("binary"), 256))
    crowd = max(crowd_rows, docs.count() // CROWD_SHARE)
    # At most CROWD_SHARE rows, however large the input is.
    crowded = (
        rows.groupBy("text_sha256")
        .agg((F.max if largest else F.min)("doc_id").alias("crowd_keep"), F.count("*").alias("crowd_size"))
        .filter(F.col("crowd_size") > crowd)
    )
    part = F.when(F.col("crowd_size").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(CROWD_PARTS))).otherwise(F.lit(0))
    equal = Window.partitionBy("lead", "print", "content", "part")
    order = equal.orderBy(F.desc_nulls_last("doc_id") if largest else F.asc_nulls_last("doc_id"))
    keep_id = F.coalesce("crowd_keep", F.first("doc_id").over(order))
    return (
        rows.join(F.broadcast(crowded), "text_sha256", "left")
        .withColumn("part", part)
        # Splitters are gathered on the driver, so they hold a text's first characters and its print, not the text.
        .withColumns({"lead": F.substring("content", 1, SPLITTER_CHARS), "print": F.xxhash64("content")})
        .repartitionByRange(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "lead", "print", "part")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("crowd_size", F.count("*").over(equal)).alias("group_size"),
            (F.col("doc_id").eqNullSafe(keep_id) & (F.row_number().over(order) == 1)).alias("kept"),
            "text_sha256",
        )
    )
