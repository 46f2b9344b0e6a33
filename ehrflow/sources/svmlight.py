"""SVMLight sample text: 'label idx:value idx:value ...' per line, 0-based indices.

Spark's built-in ``libsvm`` source expects 1-based indices and rejects
index 0, so lines are parsed with built-in string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_svmlight(line: Column) -> Column:
    """A struct (label, indices, values) parsed from one sample line."""
    tokens = F.split(F.trim(line), r"\s+")
    pairs = F.slice(tokens, F.lit(2), F.size(tokens) - F.lit(1))
    return F.struct(
        F.element_at(tokens, 1).try_cast("double").cast("int").alias("label"),
        F.transform(pairs, lambda p: F.split(p, ":").getItem(0).try_cast("int")).alias("indices"),
        F.transform(pairs, lambda p: F.split(p, ":").getItem(1).try_cast("double")).alias("values"),
    )


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse the ``line_col`` of each non-blank row; other columns are kept."""
    keep = [c for c in lines.columns if c != line_col]
    return (
        lines.where(F.trim(F.col(line_col)) != "")
        .select(*keep, parse_svmlight(F.col(line_col)).alias("_s"))
        .select(*keep, "_s.label", "_s.indices", "_s.values")
    )


def read_svmlight(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Scan SVMLight text files; ``paths`` maps a file tag (e.g. 'train') to a path."""
    frames = [
        spark.read.text(path).select(F.lit(tag).alias("file"), F.col("value").alias("line"))
        for tag, path in paths.items()
    ]
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    return parse_lines(lines).select("file", "label", "indices", "values")


def write_svmlight(samples: DataFrame, path: str, order_by: str = "patient_id") -> None:
    """Write the ``line`` column as text, globally ordered by ``order_by``."""
    samples.orderBy(order_by).select("line").write.mode("errorifexists").text(path)
