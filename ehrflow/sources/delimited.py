"""Delimited text: headerless event logs, CSV tables with a header, code lists.

Readers take an explicit schema; a field that does not parse becomes
null (permissive mode) instead of failing the scan.  Quoting is honoured
by default and can be turned off for files that split on every comma.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ehrflow import schemas


def _csv_reader(spark: SparkSession, schema: StructType, header: bool, quoted: bool, sep: str):
    reader = spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").option("sep", sep)
    if not quoted:
        reader = reader.option("quote", "")
    return reader


def read_events_csv(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    """Headerless comma-delimited events: patient, event id, description, date, value."""
    return _csv_reader(spark, schemas.CLINICAL_EVENTS, False, quoted, ",").option("dateFormat", "yyyy-MM-dd").csv(path)


def read_mortality_csv(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    """Headerless comma-delimited death reports: patient, death date, label."""
    return _csv_reader(spark, schemas.MORTALITY, False, quoted, ",").option("dateFormat", "yyyy-MM-dd").csv(path)


def load_csv_table(spark: SparkSession, path: str, table_name: str | None = None) -> DataFrame:
    """Read CSV files with a header line as texts and register them as a view.

    ``path`` is a file or a folder.  Columns go by name, so files may order
    them differently.  An empty field is null, a quoted empty one an empty
    text; quoted fields may hold commas, doubled quotes and line breaks.  The
    view is named like the file without its extension unless named here.
    """
    # With a null mark that no text equals, a quoted empty field stays an empty text.
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "\0null\0")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(spark.read.text(path).inputFiles()):
        layouts.setdefault(tuple(reader.csv(file).columns), []).append(file)
    parts = [reader.schema(StructType([StructField(c, StringType()) for c in columns])).csv(files) for columns, files in layouts.items()]
    df = reduce(DataFrame.unionByName, parts)
    df.createOrReplaceTempView(table_name or posixpath.splitext(posixpath.basename(path.rstrip("/")))[0])
    return df


def load_code_list(spark: SparkSession, path: str) -> DataFrame:
    """One code per line, lower-cased and de-duplicated; blanks are kept."""
    return spark.read.text(path).select(F.lower("value").alias("entry")).distinct()


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    sort_by: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write ``df`` as delimited text, optionally globally sorted and as one part file.

    ``single_file`` funnels every row through one task; use it only for
    outputs known to be small.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("sep", sep).option("header", False).csv(path)
