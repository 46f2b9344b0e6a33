"""Typed scans of the Parquet input tables, and tables that jobs write for their own later steps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ehrflow import schemas
from ehrflow.session import new_run_dir, table_path


#: Rows that one task sorts or groups.
TASK_ROWS = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Number of partitions for sorting or grouping so many rows.

    By default Spark sizes shuffled partitions by their compressed bytes, and
    records compress so well that one task would hold many millions of them.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def register(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` for SQL use under ``view_name`` and return it."""
    df.createOrReplaceTempView(view_name)
    return df


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a table that later steps read more than once to the shared folder, and read it back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
