"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ehrflow.operators import cohorts
from ehrflow.sources.tables import read_table


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death reports reduced to one outcome row per deceased patient."""
    return cohorts.death_outcomes(read_table(spark, data_dir, "mortality"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clinical_events")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return the written table (cuts the lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
