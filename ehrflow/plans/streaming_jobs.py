"""Streaming jobs over the event log and death reports, run until the input is drained.

A table that is a folder of part files is streamed from that folder.  Of
one that is a single file, the folder around it is the source and only
files of its name are picked up.  New files are ingested by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ehrflow import schemas
from ehrflow.session import new_run_dir, table_path
from ehrflow.streaming import ingest


def stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """(folder to stream, file name to look for in it or None) of one table."""
    path = table_path(data_dir, table)
    name = path.rpartition("/")[2]
    single = all(file.endswith(f"/{name}") for file in spark.read.schema("_ STRING").parquet(path).inputFiles())
    return (data_dir, name) if single else (path, None)


def stream_ingest_clinical_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_ingest_clinical_events")
    source, glob = stream_source(spark, data_dir, "clinical_events")
    events_path, _ = ingest.ingest_clinical_events(spark, source, out_dir, glob=glob)
    return spark.read.schema(schemas.CLINICAL_EVENTS).parquet(events_path)


def merge_death_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "merge_death_reports")
    source, glob = stream_source(spark, data_dir, "mortality")
    ingest.merge_death_reports(spark, source, out_dir, glob=glob)
    return ingest.read_outcomes(spark, out_dir)


def abnormal_lab_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One alert per patient and test for its first result past a diabetes threshold."""
    out_dir = out_dir or new_run_dir(spark, "abnormal_lab_alerts")
    source, glob = stream_source(spark, data_dir, "lab_results")
    ingest.watch_lab_results(spark, source, out_dir, glob=glob)
    return ingest.read_alerts(spark, out_dir)


def care_episodes(spark: SparkSession, data_dir: str, gap_days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Periods in which a patient is seen again and again without a long break."""
    out_dir = out_dir or new_run_dir(spark, "care_episodes")
    source, glob = stream_source(spark, data_dir, "clinical_events")
    ingest.follow_episodes(spark, source, out_dir, gap_days, glob=glob)
    return ingest.read_episodes(spark, out_dir)


# Reference SQL (DuckDB dialect); tests compare the job with it.

CARE_EPISODES_SQL = """
WITH days AS (
    SELECT DISTINCT patient_id, event_date AS day FROM clinical_events
    WHERE event_date IS NOT NULL AND regexp_full_match(event_id, '(DIAG|LAB|DRUG)[0-9]+')),
breaks AS (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) <= 30 THEN 0 ELSE 1 END AS opens FROM days),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY patient_id ORDER BY day) AS episode FROM breaks)
SELECT patient_id, min(day) AS start_date, max(day) AS end_date, count(*) AS encounters FROM numbered GROUP BY patient_id, episode
"""
