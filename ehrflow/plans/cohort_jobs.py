"""Cohort statistics jobs over the event log and death reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ehrflow.operators import cohorts
from ehrflow.plans.common import events, outcomes, write_parquet
from ehrflow.session import new_run_dir
from ehrflow.sources.tables import read_table, register


def load_clinical_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingest: distinct valid events are published, invalid rows quarantined with a reason."""
    out_dir = out_dir or new_run_dir(spark, "load_clinical_events")
    valid, quarantine = cohorts.clean_events(read_table(spark, data_dir, "clinical_events"))
    write_parquet(quarantine, f"{out_dir}/quarantine")
    published = write_parquet(valid, f"{out_dir}/events")
    return register(published, "clinical_events_clean")


def load_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome row per deceased patient, registered as ``outcomes``."""
    return register(outcomes(spark, data_dir), "outcomes")


def alive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.alive_events(events(spark, data_dir), outcomes(spark, data_dir))


def dead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.dead_events(events(spark, data_dir), outcomes(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.patient_summary(events(spark, data_dir), outcomes(spark, data_dir))


def event_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.event_count_stats(_summary(spark, data_dir))


def encounter_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.encounter_count_stats(_summary(spark, data_dir))


def record_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.record_length_stats(_summary(spark, data_dir))


def record_length_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.record_length_median_approx(_summary(spark, data_dir))


def cohort_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cohort statistics job: raw tables in, one written report row per cohort out."""
    out_dir = out_dir or new_run_dir(spark, "cohort_report")
    return write_parquet(cohorts.cohort_report(_summary(spark, data_dir)), f"{out_dir}/cohort_report")


def top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.top_codes(events(spark, data_dir), outcomes(spark, data_dir))


def event_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.event_patients_approx(events(spark, data_dir))


# Reference SQL (DuckDB dialect, input tables registered as views under
# their names) stating what each job returns; tests compare the jobs with it.

OUTCOMES_CTE = """outcomes AS (
    SELECT patient_id, min(death_date) AS death_date, CAST(1 AS INTEGER) AS label
    FROM mortality WHERE patient_id IS NOT NULL GROUP BY patient_id)"""

PATIENT_SUMMARY_CTE = OUTCOMES_CTE + """,
per_patient AS (
    SELECT patient_id, count(*) AS events, count(DISTINCT event_date) AS encounters,
           CAST(max(event_date) - min(event_date) AS INTEGER) AS days
    FROM clinical_events GROUP BY patient_id),
summary AS (
    SELECT p.*, CASE WHEN o.patient_id IS NULL THEN 'alive' ELSE 'dead' END AS cohort
    FROM per_patient p LEFT JOIN outcomes o USING (patient_id))"""

LOAD_MORTALITY_SQL = "WITH " + OUTCOMES_CTE + " SELECT * FROM outcomes"

VALID_DISTINCT_EVENTS_SQL = """
SELECT DISTINCT patient_id, event_id, event_description, event_date, value FROM clinical_events
WHERE event_date IS NOT NULL AND regexp_full_match(event_id, '(DIAG|LAB|DRUG)[0-9]+')"""

ALIVE_EVENTS_SQL = "WITH " + OUTCOMES_CTE + """
SELECT e.patient_id, e.event_id, e.event_date FROM clinical_events e
WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.patient_id = e.patient_id)"""

DEAD_EVENTS_SQL = "WITH " + OUTCOMES_CTE + """
SELECT e.patient_id, e.event_id, e.event_date FROM clinical_events e
WHERE EXISTS (SELECT 1 FROM outcomes o WHERE o.patient_id = e.patient_id)"""

EVENT_COUNT_STATS_SQL = "WITH " + PATIENT_SUMMARY_CTE + """
SELECT cohort, CAST(count(*) AS BIGINT) AS patients, CAST(avg(events) AS DOUBLE) AS avg_events,
       CAST(min(events) AS BIGINT) AS min_events, CAST(max(events) AS BIGINT) AS max_events
FROM summary GROUP BY cohort"""

ENCOUNTER_COUNT_STATS_SQL = "WITH " + PATIENT_SUMMARY_CTE + """
SELECT cohort, CAST(count(*) AS BIGINT) AS patients, CAST(avg(encounters) AS DOUBLE) AS avg_encounters,
       CAST(min(encounters) AS BIGINT) AS min_encounters, CAST(max(encounters) AS BIGINT) AS max_encounters
FROM summary GROUP BY cohort"""

RECORD_LENGTH_STATS_SQL = "WITH " + PATIENT_SUMMARY_CTE + """
SELECT cohort, CAST(count(*) AS BIGINT) AS patients, CAST(avg(days) AS DOUBLE) AS avg_days,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM summary WHERE days IS NOT NULL GROUP BY cohort"""

COHORT_REPORT_SQL = "WITH " + PATIENT_SUMMARY_CTE + """
SELECT cohort, CAST(count(*) AS BIGINT) AS patients,
       CAST(avg(events) AS DOUBLE) AS avg_events, CAST(min(events) AS BIGINT) AS min_events,
       CAST(max(events) AS BIGINT) AS max_events,
       CAST(avg(encounters) AS DOUBLE) AS avg_encounters, CAST(min(encounters) AS BIGINT) AS min_encounters,
       CAST(max(encounters) AS BIGINT) AS max_encounters,
       CAST(avg(days) AS DOUBLE) AS avg_days, CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM summary GROUP BY cohort"""

TOP_CODES_SQL = "WITH " + OUTCOMES_CTE + """,
tagged AS (
    SELECT CASE WHEN starts_with(e.event_id, 'DIAG') THEN 'DIAG' WHEN starts_with(e.event_id, 'LAB') THEN 'LAB'
                WHEN starts_with(e.event_id, 'DRUG') THEN 'DRUG' END AS domain,
           e.event_id, CASE WHEN o.patient_id IS NULL THEN 'alive' ELSE 'dead' END AS cohort
    FROM clinical_events e LEFT JOIN outcomes o USING (patient_id)),
counts AS (SELECT cohort, domain, event_id, count(*) AS events FROM tagged WHERE domain IS NOT NULL
           GROUP BY cohort, domain, event_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cohort, domain ORDER BY events DESC, event_id) AS rank
           FROM counts)
SELECT cohort, domain, CAST(rank AS INTEGER) AS rank, event_id, CAST(events AS BIGINT) AS events
FROM ranked WHERE rank <= 5"""
