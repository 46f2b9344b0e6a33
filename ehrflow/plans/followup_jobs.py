"""Follow-up jobs: questions that join cohorts, phenotypes, records and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ehrflow.operators import followup, hazards
from ehrflow.operators.cohorts import clean_events
from ehrflow.plans import phenotype_jobs as ph
from ehrflow.plans.common import events, outcomes, write_parquet
from ehrflow.session import new_run_dir
from ehrflow.sources.tables import read_table


def lab_features_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's last usable value of every test beside the mean."""
    return followup.lab_features_latest(ph.labs(spark, data_dir))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes that occur in the same patients, with their lift."""
    return followup.comorbidity_pairs(ph.diagnoses(spark, data_dir))


def treatment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in HbA1c after the start of each type 2 diabetes drug."""
    return followup.treatment_response(ph.medications(spark, data_dir), ph.labs(spark, data_dir))


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five controls of the same sex and similar age for each diabetes case."""
    patients = read_table(spark, data_dir, "patients")
    return followup.matched_controls(ph.phenotype_cases(spark, data_dir), ph.phenotype_controls(spark, data_dir), patients)


def phenotype_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curves of cases, controls and everyone else."""
    return followup.phenotype_survival(ph.build_labels(spark, data_dir), events(spark, data_dir), outcomes(spark, data_dir))


def cohort_report_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cohort report per calendar year of the index date, written as a table."""
    out_dir = out_dir or new_run_dir(spark, "cohort_report_by_year")
    report = followup.cohort_report_by_year(events(spark, data_dir), outcomes(spark, data_dir))
    return write_parquet(report, f"{out_dir}/cohort_report_by_year")


def encounter_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Call-back list: living members who have stayed away for longer than usual."""
    out_dir = out_dir or new_run_dir(spark, "encounter_gaps")
    late = followup.encounter_gaps(read_table(spark, data_dir, "encounters"), outcomes(spark, data_dir))
    return write_parquet(late, f"{out_dir}/call_back")


def drug_side_effect_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses that appear after a drug is started rather than before."""
    return followup.drug_side_effect_signals(ph.medications(spark, data_dir), ph.diagnoses(spark, data_dir))


def care_pathways(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """In which order diagnoses follow each other in many patients."""
    return followup.care_pathways(ph.diagnoses(spark, data_dir), min_share)


def death_hazard_ratios(spark: SparkSession, data_dir: str, mu: float = 0.005, out_dir: str | None = None) -> DataFrame:
    """How each event of a patient's first year changes the hazard of death afterwards."""
    out_dir = out_dir or new_run_dir(spark, "death_hazard_ratios")
    valid, _ = clean_events(events(spark, data_dir))
    return write_parquet(hazards.death_hazard_ratios(valid, outcomes(spark, data_dir), mu=mu), f"{out_dir}/hazard_ratios")


# Reference SQL (DuckDB dialect); tests compare the jobs with it.

COHORT_REPORT_BY_YEAR_SQL = """
WITH outcomes AS (
    SELECT patient_id, min(death_date) AS death_date FROM mortality WHERE patient_id IS NOT NULL GROUP BY patient_id),
per_patient AS (
    SELECT patient_id, count(*) AS events, count(DISTINCT event_date) AS encounters,
           date_diff('day', min(event_date), max(event_date)) AS days, max(event_date) AS last_date
    FROM clinical_events GROUP BY patient_id)
SELECT CASE WHEN o.patient_id IS NULL THEN 'alive' ELSE 'dead' END AS cohort,
       CAST(year(CASE WHEN o.patient_id IS NULL THEN last_date ELSE death_date - 30 END) AS INT) AS index_year,
       count(*) AS patients, avg(events) AS avg_events, min(events) AS min_events, max(events) AS max_events,
       avg(encounters) AS avg_encounters, min(encounters) AS min_encounters, max(encounters) AS max_encounters,
       avg(days) AS avg_days, quantile_cont(days, 0.5) AS median_days, min(days) AS min_days, max(days) AS max_days
FROM per_patient p LEFT JOIN outcomes o ON p.patient_id = o.patient_id
GROUP BY 1, 2
"""

COMORBIDITY_PAIRS_SQL = """
WITH dx AS (SELECT DISTINCT e.member_id, d.code FROM encounter_dx d JOIN encounters e USING (encounter_id)),
sizes AS (SELECT code, count(*) AS n FROM dx GROUP BY code)
SELECT a.code AS code1, b.code AS code2, count(*) AS patients,
       count(*) * (SELECT count(DISTINCT member_id) FROM dx)::DOUBLE / (any_value(s1.n)::DOUBLE * any_value(s2.n)) AS lift
FROM dx a JOIN dx b ON a.member_id = b.member_id AND a.code < b.code
JOIN sizes s1 ON s1.code = a.code JOIN sizes s2 ON s2.code = b.code
GROUP BY a.code, b.code
"""

_INSTANT = "try_strptime(regexp_replace({0}, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')"
_READABLE = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+]00:00|-05:00)')"


def _instant(column: str) -> str:
    return f"CASE WHEN {_READABLE.format(column)} THEN {_INSTANT.format(column)} END"


ENCOUNTER_GAPS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT member_id, CAST(seen AT TIME ZONE 'UTC' AS DATE) AS day
    FROM (SELECT member_id, {_instant("encounter_datetime")} AS seen FROM encounters) WHERE seen IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY member_id ORDER BY day) AS gap FROM visits),
members AS (
    SELECT member_id, count(*) AS visits, max(day) AS last_visit, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS usual_days,
           CAST((SELECT max(day) FROM visits) - max(day) AS INT) AS days_since
    FROM gaps GROUP BY member_id)
SELECT * FROM members
WHERE visits >= 2 AND days_since > usual_days AND member_id NOT IN (SELECT patient_id FROM mortality WHERE patient_id IS NOT NULL)
"""

DRUG_SIDE_EFFECT_SIGNALS_SQL = f"""
WITH orders AS (
    SELECT member_id, lower(drug_name) AS drug, min({_instant("order_date")}) AS started
    FROM medication_orders WHERE drug_name IS NOT NULL GROUP BY ALL),
found AS (
    SELECT member_id, code, min({_instant("encounter_datetime")}) AS seen FROM encounter_dx JOIN encounters USING (encounter_id) GROUP BY ALL),
near AS (
    SELECT drug, code, epoch_us(seen) - epoch_us(started) AS apart FROM orders JOIN found USING (member_id)
    WHERE seen <> started AND abs(epoch_us(seen) - epoch_us(started)) <= 365 * 86400000000)
SELECT drug, code, count(*) FILTER (apart > 0) AS after, count(*) FILTER (apart < 0) AS before,
       count(*) FILTER (apart > 0) / nullif(count(*) FILTER (apart < 0), 0)::DOUBLE AS ratio
FROM near GROUP BY drug, code
"""
