"""Phenotyping jobs: raw extracts to typed records, rule flags and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ehrflow.operators import phenotype as ph
from ehrflow.plans.common import write_parquet
from ehrflow.session import new_run_dir
from ehrflow.sources.tables import read_table


def medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.load_medication_orders(read_table(spark, data_dir, "medication_orders"))


def labs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.load_lab_results(read_table(spark, data_dir, "lab_results"))


def diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.encounter_diagnoses(read_table(spark, data_dir, "encounters"), read_table(spark, data_dir, "encounter_dx"))


def code_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.load_code_filters(read_table(spark, data_dir, "code_filters"))


def load_medication_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return medications(spark, data_dir)


def load_lab_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable lab results; the dropped rows are written aside with a reason."""
    out_dir = out_dir or new_run_dir(spark, "load_lab_results")
    kept, dropped = ph.split_lab_results(read_table(spark, data_dir, "lab_results"))
    write_parquet(dropped, f"{out_dir}/dropped")
    return kept


def encounter_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnoses(spark, data_dir)


def load_code_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_filters(spark, data_dir)


def code_set_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.code_set_patients(diagnoses(spark, data_dir), medications(spark, data_dir))


def glucose_tested(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.glucose_tested(labs(spark, data_dir))


def abnormal_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.abnormal_labs(labs(spark, data_dir))


def related_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.related_diagnoses(diagnoses(spark, data_dir))


def first_exposure_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.first_exposure_order(medications(spark, data_dir))


def phenotype_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    meds = medications(spark, data_dir)
    return ph.phenotype_cases(ph.code_set_patients(diagnoses(spark, data_dir), meds), ph.first_exposure_order(meds))


def phenotype_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labs(spark, data_dir)
    return ph.phenotype_controls(ph.glucose_tested(lab), ph.abnormal_labs(lab), ph.related_diagnoses(diagnoses(spark, data_dir)))


def build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ph.phenotype_labels(ph.member_flags(diagnoses(spark, data_dir), medications(spark, data_dir), labs(spark, data_dir)))


def phenotype_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The phenotyping job: four raw extracts in, one written label per member out."""
    out_dir = out_dir or new_run_dir(spark, "phenotype_labels")
    return write_parquet(build_labels(spark, data_dir), f"{out_dir}/phenotype_labels")


# Reference SQL (DuckDB dialect) for the record loaders and phenotype rules.

_INSTANT = "try_strptime(regexp_replace({c}, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')"
_ISO = "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+]00:00|-05:00)'"


def _instant(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_ISO.format()}) THEN {_INSTANT.format(c=col)} END"


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _records_cte() -> str:
    from ehrflow.functions import codesets as cs

    clean = "trim(replace(numeric_result, ',', ''))"
    decimal = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
    abnormal = " OR ".join(
        f"(test = '{name}' AND value {'>=' if inclusive else '>'} {limit})"
        for name, limit, inclusive in cs.ABNORMAL_LAB_RULES
    )
    return f"""meds AS (SELECT member_id, {_instant('order_date')} AS order_ts, lower(drug_name) AS drug FROM medication_orders),
labs_typed AS (
    SELECT member_id, {_instant('date_resulted')} AS result_ts, lower(result_name) AS test,
           CASE WHEN regexp_full_match({clean}, {decimal}) THEN TRY_CAST({clean} AS DOUBLE) END AS value
    FROM lab_results),
labs AS (SELECT * FROM labs_typed WHERE value IS NOT NULL AND isfinite(value)),
dx AS (SELECT e.member_id, {_instant('e.encounter_datetime')} AS dx_ts, d.code
       FROM encounter_dx d JOIN encounters e USING (encounter_id)),
code_sets AS (
    SELECT member_id, set_name, count(*) AS records FROM (
        SELECT member_id, CASE WHEN code IN ({_sql_list(cs.T1_DX)}) THEN 't1_dx'
                               WHEN code IN ({_sql_list(cs.T2_DX)}) THEN 't2_dx' END AS set_name FROM dx
        UNION ALL
        SELECT member_id, CASE WHEN drug IN ({_sql_list(cs.T1_DRUGS)}) THEN 't1_drug'
                               WHEN drug IN ({_sql_list(cs.T2_DRUGS)}) THEN 't2_drug' END FROM meds)
    WHERE set_name IS NOT NULL GROUP BY member_id, set_name),
first_exposure AS (
    SELECT * FROM (
        SELECT member_id,
               min(CASE WHEN drug IN ({_sql_list(cs.T2_DRUGS)}) THEN order_ts END) AS first_t2,
               min(CASE WHEN drug IN ({_sql_list(cs.T1_DRUGS)}) THEN order_ts END) AS first_t1
        FROM meds WHERE order_ts IS NOT NULL GROUP BY member_id)
    WHERE first_t2 <= first_t1),
flags AS (
    SELECT member_id, bool_or(set_name = 't1_dx') AS t1_dx, bool_or(set_name = 't2_dx') AS t2_dx,
           bool_or(set_name = 't1_drug') AS t1_drug, bool_or(set_name = 't2_drug') AS t2_drug
    FROM code_sets GROUP BY member_id),
cases AS (
    SELECT member_id, CASE WHEN NOT t1_drug THEN 'A' WHEN NOT t2_drug THEN 'B'
                           WHEN member_id IN (SELECT member_id FROM first_exposure) THEN 'C' END AS path
    FROM flags WHERE t2_dx AND NOT t1_dx),
tested AS (SELECT DISTINCT member_id FROM labs WHERE contains(test, 'glucose')),
abnormal AS (SELECT DISTINCT member_id FROM labs WHERE {abnormal}),
related AS (SELECT DISTINCT member_id FROM dx WHERE code IN ({_sql_list(cs.RELATED_DX)}) OR contains(code, '250')),
controls AS (SELECT member_id FROM tested WHERE member_id NOT IN (SELECT member_id FROM abnormal)
             AND member_id NOT IN (SELECT member_id FROM related)),
population AS (SELECT member_id FROM dx UNION SELECT member_id FROM meds UNION SELECT member_id FROM labs),
features AS (
    SELECT member_id, 'diagnostic' AS domain, code AS feature, CAST(count(*) AS DOUBLE) AS value FROM dx GROUP BY member_id, code
    UNION ALL SELECT member_id, 'medication', drug, CAST(count(*) AS DOUBLE) FROM meds WHERE drug IS NOT NULL GROUP BY member_id, drug
    UNION ALL SELECT member_id, 'lab', test, avg(value) FROM labs GROUP BY member_id, test),
starts AS (
    SELECT member_id, drug, min(order_ts) AS started FROM meds
    WHERE order_ts IS NOT NULL AND drug IN ({_sql_list(cs.T2_DRUGS)}) GROUP BY member_id, drug),
sugar AS (SELECT member_id, result_ts, value FROM labs WHERE result_ts IS NOT NULL AND test IN ('hba1c', 'hemoglobin a1c')),
response AS (
    SELECT drug, member_id, arg_max(value, (result_ts, value)) FILTER (result_ts <= started) AS before,
           arg_min(value, (result_ts, -value)) FILTER (epoch_us(result_ts) - epoch_us(started) >= 90 * 86400000000) AS after
    FROM starts JOIN sugar USING (member_id) GROUP BY drug, member_id),
people AS (
    SELECT subject_id, CAST(subject_id AS VARCHAR) AS member_id, sex, CAST(try_strptime(dob, '%Y-%m-%d %H:%M:%S') AS DATE) AS born
    FROM patients WHERE sex IS NOT NULL AND try_strptime(dob, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_full_match(dob, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
matches AS (
    SELECT a.subject_id AS case_id, b.subject_id AS control_id, CAST(abs(a.born - b.born) AS INT) AS days_apart
    FROM people a JOIN people b ON a.sex = b.sex AND abs(a.born - b.born) <= 365
    WHERE a.member_id IN (SELECT member_id FROM cases WHERE path IS NOT NULL) AND b.member_id IN (SELECT member_id FROM controls))"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per phenotyping job."""
    cte = "WITH " + _records_cte() + " "
    return {
        "load_code_filters": "SELECT DISTINCT list_name, lower(entry) AS entry FROM code_filters",
        "code_set_patients": cte + "SELECT member_id, set_name, CAST(records AS BIGINT) AS records FROM code_sets",
        "glucose_tested": cte + "SELECT * FROM tested",
        "abnormal_labs": cte + "SELECT * FROM abnormal",
        "related_diagnoses": cte + "SELECT * FROM related",
        "phenotype_cases": cte + "SELECT * FROM cases WHERE path IS NOT NULL",
        "phenotype_controls": cte + "SELECT * FROM controls",
        "phenotype_labels": cte
        + """SELECT p.member_id, CAST(CASE WHEN c.member_id IS NOT NULL THEN 1
                                          WHEN k.member_id IS NOT NULL THEN 2 ELSE 3 END AS INTEGER) AS label
             FROM population p LEFT JOIN (SELECT member_id FROM cases WHERE path IS NOT NULL) c USING (member_id)
             LEFT JOIN controls k USING (member_id)""",
        "diagnosis_features": cte
        + "SELECT member_id, code, CAST(count(*) AS DOUBLE) AS value FROM dx GROUP BY member_id, code",
        "medication_features": cte
        + "SELECT member_id, drug, CAST(count(*) AS DOUBLE) AS value FROM meds WHERE drug IS NOT NULL GROUP BY member_id, drug",
        "lab_features": cte + "SELECT member_id, test, avg(value) AS value FROM labs GROUP BY member_id, test",
        "encounter_diagnoses": cte + "SELECT member_id, dx_ts, code FROM dx",
        "all_features": cte + "SELECT * FROM features",
        "filtered_features": cte
        + """SELECT * FROM features WHERE EXISTS (
                 SELECT 1 FROM code_filters WHERE lower(entry) = lower(feature)
                 AND list_name = CASE domain WHEN 'diagnostic' THEN 'icd9' WHEN 'medication' THEN 'med' ELSE 'lab' END)""",
        "lab_features_latest": cte
        + """SELECT member_id, test, avg(value) AS mean_value,
                    arg_max(value, (result_ts, value)) FILTER (result_ts IS NOT NULL) AS latest_value, max(result_ts) AS latest_ts
             FROM labs GROUP BY member_id, test""",
        "treatment_response": cte
        + """SELECT drug, count(*) AS patients, avg(before) AS avg_before, avg(after) AS avg_after, avg(after - before) AS avg_change
             FROM response WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY drug""",
        "matched_controls": cte
        + """SELECT case_id, CAST(rank AS INT) AS rank, control_id, days_apart FROM (
                 SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY days_apart, control_id) AS rank FROM matches) WHERE rank <= 5""",
    }
