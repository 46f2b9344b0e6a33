"""Jobs agree with their reference SQL on the small tables and on the dirty ones."""

import os

import pytest

from ehrflow.plans import cohort_jobs as cj
from ehrflow.plans import clustering_jobs as clj
from ehrflow.plans import followup_jobs as fj
from ehrflow.plans import mortality_jobs as mj
from ehrflow.plans import phenotype_jobs as pj
from ehrflow.plans import streaming_jobs as sj
from tests.oracle import assert_same, duck

PHENOTYPE_SQL = pj.reference_sql()

CASES = [
    ("load_mortality", cj.load_mortality, cj.LOAD_MORTALITY_SQL),
    ("load_clinical_events", cj.load_clinical_events, cj.VALID_DISTINCT_EVENTS_SQL),
    ("alive_events", cj.alive_events, cj.ALIVE_EVENTS_SQL),
    ("dead_events", cj.dead_events, cj.DEAD_EVENTS_SQL),
    ("event_count_stats", cj.event_count_stats, cj.EVENT_COUNT_STATS_SQL),
    ("encounter_count_stats", cj.encounter_count_stats, cj.ENCOUNTER_COUNT_STATS_SQL),
    ("record_length_stats", cj.record_length_stats, cj.RECORD_LENGTH_STATS_SQL),
    ("cohort_report", cj.cohort_report, cj.COHORT_REPORT_SQL),
    ("top_codes", cj.top_codes, cj.TOP_CODES_SQL),
    ("index_dead_events", mj.index_dead_events, mj.INDEX_DEAD_EVENTS_SQL),
    ("index_alive_events", mj.index_alive_events, mj.INDEX_ALIVE_EVENTS_SQL),
    ("observation_window", mj.observation_window, mj.OBSERVATION_WINDOW_SQL),
    ("event_count_features", mj.event_count_features, mj.EVENT_COUNT_FEATURES_SQL),
    ("feature_dictionary", mj.feature_dictionary, mj.FEATURE_DICTIONARY_SQL),
    ("encode_features", mj.encode_features, mj.ENCODE_FEATURES_SQL),
    ("max_normalize", mj.max_normalize, mj.MAX_NORMALIZE_SQL),
    ("patient_labels", mj.patient_labels, mj.PATIENT_LABELS_SQL),
    ("svmlight_features", mj.svmlight_features, mj.SVMLIGHT_FEATURES_SQL),
    ("labeled_samples", mj.labeled_samples, mj.LABELED_SAMPLES_SQL),
    ("train_test_split", mj.train_test_split, mj.TRAIN_TEST_SPLIT_SQL),
    ("mortality_dataset", mj.mortality_dataset, mj.MORTALITY_DATASET_SQL),
    ("load_code_filters", pj.load_code_filters, PHENOTYPE_SQL["load_code_filters"]),
    ("code_set_patients", pj.code_set_patients, PHENOTYPE_SQL["code_set_patients"]),
    ("glucose_tested", pj.glucose_tested, PHENOTYPE_SQL["glucose_tested"]),
    ("abnormal_labs", pj.abnormal_labs, PHENOTYPE_SQL["abnormal_labs"]),
    ("related_diagnoses", pj.related_diagnoses, PHENOTYPE_SQL["related_diagnoses"]),
    ("phenotype_cases", pj.phenotype_cases, PHENOTYPE_SQL["phenotype_cases"]),
    ("phenotype_controls", pj.phenotype_controls, PHENOTYPE_SQL["phenotype_controls"]),
    ("phenotype_labels", pj.phenotype_labels, PHENOTYPE_SQL["phenotype_labels"]),
    ("diagnosis_features", clj.diagnosis_features, PHENOTYPE_SQL["diagnosis_features"]),
    ("medication_features", clj.medication_features, PHENOTYPE_SQL["medication_features"]),
    ("lab_features", clj.lab_features, PHENOTYPE_SQL["lab_features"]),
    ("encounter_diagnoses", pj.encounter_diagnoses, PHENOTYPE_SQL["encounter_diagnoses"]),
    ("all_features", clj.all_features, PHENOTYPE_SQL["all_features"]),
    ("filtered_features", clj.filtered_features, PHENOTYPE_SQL["filtered_features"]),
    ("lab_features_latest", fj.lab_features_latest, PHENOTYPE_SQL["lab_features_latest"]),
    ("treatment_response", fj.treatment_response, PHENOTYPE_SQL["treatment_response"]),
    ("matched_controls", fj.matched_controls, PHENOTYPE_SQL["matched_controls"]),
    ("encounter_gaps", fj.encounter_gaps, fj.ENCOUNTER_GAPS_SQL),
    ("drug_side_effect_signals", fj.drug_side_effect_signals, fj.DRUG_SIDE_EFFECT_SIGNALS_SQL),
    ("care_episodes", sj.care_episodes, sj.CARE_EPISODES_SQL),
    ("mortality_dataset_train_fitted", mj.mortality_dataset_train_fitted, mj.MORTALITY_DATASET_TRAIN_FITTED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
