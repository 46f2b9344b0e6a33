"""Worked examples for the feature window, phenotype rules, graph walks and streams.

All records here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ehrflow import schemas
from ehrflow.operators import cohorts
from ehrflow.operators import phenotype as ph
from ehrflow.plans.mortality_jobs import build_mortality_dataset
from ehrflow.sources.delimited import read_events_csv, read_mortality_csv
from ehrflow.sources.svmlight import read_svmlight, write_svmlight
from ehrflow.streaming import ingest

D = dt.date.fromisoformat

EVENTS = [
    ("1", "DIAG1", "d", D("2010-01-01"), 1.0),
    ("1", "DIAG1", "d", D("2004-07-11"), 1.0),
    ("1", "DIAG1", "d", D("2004-07-10"), 1.0),
    ("1", "DRUG2", "d", D("2010-01-02"), 1.0),
    ("1", "LAB10", "d", D("2009-06-01"), 7.5),
    ("2", "DIAG1", "d", D("2012-03-01"), 1.0),
    ("2", "LAB9", "d", D("2012-03-01"), 3.0),
    ("2", "LAB10", "d", D("2012-03-11"), None),
    ("3", "DRUG2", "d", D("2011-05-01"), 1.0),
]
DEATHS = [("1", D("2010-01-31"), 1), ("3", D("2011-05-10"), 1)]


@pytest.fixture
def small_events(spark):
    return spark.createDataFrame(EVENTS, schemas.CLINICAL_EVENTS), spark.createDataFrame(DEATHS, schemas.MORTALITY)


def test_window_boundaries_and_samples(small_events):
    events, deaths = small_events
    ds = build_mortality_dataset(events, cohorts.death_outcomes(deaths))
    lines = {r.patient_id: r.line for r in ds.samples.collect()}
    assert lines == {"1": "1 0:1.000000 1:1.000000", "2": "0 0:0.500000 2:1.000000"}
    assert [tuple(r) for r in ds.dictionary.orderBy("idx").collect()] == [(0, "DIAG1"), (1, "LAB10"), (2, "LAB9")]


def test_cohort_statistics_example(small_events):
    events, deaths = small_events
    summary = cohorts.patient_summary(events, cohorts.death_outcomes(deaths))
    per = {r.patient_id: (r.events, r.encounters, r.days) for r in summary.collect()}
    assert per == {"1": (5, 5, 2002), "2": (3, 2, 10), "3": (1, 1, 0)}
    dead = cohorts.record_length_stats(summary).where("cohort = 'dead'").first()
    assert dead.median_days == 1001.0


def test_outcomes_ignore_null_patients_and_keep_earliest(spark):
    deaths = spark.createDataFrame(
        [(None, D("2010-01-01"), 1), ("5", D("2011-01-01"), None), ("5", D("2010-06-01"), 1)], schemas.MORTALITY
    )
    events = spark.createDataFrame([("5", "LAB1", "x", D("2009-01-01"), 1.0), ("6", "LAB1", "x", None, None)], schemas.CLINICAL_EVENTS)
    out = cohorts.death_outcomes(deaths)
    assert [tuple(r) for r in out.collect()] == [("5", D("2010-06-01"), 1)]
    assert [r.patient_id for r in cohorts.alive_events(events, out).collect()] == ["6"]


PHENOTYPE_DX = [("1", "250.00"), ("2", "250.00"), ("3", "250.00"), ("4", "250.00"), ("5", "250.00"),
                ("6", "250.00"), ("6", "250.01"), ("9", "E9250"), ("12", "250.40")]
PHENOTYPE_MEDS = [("2", "2010-01-01T00:00:00Z", "Lantus"), ("3", "2010-01-01T00:00:00Z", "metformin"),
                  ("3", "2010-02-01T00:00:00Z", "lantus"), ("4", "2010-01-01T05:00:00Z", "lantus"),
                  ("4", "2010-01-01T00:00:00-05:00", "METFORMIN"), ("5", "2010-01-01T00:00:00Z", "lantus"),
                  ("5", "2010-02-01T00:00:00+00:00", "metformin")]
PHENOTYPE_LABS = [("7", "2010-01-01T00:00:00Z", "Glucose", "110"), ("8", "2010-01-01T00:00:00Z", "Fasting Glucose", "110"),
                  ("9", "2010-01-01T00:00:00Z", "glucose", "90"), ("10", "2010-01-01T00:00:00Z", "HbA1c", "5.0"),
                  ("11", "2010-01-01T00:00:00Z", "Urine glucose", "500"), ("7", "bad", "Glucose", "pending")]


def test_phenotype_paths(spark):
    dx = spark.createDataFrame(PHENOTYPE_DX, "member_id STRING, code STRING").withColumn("dx_ts", F.lit(None).cast("timestamp"))
    meds = ph.load_medication_orders(spark.createDataFrame(PHENOTYPE_MEDS, schemas.MEDICATION_ORDERS))
    labs = ph.load_lab_results(spark.createDataFrame(PHENOTYPE_LABS, schemas.LAB_RESULTS))
    cases = ph.phenotype_cases(ph.code_set_patients(dx, meds), ph.first_exposure_order(meds))
    controls = ph.phenotype_controls(ph.glucose_tested(labs), ph.abnormal_labs(labs), ph.related_diagnoses(dx))
    labels = {r.member_id: r.label for r in ph.phenotype_labels(ph.member_flags(dx, meds, labs)).collect()}
    assert labels == {"1": 1, "2": 1, "3": 1, "4": 1, "5": 3, "6": 3, "7": 2, "8": 3, "9": 3, "10": 3, "11": 2, "12": 3}
    assert {r.member_id for r in controls.collect()} == {m for m, label in labels.items() if label == 2}
    paths = {r.member_id: r.path for r in cases.collect()}
    assert paths == {"1": "A", "2": "B", "3": "C", "4": "C"}


def test_lab_cleaning(spark):
    raw = spark.createDataFrame(
        [("1", "x", "A", "1,234"), ("1", "x", "A", " 7.5 "), ("1", "x", "A", "NaN"), ("1", "x", "A", ">500"),
         ("1", "x", "A", ""), ("1", "x", "A", None), ("1", "x", "A", "1e999")],
        schemas.LAB_RESULTS,
    )
    kept, dropped = ph.split_lab_results(raw)
    assert sorted(r.value for r in kept.collect()) == [7.5, 1234.0]
    assert dropped.count() == 5


def test_svmlight_round_trip(spark, tmp_path):
    rows = [("a", "1 0:1.000000 3:0.500000"), ("b", "0"), ("c", "  1 2:0.250000  ")]
    samples = spark.createDataFrame(rows, "patient_id STRING, line STRING")
    write_svmlight(samples, str(tmp_path / "s"))
    back = read_svmlight(spark, {"train": str(tmp_path / "s")}).collect()
    assert sorted((r.label, tuple(r.indices), tuple(r.values)) for r in back) == [
        (0, (), ()), (1, (0, 3), (1.0, 0.5)), (1, (2,), (0.25,))
    ]


def test_csv_event_readers_null_bad_fields(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text('1,DIAG1,"a, quoted",2010-01-01,1.5\n2,LAB3,plain,not-a-date,x\n')
    rows = read_events_csv(spark, str(path)).orderBy("patient_id").collect()
    assert rows[0].event_description == "a, quoted" and rows[0].value == 1.5
    assert rows[1].event_date is None and rows[1].value is None
    (tmp_path / "m.csv").write_text("1,2010-01-31,1\n")
    assert read_mortality_csv(spark, str(tmp_path / "m.csv")).first().death_date == D("2010-01-31")


def _write_batches(spark, rows, schema, folder, sizes):
    start = 0
    for i, n in enumerate(sizes):
        spark.createDataFrame(rows[start:start + n], schema).coalesce(1).write.parquet(f"{folder}/part{i}")
        start += n


def test_stream_ingest_restart_applies_each_row_once(spark, tmp_path):
    rows = EVENTS + [EVENTS[0], ("4", " LAB1", "d", D("2010-01-01"), 1.0), ("4", "LAB1", "d", None, 1.0), EVENTS[2]]
    src = tmp_path / "src"
    _write_batches(spark, rows[:6], schemas.CLINICAL_EVENTS, str(src), [3, 3])
    out = str(tmp_path / "out")
    ingest.ingest_clinical_events(spark, f"{src}/*", out, max_files_per_trigger=1)
    _write_batches(spark, rows[6:], schemas.CLINICAL_EVENTS, str(tmp_path / "src2"), [4, 3])
    for i in range(2):
        spark.read.parquet(str(tmp_path / f"src2/part{i}")).write.parquet(f"{src}/part{i + 2}")
    events_path, quarantine_path = ingest.ingest_clinical_events(spark, f"{src}/*", out, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in spark.read.parquet(events_path).collect())
    valid, _ = cohorts.clean_events(spark.createDataFrame(rows, schemas.CLINICAL_EVENTS))
    assert got == sorted(tuple(r) for r in valid.collect())
    assert spark.read.parquet(quarantine_path).count() == 2


def test_merge_death_reports_keeps_earliest_across_batches(spark, tmp_path):
    rows = [("1", D("2010-02-01"), 1), ("2", D("2011-01-01"), None), (None, D("2011-01-01"), 1),
            ("1", D("2010-01-15"), 1), ("2", D("2011-03-01"), 1), ("1", D("2010-01-15"), 1)]
    src = tmp_path / "src"
    _write_batches(spark, rows[:3], schemas.MORTALITY, str(src), [2, 1])
    out = str(tmp_path / "out")
    ingest.merge_death_reports(spark, f"{src}/*", out, max_files_per_trigger=1)
    _write_batches(spark, rows[3:], schemas.MORTALITY, str(tmp_path / "src2"), [3])
    spark.read.parquet(str(tmp_path / "src2/part0")).write.parquet(f"{src}/part9")
    ingest.merge_death_reports(spark, f"{src}/*", out, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in ingest.read_outcomes(spark, out).collect())
    assert got == [("1", D("2010-01-15"), 1), ("2", D("2011-01-01"), 1)]


def test_merge_leaves_other_parts_alone(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    first = [(str(i), D("2010-02-01"), 1) for i in range(40)]
    _write_batches(spark, first, schemas.MORTALITY, str(src), [40])
    ingest.merge_death_reports(spark, f"{src}/*", out)
    before = ingest.committed_parts(ingest.CommitLog(spark, out))
    spark.createDataFrame([("7", D("2009-01-01"), 1)], schemas.MORTALITY).write.parquet(f"{src}/part9")
    ingest.merge_death_reports(spark, f"{src}/*", out)
    after = ingest.committed_parts(ingest.CommitLog(spark, out))
    assert before.keys() == after.keys() and sum(before[p] != after[p] for p in before) == 1
    got = {r.patient_id: r.death_date for r in ingest.read_outcomes(spark, out).collect()}
    assert got == {p: d for p, d, _ in first} | {"7": D("2009-01-01")}
