"""Follow-up jobs by worked examples, streams over folder tables, and rules that are easy to get wrong."""

import contextlib
import datetime
import io
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ehrflow import schemas
from ehrflow.functions.columns import EVENT_ID_REGEX, parse_iso_instant
from ehrflow.operators import classify, cohorts, followup
from ehrflow.operators import mortality_features as mf
from ehrflow.plans import cohort_jobs, followup_jobs, mortality_jobs, streaming_jobs
from ehrflow.session import refuse_local_folder
from ehrflow.sources import tables
from ehrflow.sources.delimited import load_csv_table
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_folder_tables(spark, data_root, tmp_path, parts):
    source = os.path.join(data_root, "sf0.001")
    for name in ("clinical_events", "mortality"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    assert rows_of_spark(streaming_jobs.stream_ingest_clinical_events(spark, folder)) == rows_of_spark(cohort_jobs.load_clinical_events(spark, folder))
    assert rows_of_spark(streaming_jobs.merge_death_reports(spark, folder)) == rows_of_spark(cohort_jobs.load_mortality(spark, folder))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_followup_matches_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(followup_jobs.cohort_report_by_year(spark, data_dir), duck(data_dir), followup_jobs.COHORT_REPORT_BY_YEAR_SQL)
    assert_same(followup_jobs.comorbidity_pairs(spark, data_dir), duck(data_dir), followup_jobs.COMORBIDITY_PAIRS_SQL)


def test_patterns_reject_trailing_line_break_and_other_zones(spark):
    rows = spark.createDataFrame([("LAB12\n", "2011-01-02T03:04:05+02:00"), ("LAB12", "2011-01-02T03:04:05-05:00")], "id string, ts string")
    got = rows.select(F.col("id").rlike(EVENT_ID_REGEX).alias("ok"), parse_iso_instant("ts").isNotNull().alias("read")).collect()
    assert [tuple(r) for r in got] == [(False, False), (True, True)]


def test_local_folders_are_refused_on_a_cluster():
    refuse_local_folder("local[4]", "/warehouse")
    refuse_local_folder("spark://host:7077", "hdfs://store/warehouse")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        refuse_local_folder("spark://host:7077", "file:/warehouse")


def test_logistic_regressions_reach_their_optima(spark):
    draw = np.random.Generator(np.random.PCG64(3))
    x, mu = draw.random((60, 3)), 0.005
    x[:, 2] = 0.5  # the same in all rows, and yet it takes a weight
    y = (x @ [2, -3, 4] + draw.normal(0, 0.3, 60) > 1.5).astype(int)
    rows = [(m, int(a), [0, 1, 2], b.tolist()) for m, n in ((0, 60), (2, 40)) for a, b in zip(y[:n], x)]
    models = classify.train_logistic_regressions(spark.createDataFrame(rows, "model_id int, label int, indices array<int>, values array<double>"), 3, 3, mu)
    assert set(models) == {0, 2}
    for m, n in ((0, 60), (2, 40)):
        gradient = x[:n].T @ (1 / (1 + np.exp(-x[:n] @ models[m])) - y[:n]) / n + 2 * mu * models[m]
        assert np.abs(gradient).max() < 2e-6 and abs(models[m][2]) > 0.1


def test_survival_example(spark):
    labels = spark.createDataFrame([(str(i), 1) for i in range(4)], "member_id string, label int")
    events = spark.createDataFrame([(str(i), d) for i, last in enumerate((1, 5, 5, 9)) for d in (0, last)], "patient_id string, day int")
    events = events.select("patient_id", F.date_add(F.lit("2010-01-01").cast("date"), "day").alias("event_date"))
    deaths = spark.createDataFrame([("1",), ("3",)], "patient_id string").withColumn(
        "death_date", F.when(F.col("patient_id") == "1", F.lit("2010-01-06")).otherwise(F.lit("2010-01-10")).cast("date")
    )
    got = sorted(tuple(r) for r in followup.phenotype_survival(labels, events, deaths).collect())
    assert [g[:4] for g in got] == [(1, 5, 3, 1), (1, 9, 1, 1)]
    assert math.isclose(got[0][4], 2 / 3) and got[1][4] == 0


def test_csv_columns_go_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n" 1,2 ",""\n"a ""b""\nc",\n')
    (tmp_path / "b.csv").write_text("y,x\nleft,\\n\n")
    got = {tuple(r) for r in load_csv_table(spark, str(tmp_path), "named").select("x", "y").collect()}
    assert got == {(" 1,2 ", ""), ('a "b"\nc', None), ("\\n", "left")}
    assert spark.table("named").count() == 3


def shuffled_rows_per_set(tiles):
    return tiles.count() / tiles.select("id").distinct().count()


def test_samples_read_events_only_for_their_counts(spark, data_root):
    samples = mortality_jobs.labeled_samples(spark, os.path.join(data_root, "sf0.001"))
    files = samples.inputFiles()
    assert files and not [f for f in files if "clinical_events" in f]


def test_distinct_events_are_spread_over_tasks(spark):
    """Events made up for the test: each task holds some of the distinct rows, and copies still count once."""
    rows = [(f"p{i % 50}", f"LAB{i}", "made up", datetime.date(2020, 1, 1), 1.0) for i in range(400)] * 2
    valid, _ = cohorts.clean_events(spark.createDataFrame(rows, schemas.CLINICAL_EVENTS))
    held = valid.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 1
    assert sum(r["count"] for r in held) == 400


def test_window_rows_are_counted_where_they_meet_their_patient(spark):
    """Events made up for the test: counting shuffles them no second time."""
    rows = [(f"p{i % 7}", f"LAB{i % 3}", "made up", datetime.date(2020, 1, 1 + i % 20), 1.0) for i in range(200)]
    events = spark.createDataFrame(rows, schemas.CLINICAL_EVENTS)
    outcomes = spark.createDataFrame([("p1", datetime.date(2020, 3, 1), 1)], "patient_id STRING, death_date DATE, label INT")
    index = mf.index_dates(events, outcomes)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = mf.window_counts(mf.observation_window(mf.indexed_parts(events, index)))
        output = io.StringIO()
        with contextlib.redirect_stdout(output):
            counted.explain()
        got = {tuple(r) for r in counted.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not re.search(r"hashpartitioning\(patient_id#\d+, (part#\d+, )?event_id", output.getvalue())
    expected = mf.window_counts(mf.observation_window(mf.indexed_events(events, index)))
    assert got == {tuple(r) for r in expected.collect()}


def test_comorbid_pairs_are_spread_over_tasks(spark, monkeypatch):
    """Diagnoses made up for the test: counts of many rare pairs are held by several tasks."""
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    rows = [(f"m{m}", f"C{m}-{c}") for m in range(30) for c in range(6)] + [("m0", "C1-0"), ("m0", "C0-0")]
    pairs = followup.comorbidity_pairs(spark.createDataFrame(rows, "member_id STRING, code STRING"))
    assert pairs.count() == 30 * 15 + 6
    assert {(r.code1, r.code2, r.patients, r.lift) for r in pairs.where("code2 = 'C1-0'").collect()} == {(f"C0-{c}", "C1-0", 1, 15.0) for c in range(6)}
    assert pairs.groupBy(F.spark_partition_id()).count().count() > 1
