"""Learned jobs against plain versions, and jobs end to end on the smallest tables."""

import hashlib
import os
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ehrflow.functions.kernels import sgd_pass
from ehrflow.operators import classify, followup, hazards
from ehrflow.plans import clustering_jobs, cohort_jobs, phenotype_jobs, prediction_jobs, streaming_jobs
from ehrflow.sources.models import load_models
from ehrflow.streaming import ingest

SAMPLES = "patient_id string, label int, indices array<int>, values array<double>"


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def samples():
    draw = np.random.Generator(np.random.PCG64(9))
    rows = []
    for i in range(80):
        idx = np.flatnonzero(draw.random(6) < 0.6)
        x = draw.random(len(idx))
        rows.append((str(i), int(x.sum() + draw.normal(0, 0.4) > 1.7), idx.tolist(), x.tolist()))
    return rows


def hashed(text, parts):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % parts


@pytest.mark.parametrize("shards,rounds", [(1, 1), (4, None), (5, 2)])
def test_sharded_training(spark, samples, shards, rounds):
    got = classify.train_sharded_sgd(spark.createDataFrame(samples, SAMPLES).repartition(3), 6, shards, rounds, eta=0.1)
    ordered, w = sorted(samples), np.zeros(6)
    for _ in range(rounds or shards):
        own = [[r[1:] for r in ordered if hashed(f"6505:shard:{r[0]}", shards) == s] for s in range(shards)]
        w = np.mean([sgd_pass(w.copy(), rows, 0.1, 0.0) for rows in own if rows], axis=0)
    assert np.allclose(got, w, rtol=1e-9, atol=0)


def test_sharded_training_without_rows(spark):
    assert classify.train_sharded_sgd(spark.createDataFrame([], SAMPLES), 3).tolist() == [0, 0, 0]


def test_bags_hold_their_samples(spark, samples):
    bags = classify.bag_samples(spark.createDataFrame(samples, SAMPLES), 3, 0.4, columns=("label", "indices", "values"))
    draws = {(m, r[0]): int(hashlib.md5(f"6505:{m}:{r[0]}".encode()).hexdigest()[:8], 16) / 2**32 for m in range(3) for r in samples}
    assert sorted(map(tuple, bags.collect())) == sorted((m, *r) for m in range(3) for r in samples if draws[m, r[0]] < 0.4)


def newton(x, y, mu):
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + 2 * mu * np.eye(len(w)), x.T @ (p - y) / len(x) + 2 * mu * w)
    return w


def test_cross_validated_losses(spark, samples):
    x, y = np.zeros((len(samples), 6)), np.array([r[1] for r in samples])
    for i, row in enumerate(samples):
        x[i, row[2]] = row[3]
    fold = np.array([hashed(f"6505:fold:{r[0]}", 5) for r in samples])
    want = []
    for mu in (0.0001, 0.01):
        z = np.concatenate([x[fold == f] @ newton(x[fold != f], y[fold != f], mu) for f in range(5)])
        truth = np.concatenate([y[fold == f] for f in range(5)])
        want.append((np.logaddexp(0, z) - truth * z).mean())
    got = classify.cross_validated_losses(spark.createDataFrame(samples, SAMPLES), 6, (0.0001, 0.01))
    assert np.allclose(got, want, rtol=1e-4)
    assert classify.cross_validated_losses(spark.createDataFrame([], SAMPLES), 6, (0.1,)) is None


def test_hazard_ratios(spark):
    draw = np.random.Generator(np.random.PCG64(4))
    x = draw.random((50, 3)) < 0.5
    days, died, mu = draw.integers(1, 12, 50), draw.random(50) < 0.6, 0.005
    rows = [(int(t), bool(d), np.flatnonzero(f).tolist(), [1.0] * int(f.sum())) for t, d, f in zip(days, died, x)]
    table = spark.createDataFrame(rows, "days int, died boolean, indices array<int>, values array<double>")
    w = hazards.fit_hazards(table, 3, mu)
    hazard, slope = np.exp(x @ w), np.zeros(3)
    for i in np.flatnonzero(died):
        at_risk = days >= days[i]
        slope += hazard[at_risk] @ x[at_risk] / hazard[at_risk].sum() - x[i]
    assert np.abs(slope / died.sum() + 2 * mu * w).max() < 2e-6
    assert hazards.fit_hazards(table.where("not died"), 3, mu) is None


def test_follow_up_starts_after_the_first_year(spark):
    events = [("a", "DIAG1", "2010-01-01"), ("a", "LAB1", "2010-12-31"), ("a", "DRUG1", "2011-01-01"), ("b", "DIAG1", "2010-01-01"), ("c", "DIAG1", "2010-01-01"), ("c", "LAB2", "2012-01-01")]
    events = spark.createDataFrame(events, "patient_id string, event_id string, event_date string").withColumn("event_date", F.to_date("event_date"))
    deaths = spark.createDataFrame([("a", "2011-01-03")], "patient_id string, death_date string").withColumn("death_date", F.to_date("death_date"))
    got = {r.patient_id: (r.days, r.died, sorted(r.event_ids)) for r in hazards.follow_up(events, deaths).collect()}
    assert got == {"a": (2, True, ["DIAG1", "LAB1"]), "c": (365, False, ["DIAG1"])}


@pytest.mark.parametrize("share", [0.1, 0.3])
def test_care_pathways(spark, share):
    draw = np.random.Generator(np.random.PCG64(6))
    rows = [(f"m{m}", f"c{c}", int(draw.integers(0, 5))) for m in range(30) for c in draw.integers(0, 7, 9)] + [("m1", "c1", None)]
    table = spark.createDataFrame(rows, "member_id string, code string, hour int").select("member_id", "code", F.timestamp_seconds(F.col("hour") * 3600).alias("dx_ts"))
    first = {}
    for m, c, hour in rows:
        if hour is not None:
            first.setdefault(m, {})[c] = min(hour, first.get(m, {}).get(c, hour))
    want = {}
    for size in range(2, 8):
        for path in permutations([f"c{c}" for c in range(7)], size):
            n = sum(all(a in f and b in f and f[a] < f[b] for a, b in zip(path, path[1:])) for f in first.values())
            if n >= share * len(first):
                want[path] = n
    got = {tuple(r.pathway): r.patients for r in followup.care_pathways(table, share).collect()}
    assert got == want and len(want) > 3


def test_episodes_join_when_a_late_day_closes_the_break(spark, tmp_path):
    events = lambda *days: spark.createDataFrame([("p", "LAB1", "d", day, 1.0) for day in days], "patient_id string, event_id string, event_description string, event_date string, value double").withColumn("event_date", F.to_date("event_date")).coalesce(1)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    read = lambda: sorted((str(r.start_date), str(r.end_date), r.encounters) for r in ingest.read_episodes(spark, out).collect())
    events("2010-01-01", "2010-03-01", "2010-01-01").write.parquet(source)
    ingest.follow_episodes(spark, source, out)
    assert read() == [("2010-01-01", "2010-01-01", 1), ("2010-03-01", "2010-03-01", 1)]
    events("2010-01-31", "2010-03-01").write.mode("append").parquet(source)
    ingest.follow_episodes(spark, source, out)
    assert read() == [("2010-01-01", "2010-03-01", 3)]
    ingest.follow_episodes(spark, source, out)
    assert len(read()) == 1


def test_alerts_name_the_members_with_abnormal_labs(spark, small):
    alerts = streaming_jobs.abnormal_lab_alerts(spark, small)
    assert {r.member_id for r in alerts.collect()} == {r.member_id for r in phenotype_jobs.abnormal_labs(spark, small).collect()}


@pytest.fixture(scope="module")
def points(spark):
    """Three groups of made-up points that lie far apart."""
    draw = np.random.Generator(np.random.PCG64(2))
    rows = [(f"{i:03}", (draw.normal(size=4) + 30 * np.eye(4)[i % 3]).tolist()) for i in range(90)]
    return spark.createDataFrame(rows, "member_id string, pcs array<double>")


def groups_found(rows):
    return len({(int(r.member_id) % 3, r.cluster) for r in rows}) == len({r.cluster for r in rows}) == 3


def test_streaming_clusters_restart_after_an_unfinished_write(spark, points, tmp_path):
    # What a run leaves behind that stops while it writes its points.
    (tmp_path / "projection" / "points" / "batch=0-stopped" / "_temporary").mkdir(parents=True)
    first = clustering_jobs.streaming_clusters(spark, points, str(tmp_path)).collect()
    assert groups_found(first)
    again = clustering_jobs.streaming_clusters(spark, points.limit(0), str(tmp_path)).collect()
    assert sorted(first) == sorted(again)


def test_sparse_vectors_hold_all_features(spark, small):
    features = {(r.member_id, r.domain, r.feature): r.value for r in clustering_jobs.all_features(spark, small).collect()}
    names = sorted({k[1:] for k in features}, key=lambda k: [part.encode() for part in k])
    rows = clustering_jobs.sparse_feature_vectors(spark, small).collect()
    got = {(r.member_id, *names[i]): v for r in rows for i, v in zip(r.indices, r["values"])}
    assert {r["size"] for r in rows} == {len(names)} and all(r.indices == sorted(r.indices) for r in rows)
    assert got.keys() == features.keys() and all(abs(got[k] - v) <= 1e-9 * abs(v) for k, v in features.items())


def test_clustering_comparison(spark, small):
    rows = clustering_jobs.clustering_comparison(spark, small, nmf_iterations=2).collect()
    assert {(r.method, r.feature_set) for r in rows} == {(m, f) for m in ("kmeans", "gaussian_mixture", "streaming_kmeans", "nmf") for f in ("all", "filtered")}
    assert all(0 < r.purity <= 1 and r.joined > 0 for r in rows)


def test_samples_are_parsed_once(spark, small, tmp_path):
    prediction_jobs.Prepared(spark, small, str(tmp_path / "run"))
    saved = spark.read.parquet(str(tmp_path / "run" / "samples"))
    assert dict(saved.dtypes) == {"patient_id": "string", "split": "string", "line": "string", "label": "int", "indices": "array<int>", "values": "array<double>"}


def test_model_evaluation_and_saved_scores(spark, small, tmp_path):
    rows = {r.model: r for r in prediction_jobs.mortality_model_eval(spark, small, str(tmp_path / "eval")).collect()}
    for name in ("single", "ensemble"):
        scores = [(r.label, r.probability) for r in spark.read.parquet(str(tmp_path / "eval" / f"scores_{name}")).collect()]
        dead, alive = ([p for y, p in scores if y == label] for label in (1, 0))
        assert (rows[name].test_rows, rows[name].positives) == (len(scores), len(dead))
        if dead and alive:
            assert abs(rows[name].auc - np.mean([(a > b) + 0.5 * (a == b) for a in dead for b in alive])) < 1e-9
    risk = {r.patient_id: r for r in prediction_jobs.mortality_risk_scores(spark, small, str(tmp_path / "risk")).collect()}
    members = load_models(spark, str(tmp_path / "risk" / "members"))
    weights = {(r.model_id, r.idx): r.weight for r in members.collect()}
    models = sorted({m for m, _ in weights})
    samples = spark.read.parquet(str(tmp_path / "risk" / "samples")).collect()
    living = {r.patient_id: [p.split(":") for p in r.line.split()[1:]] for r in samples if r.line.startswith("0")}
    assert set(risk) == set(living)
    for patient, pairs in living.items():
        z = [sum(weights[m, int(i)] * float(x) for i, x in pairs) for m in models]
        assert abs(risk[patient].probability - np.mean([1 / (1 + np.exp(-v)) for v in z])) < 1e-9 and risk[patient].models == len(models)


def test_approximate_statistics(spark, small):
    exact = {r.cohort: r for r in cohort_jobs.record_length_stats(spark, small).collect()}
    for r in cohort_jobs.record_length_median_approx(spark, small).collect():
        assert r.patients == exact[r.cohort].patients and exact[r.cohort].min_days <= r.median_days <= exact[r.cohort].median_days
    patients = {}
    for r in spark.read.parquet(f"{small}/clinical_events.parquet").select("event_id", "patient_id").collect():
        patients.setdefault(r.event_id, []).append(r.patient_id)
    got = {r.event_id: r for r in cohort_jobs.event_patients_approx(spark, small).collect()}
    assert {e: r["rows"] for e, r in got.items()} == {e: len(p) for e, p in patients.items()}
    assert all(abs(got[e].patients_est - len(set(p))) <= 50 for e, p in patients.items())
