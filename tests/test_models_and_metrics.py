"""Worked examples and brute-force checks for SGD, scoring, ROC, purity and matrices.

All records here are made up for the tests.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ehrflow.functions.kernels import nmf_products, nmf_rows, sgd_pass
from ehrflow.operators import classify as clf
from ehrflow.operators import metrics

SAMPLES = "patient_id STRING, label INT, indices ARRAY<INT>, values ARRAY<DOUBLE>"


def brute_force_sgd(rows, n, eta, mu):
    """The per-feature update with the probability recomputed from scratch each time."""
    w = [0.0] * n
    for y, idx, val in rows:
        for j, x in zip(idx, val):
            z = sum(w[i] * v for i, v in zip(idx, val))
            s = 1.0 / (1.0 + math.exp(-z))
            w[j] += eta * ((y - s) * x - 2 * mu * w[j])
    return w


def test_sgd_update_order():
    w = sgd_pass(np.zeros(2), [(1, [0, 1], [1.0, 1.0])], eta=0.1, mu=0.0)
    assert w[0] == pytest.approx(0.05)
    assert w[1] == pytest.approx(0.048750, abs=1e-6)


def test_sgd_penalties():
    rows = [(0, [0], [1.0]), (0, [0], [1.0])]
    assert sgd_pass(np.zeros(1), rows, 0.1, 0.5, "abs")[0] == pytest.approx(-0.103750, abs=1e-6)
    assert sgd_pass(np.zeros(1), rows, 0.1, 0.5, "l2")[0] == pytest.approx(-0.093750, abs=1e-6)


def test_chunked_training_equals_one_sequential_pass(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for p in range(60):
        idx = sorted(rng.choice(12, size=rng.integers(0, 5), replace=False).tolist())
        rows.append((f"p{p:03d}", int(rng.integers(0, 2)), idx, rng.uniform(0, 1, len(idx)).round(6).tolist()))
    df = spark.createDataFrame(rows, SAMPLES).repartition(5)
    for m in (0, 1):
        df_m = df.selectExpr(f"CAST({m} AS INT) AS model_id", "*")
        if m == 0:
            both = df_m
        else:
            both = both.unionByName(df_m.where("patient_id < 'p030'"))
    weights = clf.train_sgd_models(spark, both, 12, str(tmp_path / "chunks"), eta=0.3, chunk_rows=7)
    got = {(r.model_id, r.idx): r.weight for r in weights.collect()}
    ordered = sorted(rows)
    for m, subset in ((0, ordered), (1, [r for r in ordered if r[0] < "p030"])):
        want = brute_force_sgd([(y, i, v) for _, y, i, v in subset], 12, 0.3, 0.0)
        for j in range(12):
            assert got[(m, j)] == pytest.approx(want[j], rel=1e-9, abs=1e-12)


def test_prediction_and_empty_vector(spark):
    samples = spark.createDataFrame([("a", 1, [0, 1], [1.0, 2.0]), ("b", 0, [], [])], SAMPLES)
    weights = spark.createDataFrame([(0, 0, 0.5), (0, 1, -1000.0)], "model_id INT, idx INT, weight DOUBLE")
    scored = {r.patient_id: r.probability for r in clf.predict_probability(samples, weights).collect()}
    assert scored["b"] == 0.5
    assert scored["a"] == pytest.approx(0.0, abs=1e-300)
    labels = {r.patient_id: r.predicted for r in clf.predict_label(clf.predict_probability(samples, weights)).collect()}
    assert labels == {"a": 0, "b": 0}


def test_ensemble_is_mean_of_member_probabilities(spark):
    samples = spark.createDataFrame([("a", 1, [0], [1.0])], SAMPLES)
    weights = spark.createDataFrame([(0, 0, 1.0), (1, 0, -1.0)], "model_id INT, idx INT, weight DOUBLE")
    p = clf.predict_probability(samples, weights).first().probability
    assert p == pytest.approx(0.5)


def test_bagging_is_repeatable_and_independent(spark):
    samples = spark.createDataFrame([(f"p{i}", 1, [], []) for i in range(200)], SAMPLES)
    bags = clf.bag_samples(samples, 5, 0.4).collect()
    again = clf.bag_samples(samples.repartition(3), 5, 0.4).collect()
    assert sorted(bags) == sorted(again)
    per_model = pd.Series([r.model_id for r in bags]).value_counts()
    assert set(per_model.index) == set(range(5))
    assert all(40 < c < 120 for c in per_model)


def test_roc_points_and_auc(spark):
    scored = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.1)], "label INT, probability DOUBLE")
    points = sorted((r.fpr, r.tpr) for r in metrics.roc_curve(scored).collect())
    assert points == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    auc = metrics.roc_auc(scored).first()
    assert (auc.positives, auc.negatives) == (2, 2)
    assert auc.auc == pytest.approx(0.875)


def test_auc_equals_pairwise_probability_on_many_scores(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 500)
    scores = np.round(rng.uniform(0, 1, 500) + 0.3 * labels, 2)
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)], "label INT, probability DOUBLE")
    pos, neg = scores[labels == 1], scores[labels == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert metrics.roc_auc(df).first().auc == pytest.approx(want, rel=1e-12)
    assert metrics.roc_curve(df).count() == len(np.unique(scores)) + 1


def test_auc_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.5)], "label INT, probability DOUBLE")
    assert metrics.roc_auc(df).first().auc is None
    assert metrics.roc_curve(df).count() == 0


def test_nmf_one_iteration_example():
    batch = pa.RecordBatch.from_pydict({"indices": [[0, 1], [0, 1]], "values": [[1.0, 2.0], [3.0, 4.0]], "w": [[1.0], [1.0]]})
    steps = [np.ones((1, 2))]
    out = next(nmf_rows(iter([batch]), steps, 2e-15)).column("w").to_pylist()
    assert [x[0] for x in out] == pytest.approx([1.5, 3.5])
    sums = next(nmf_products(iter([batch]), steps, 2e-15)).to_pandas()
    wtv = np.array([sums[(sums.j == 0)].x.iloc[0], sums[(sums.j == 1)].x.iloc[0]])
    wtw = sums[sums.j == -1].x.iloc[0]
    h = np.ones(2) * wtv / (wtw * np.ones(2) + 2e-15)
    assert h == pytest.approx([0.827586, 1.172414], abs=1e-6)
