"""Logistic regression by one pass of per-feature SGD, bagging and scoring.

Training is sequential by definition: each feature update sees the
weights left by the previous one, in ascending patient order.  Samples
are range-partitioned by patient id into chunks written as a table
partitioned by chunk; one small Spark job per chunk streams that chunk's
rows in order through the kernel, starting from the weights the previous
chunk produced.  Only the weights (one number per feature and model)
travel between jobs, and no task ever holds more than one chunk.  Bags of
an ensemble advance together: a chunk job trains every model on its own
rows of that chunk, one group per model.

Scoring is pure SQL: features join the weight table, margins are summed
per sample and passed through a stable sigmoid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ehrflow.functions.columns import stable_sigmoid, unit_uniform
from ehrflow.functions.kernels import sgd_pass
from ehrflow.operators.fitting import fit_logistic, sparse_entries
from ehrflow.operators.sums import add_matrices, collected, matrix_batch, summed_rows
from ehrflow.session import ensure_checkpoint_dir
from ehrflow.sources.models import MODEL_SCHEMA

DEFAULT_CHUNK_ROWS = 500_000
#: Weights in one row of a model that is added up by several tasks.
MODEL_ROW = 4096


def bag_samples(samples: DataFrame, n_models: int, ratio: float, seed: int = 6505, columns: tuple[str, ...] = ()) -> DataFrame:
    """(model_id, patient_id) for each model m and sample p with u(seed:m:p) < ratio, and the sample's other ``columns``."""
    exploded = samples.select("patient_id", *columns, F.explode(F.sequence(F.lit(0), F.lit(n_models - 1))).alias("model_id"))
    u = unit_uniform(F.lit(str(seed)), F.col("model_id"), F.col("patient_id"))
    return exploded.where(u < ratio).select(F.col("model_id").cast("int"), "patient_id", *columns)


def write_chunks(samples: DataFrame, path: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> int:
    """Range-partition samples by patient id into ordered chunks; returns the chunk count."""
    n = samples.count()
    chunks = max(1, math.ceil(n / chunk_rows))
    (
        samples.repartitionByRange(chunks, "patient_id")
        .withColumn("chunk", F.spark_partition_id())
        .write.mode("errorifexists")
        .partitionBy("chunk")
        .parquet(path)
    )
    return chunks


def _chunk_trainer(start: dict, n_features: int, eta: float, mu: float, penalty: str):
    """Continue each model from its weights after the previous chunk over its rows of this chunk."""

    def train_chunk(pdf):
        model = int(pdf["model_id"].iloc[0])
        w = np.array(start[model], dtype=np.float64) if model in start else np.zeros(n_features)
        pdf = pdf.sort_values("patient_id", kind="stable")
        w = sgd_pass(w, zip(pdf["label"].tolist(), pdf["indices"], pdf["values"]), eta, mu, penalty)
        return pd.DataFrame({"model_id": model, "idx": np.arange(n_features, dtype=np.int32), "weight": w})

    return train_chunk


def train_sgd_models(
    spark: SparkSession,
    rows: DataFrame,
    n_features: int,
    work_dir: str,
    eta: float = 0.01,
    mu: float = 0.0,
    penalty: str = "l2",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Train one model per ``model_id`` on rows (model_id, patient_id, label, indices, values).

    Returns (model_id, idx, weight) for every model with rows and every idx.
    """
    chunks = write_chunks(rows.select("model_id", "patient_id", "label", "indices", "values"), work_dir, chunk_rows)
    weights: dict[int, np.ndarray] = {}
    out_schema = StructType(
        [StructField("model_id", IntegerType()), StructField("idx", IntegerType()), StructField("weight", DoubleType())]
    )
    for c in range(chunks):
        part = spark.read.parquet(work_dir).where(F.col("chunk") == c).drop("chunk")
        trained = part.groupBy("model_id").applyInPandas(
            _chunk_trainer({m: w.tolist() for m, w in weights.items()}, n_features, eta, mu, penalty), out_schema
        ).collect()
        for r in trained:
            weights.setdefault(r["model_id"], np.zeros(n_features))[r["idx"]] = r["weight"]
    data = [(int(m), int(j), float(w[j])) for m, w in sorted(weights.items()) for j in range(n_features)]
    return spark.createDataFrame(data, MODEL_SCHEMA)


def shard_of(shards: int, seed: int = 6505) -> Column:
    """The shard of each patient, from a hash of its id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:shard:"), F.col("patient_id")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % shards).cast("int")


def train_sharded_sgd(
    rows: DataFrame, n_features: int, shards: int = 8, rounds: int | None = None, eta: float = 0.01, mu: float = 0.0, penalty: str = "l2"
) -> np.ndarray:
    """Weights of one model that shards of the patients train side by side.

    In each round every shard with rows makes one SGD pass over them, in the
    order of patient ids, from the common weights; the mean of the shards'
    weights is where the next round starts.  Each shard is one partition whose
    rows stream through its task, and there are as many rounds as shards
    unless given.  Without rows all weights are 0.
    """
    parts = (
        rows.select(shard_of(shards).alias("shard"), "patient_id", "label", "indices", "values")
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("patient_id")
        .select("label", "indices", "values")
    )
    ensure_checkpoint_dir(rows.sparkSession)
    parts, weights = parts.checkpoint(), np.zeros(n_features)
    for _ in range(rounds or shards):

        def one_pass(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            w, seen = start.copy(), 0
            for batch in batches:
                seen += batch.num_rows
                lists, x = batch.column("indices"), batch.column("values").flatten().to_numpy()
                idx, at = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
                sgd_pass(w, ((y, idx[a:b], x[a:b]) for y, a, b in zip(batch.column("label").to_pylist(), at, at[1:])), eta, mu, penalty)
            if seen:
                # Rows of even width, so that several tasks share the work of adding up long models.
                padded = np.append(w, np.zeros(-len(w) % MODEL_ROW))
                yield matrix_batch(np.column_stack([padded.reshape(-1, MODEL_ROW), np.ones(len(padded) // MODEL_ROW)]))

        total = collected(add_matrices(parts.mapInArrow(one_pass, "i int, row array<double>")))
        if total is None:
            break
        weights = (total[:, :-1] / total[:, -1:]).reshape(-1)[:n_features]
    return weights


def train_logistic_regressions(rows: DataFrame, n_features: int, n_models: int = 1, mu: float = 0.005) -> dict[int, np.ndarray]:
    """Weights of models at the minimum of mean log loss plus ``mu`` times their squared sum, without intercept.

    ``rows`` has ``model_id``, ``label``, ``indices`` and ``values``; models
    without rows are left out.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    own = rows.select("label", "indices", "values", F.array("model_id").alias("models")).checkpoint()
    weights, count = fit_logistic(own, n_models, n_features, mu)
    return {m: weights[m] for m in range(n_models) if count[m]}


def cross_validated_losses(samples: DataFrame, n_features: int, candidates: tuple[float, ...], folds: int = 5, seed: int = 6505) -> np.ndarray | None:
    """Mean log loss of every row under the model fitted without the row's fold, for each candidate ``mu``.

    All models, one for each candidate and fold, are fitted in the same
    passes.  Without rows: None.
    """
    ensure_checkpoint_dir(samples.sparkSession)
    digest = F.md5(F.concat(F.lit(f"{seed}:fold:"), F.col("patient_id")))
    fold = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds).cast("int")
    rows = samples.select("label", "indices", "values", fold.alias("fold"))
    # Model c * folds + f belongs to candidate c and learns from all folds but f.
    models = F.filter(F.sequence(F.lit(0), F.lit(len(candidates) * folds - 1)), lambda m: m % folds != F.col("fold"))
    rows = rows.withColumn("models", models).checkpoint()
    weights, _ = fit_logistic(rows, len(candidates) * folds, n_features, np.repeat(candidates, folds))

    def part(batch: pa.RecordBatch) -> np.ndarray:
        at, idx, x = sparse_entries(batch)
        y, own = batch.column("label").to_numpy().astype(np.float64), batch.column("fold").to_numpy()
        z = [np.bincount(at, weights[c * folds + own[at], idx] * x, batch.num_rows) for c in range(len(candidates))]
        return np.array([[(np.logaddexp(0, m) - y * m).sum() for m in z] + [batch.num_rows]])

    total = collected(summed_rows(rows.select("label", "indices", "values", "fold"), part))
    return None if total is None else total[0, :-1] / total[0, -1]


def _features(samples: DataFrame) -> DataFrame:
    return samples.select(
        "patient_id", F.explode_outer(F.arrays_zip("indices", "values")).alias("e")
    ).select("patient_id", F.col("e.indices").alias("idx"), F.col("e.values").alias("x"))


def predict_probability(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Sigmoid of the sparse dot product per sample; no features gives 0.5.

    With several models in ``weights`` the probability is the unweighted
    mean of the members' probabilities.
    """
    models = weights.select("model_id").distinct()
    feats = _features(samples)
    margins = (
        feats.where(F.col("idx").isNotNull())
        .join(weights, "idx")
        .groupBy("patient_id", "model_id")
        .agg(F.sum(F.col("weight") * F.col("x")).alias("z"))
    )
    per_model = margins.select("patient_id", "model_id", stable_sigmoid(F.col("z")).alias("p"))
    n_models = models.count()
    # A sample whose features have no weights scores 0.5 under every model.
    probability = (F.coalesce(F.sum("p"), F.lit(0.0)) + (F.lit(n_models) - F.count("p")) * F.lit(0.5)) / F.lit(
        n_models
    )
    scored = samples.select("patient_id", "label").join(per_model, "patient_id", "left").groupBy(
        "patient_id", "label"
    ).agg(probability.alias("probability"))
    return scored


def predict_label(scored: DataFrame) -> DataFrame:
    return scored.select("patient_id", (F.col("probability") > 0.5).cast("int").alias("predicted"))
