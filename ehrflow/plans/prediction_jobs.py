"""Mortality prediction jobs: sample scans, SGD models, ensembles and ROC metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrflow.operators import classify as clf
from ehrflow.operators import metrics
from ehrflow.plans.common import events, outcomes, write_parquet
from ehrflow.plans.mortality_jobs import build_mortality_dataset
from ehrflow.session import new_run_dir
from ehrflow.sources.models import MODEL_SCHEMA, load_models, save_models
from ehrflow.sources.svmlight import parse_lines, read_svmlight

ENSEMBLE_MODELS = 5
ENSEMBLE_RATIO = 0.4
SAMPLE_COLUMNS = ("label", "indices", "values")


class Prepared:
    """The mortality samples, written once, with parsed training and test rows.

    With ``write_sets`` the whole feature job runs with its stage tables and
    SVMLight text sets; otherwise only the final samples are written.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, write_sets: bool = False):
        self.out_dir = out_dir
        ds = build_mortality_dataset(
            events(spark, data_dir), outcomes(spark, data_dir), out_dir=f"{out_dir}/dataset" if write_sets else None
        )
        # Parsed before they are written, as every later step reads them again.
        lines = ds.samples.select("patient_id", "split", "line", F.col("line").alias("_parsed"))
        parsed = write_parquet(parse_lines(lines, "_parsed"), f"{out_dir}/samples").drop("line")
        # Every dictionary entry occurs in some sample, so the width is the largest index + 1.
        largest = parsed.agg(F.max(F.array_max("indices"))).first()[0]
        self.n_features = 0 if largest is None else largest + 1
        self.train = parsed.where(F.col("split") == "train").drop("split")
        self.test = parsed.where(F.col("split") == "test").drop("split")


def _prepared(spark: SparkSession, data_dir: str, job: str, out_dir: str | None, write_sets: bool = False) -> Prepared:
    return Prepared(spark, data_dir, out_dir or new_run_dir(spark, job), write_sets)


def single_model(spark: SparkSession, prep: Prepared) -> DataFrame:
    rows = prep.train.withColumn("model_id", F.lit(0).cast("int"))
    weights = clf.train_sgd_models(spark, rows, prep.n_features, f"{prep.out_dir}/chunks_single")
    save_models(weights, f"{prep.out_dir}/model_single")
    return weights


def ensemble(spark: SparkSession, prep: Prepared, n_models: int = ENSEMBLE_MODELS, ratio: float = ENSEMBLE_RATIO) -> DataFrame:
    rows = clf.bag_samples(prep.train, n_models, ratio, columns=SAMPLE_COLUMNS)
    weights = clf.train_sgd_models(spark, rows, prep.n_features, f"{prep.out_dir}/chunks_ensemble")
    save_models(weights, f"{prep.out_dir}/model_ensemble")
    return weights


def read_svmlight_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    prep = _prepared(spark, data_dir, "read_svmlight_samples", out_dir, write_sets=True)
    base = f"{prep.out_dir}/dataset"
    return read_svmlight(spark, {"train": f"{base}/training", "test": f"{base}/testing"})


def bag_samples(spark: SparkSession, data_dir: str, n_models: int = ENSEMBLE_MODELS, ratio: float = ENSEMBLE_RATIO) -> DataFrame:
    prep = _prepared(spark, data_dir, "bag_samples", None)
    return clf.bag_samples(prep.train, n_models, ratio)


def train_logistic_sgd(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    prep = _prepared(spark, data_dir, "train_logistic_sgd", out_dir)
    return single_model(spark, prep).select("idx", "weight")


def predict_probability(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    prep = _prepared(spark, data_dir, "predict_probability", out_dir)
    return clf.predict_probability(prep.test, single_model(spark, prep))


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.predict_label(predict_probability(spark, data_dir))


def train_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    prep = _prepared(spark, data_dir, "train_ensemble", out_dir)
    return ensemble(spark, prep)


def predict_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    prep = _prepared(spark, data_dir, "predict_ensemble", out_dir)
    return clf.predict_probability(prep.test, ensemble(spark, prep))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(predict_probability(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(predict_probability(spark, data_dir))


def mortality_model_eval(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Single model and bagged ensemble: held-out AUC per model, with models, scores and ROC written."""
    prep = _prepared(spark, data_dir, "mortality_model_eval", out_dir)
    rows = []
    for name, weights in (("single", single_model(spark, prep)), ("ensemble", ensemble(spark, prep))):
        scored = write_parquet(clf.predict_probability(prep.test, weights), f"{prep.out_dir}/scores_{name}")
        write_parquet(metrics.roc_curve(scored), f"{prep.out_dir}/roc_{name}")
        auc = metrics.roc_auc(scored).first()
        rows.append((name, int(auc["positives"] + auc["negatives"]), int(auc["positives"]), auc["auc"]))
    return spark.createDataFrame(rows, "model STRING, test_rows BIGINT, positives BIGINT, auc DOUBLE")


def saved_members(spark: SparkSession, weights: dict, path: str) -> DataFrame:
    """Write ``{model id: weights}`` as a model table and read it back."""
    rows = [(m, j, float(x)) for m, w in weights.items() for j, x in enumerate(w)]
    save_models(spark.createDataFrame(rows, MODEL_SCHEMA), path)
    return load_models(spark, path)


def train_logistic_regression(spark: SparkSession, data_dir: str, mu: float = 0.005, out_dir: str | None = None) -> DataFrame:
    """Logistic regression on all training patients at its unique optimum, with odds ratios."""
    prep = _prepared(spark, data_dir, "train_logistic_regression", out_dir)
    rows = prep.train.withColumn("model_id", F.lit(0))
    model = saved_members(spark, clf.train_logistic_regressions(rows, prep.n_features, mu=mu), f"{prep.out_dir}/model")
    return model.select("idx", "weight", F.exp("weight").alias("odds_ratio"))


def score_living(samples: DataFrame, members: DataFrame) -> DataFrame:
    """Risk of every sample with label 0, as the mean over saved ensemble members."""
    models = members.select("model_id").distinct().count()
    living = samples.where("label = 0")
    if not models:
        living = living.limit(0)
        return living.select("patient_id", F.lit(0).alias("models"), F.lit(0.0).alias("probability"))
    return clf.predict_probability(living, members).select("patient_id", F.lit(models).alias("models"), "probability")


def mortality_risk_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save an ensemble, then score every living patient with what was saved."""
    prep = _prepared(spark, data_dir, "mortality_risk_scores", out_dir)
    rows = clf.bag_samples(prep.train, ENSEMBLE_MODELS, ENSEMBLE_RATIO, columns=SAMPLE_COLUMNS)
    weights = clf.train_logistic_regressions(rows, prep.n_features, ENSEMBLE_MODELS)
    members = saved_members(spark, weights, f"{prep.out_dir}/members")
    return write_parquet(score_living(prep.train.unionByName(prep.test), members), f"{prep.out_dir}/risk_scores")


def train_logistic_sharded(
    spark: SparkSession, data_dir: str, shards: int = 8, rounds: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """One logistic model trained on shards of the patients side by side, for training sets too large for one pass in order."""
    prep = _prepared(spark, data_dir, "train_logistic_sharded", out_dir)
    weights = clf.train_sharded_sgd(prep.train, prep.n_features, shards, rounds)
    return saved_members(spark, {0: weights}, f"{prep.out_dir}/model").select("idx", "weight")


def mortality_model_selection(
    spark: SparkSession, data_dir: str, candidates: tuple[float, ...] = (0.00001, 0.0001, 0.001, 0.01), folds: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Held-out loss of the mortality model for each strength of regularisation; the best one is refitted and saved."""
    prep = _prepared(spark, data_dir, "mortality_model_selection", out_dir)
    losses = clf.cross_validated_losses(prep.train, prep.n_features, candidates, folds)
    schema = "mu DOUBLE, loss DOUBLE, chosen BOOLEAN"
    if losses is None:
        return write_parquet(spark.createDataFrame([], schema), f"{prep.out_dir}/losses")
    chosen = min(zip(candidates, losses), key=lambda c: (c[1], -c[0]))[0]
    best = clf.train_logistic_regressions(prep.train.withColumn("model_id", F.lit(0)), prep.n_features, mu=chosen)
    saved_members(spark, best, f"{prep.out_dir}/model")
    rows = [(mu, float(loss), mu == chosen) for mu, loss in zip(candidates, losses)]
    return write_parquet(spark.createDataFrame(rows, schema), f"{prep.out_dir}/losses")
