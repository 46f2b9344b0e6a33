"""Mortality feature jobs: from the event log to labelled, split SVMLight samples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrflow.operators import mortality_features as mf
from ehrflow.plans.common import events, outcomes, write_parquet
from ehrflow.session import new_run_dir
from ehrflow.sources.delimited import write_delimited
from ehrflow.sources.svmlight import write_svmlight
from ehrflow.sources.tables import written


@dataclass
class MortalityDataset:
    """Stages of the mortality feature job."""

    samples: DataFrame  # patient_id, label, split, line (+ features)
    dictionary: DataFrame  # idx, event_id
    window_rows: DataFrame
    normalized: DataFrame


class _Stages:
    """Optionally writes each stage and continues from the written copy."""

    def __init__(self, out_dir: str | None):
        self.out_dir = out_dir

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        if self.out_dir is None:
            return df
        return write_parquet(df, f"{self.out_dir}/stages/{name}")


def _window_rows(events_df: DataFrame, outcomes_df: DataFrame, gap_days: int, window_days: int, stage) -> DataFrame:
    indexed = stage(mf.indexed_events(events_df, mf.index_dates(events_df, outcomes_df, gap_days)), "index_events")
    return stage(mf.observation_window(indexed, window_days), "window_events")


def _counted(window_rows: DataFrame) -> DataFrame:
    """Counts and labels, written once: dictionary, maxima, features and labels all read them instead of the events."""
    return written(mf.window_counts(window_rows), "window-counts")


def build_mortality_dataset(
    events_df: DataFrame,
    outcomes_df: DataFrame,
    out_dir: str | None = None,
    gap_days: int = 30,
    window_days: int = 2000,
    seed: int = 6505,
    test_fraction: float = 0.2,
) -> MortalityDataset:
    """Compose the feature stages; dictionary and maxima are fitted on all patients."""
    stage = _Stages(out_dir)
    window_rows = _window_rows(events_df, outcomes_df, gap_days, window_days, stage)
    # Written stages are tables for readers; without them rows stay in the parts in which they are counted.
    in_parts = mf.indexed_parts(events_df, mf.index_dates(events_df, outcomes_df, gap_days))
    counted = _counted(window_rows if out_dir else mf.observation_window(in_parts, window_days))
    counts = stage(counted.drop("label"), "counts")
    dictionary = stage(mf.feature_dictionary(counted), "dictionary")
    encoded = stage(mf.encode_features(counts, dictionary), "encoded")
    normalized = stage(mf.max_normalize(encoded), "normalized")
    labeled = mf.labeled_samples(mf.svmlight_features(normalized), mf.patient_labels(counted))
    split = mf.split_name(mf.split_draw(seed), test_fraction)
    samples = labeled.select("patient_id", "label", split.alias("split"), "line", "features")
    samples = stage(samples, "samples")
    if out_dir is not None:
        _write_sets(samples, dictionary, out_dir)
    return MortalityDataset(samples, dictionary, window_rows, normalized)


def build_train_fitted_dataset(
    events_df: DataFrame,
    outcomes_df: DataFrame,
    out_dir: str | None = None,
    gap_days: int = 30,
    window_days: int = 2000,
    seed: int = 6505,
    test_fraction: float = 0.2,
) -> MortalityDataset:
    """As ``build_mortality_dataset`` but dictionary and maxima come from training patients only."""
    stage = _Stages(out_dir)
    window_rows = _window_rows(events_df, outcomes_df, gap_days, window_days, stage)
    labels = mf.patient_labels(window_rows)
    split = mf.train_test_split(labels, seed, test_fraction).select("patient_id", "split")
    train_ids = split.where(F.col("split") == "train").select("patient_id")
    counts = stage(mf.event_count_features(window_rows), "counts")
    dictionary = stage(mf.feature_dictionary(counts.join(train_ids, "patient_id", "left_semi")), "dictionary")
    encoded = mf.encode_features(counts, dictionary)
    maxima = stage(mf.feature_maxima(encoded.join(train_ids, "patient_id", "left_semi")), "maxima")
    normalized = stage(mf.max_normalize(encoded, maxima), "normalized")
    features = mf.svmlight_features(normalized)
    samples = (
        labels.join(split, "patient_id")
        .join(features, "patient_id", "left")
        .select(
            "patient_id",
            "label",
            "split",
            F.concat_ws(" ", F.col("label").cast("string"), F.col("features")).alias("line"),
            "features",
        )
    )
    samples = stage(samples, "samples")
    if out_dir is not None:
        _write_sets(samples, dictionary, out_dir)
    return MortalityDataset(samples, dictionary, window_rows, normalized)


def _write_sets(samples: DataFrame, dictionary: DataFrame, out_dir: str) -> None:
    write_svmlight(samples.where(F.col("split") == "train"), f"{out_dir}/training")
    write_svmlight(samples.where(F.col("split") == "test"), f"{out_dir}/testing")
    write_delimited(dictionary.select("idx", "event_id"), f"{out_dir}/features", sep=" ", sort_by=["idx"])


def _indexed(spark: SparkSession, data_dir: str):
    return events(spark, data_dir), outcomes(spark, data_dir)


def index_dead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.index_dead_events(*_indexed(spark, data_dir))


def index_alive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.index_alive_events(*_indexed(spark, data_dir))


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, out = _indexed(spark, data_dir)
    return mf.observation_window(mf.indexed_events(ev, mf.index_dates(ev, out)))


def event_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.event_count_features(observation_window(spark, data_dir))


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.feature_dictionary(observation_window(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    window = observation_window(spark, data_dir)
    return mf.encode_features(mf.event_count_features(window), mf.feature_dictionary(window))


def max_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.max_normalize(encode_features(spark, data_dir))


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.patient_labels(observation_window(spark, data_dir))


def svmlight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.svmlight_features(max_normalize(spark, data_dir))


def labeled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, out = _indexed(spark, data_dir)
    counted = _counted(mf.observation_window(mf.indexed_parts(ev, mf.index_dates(ev, out))))
    normalized = mf.max_normalize(mf.encode_features(counted, mf.feature_dictionary(counted)))
    return mf.labeled_samples(mf.svmlight_features(normalized), mf.patient_labels(counted))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.train_test_split(labeled_samples(spark, data_dir))


def mortality_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature job end to end; writes stages, dictionary, training and test sets."""
    out_dir = out_dir or new_run_dir(spark, "mortality_dataset")
    ds = build_mortality_dataset(*_indexed(spark, data_dir), out_dir=out_dir)
    return ds.samples.select("patient_id", "label", "split", "line")


def mortality_dataset_train_fitted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature job with dictionary and maxima fitted on training patients only."""
    out_dir = out_dir or new_run_dir(spark, "mortality_dataset_train_fitted")
    ds = build_train_fitted_dataset(*_indexed(spark, data_dir), out_dir=out_dir)
    return ds.samples.select("patient_id", "label", "split", "line")


# Reference SQL (DuckDB dialect) for the feature stages; tests compare the jobs with it.

_OUTCOMES = """outcomes AS (
    SELECT patient_id, min(death_date) AS death_date FROM mortality
    WHERE patient_id IS NOT NULL GROUP BY patient_id)"""

_INDEXED = _OUTCOMES + """,
dead AS (
    SELECT e.patient_id, e.event_id, e.value, CAST(1 AS INTEGER) AS label,
           CAST((o.death_date - 30) - e.event_date AS INTEGER) AS time_difference
    FROM clinical_events e JOIN outcomes o USING (patient_id)),
alive_rows AS (
    SELECT * FROM clinical_events e WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.patient_id = e.patient_id)),
alive_index AS (SELECT patient_id, max(event_date) AS index_date FROM alive_rows GROUP BY patient_id),
alive AS (
    SELECT a.patient_id, a.event_id, a.value, CAST(0 AS INTEGER) AS label,
           CAST(i.index_date - a.event_date AS INTEGER) AS time_difference
    FROM alive_rows a JOIN alive_index i USING (patient_id)),
window_rows AS (
    SELECT * FROM (SELECT * FROM dead UNION ALL SELECT * FROM alive)
    WHERE value IS NOT NULL AND time_difference BETWEEN 0 AND 2000),
counts AS (SELECT patient_id, event_id, count(*) AS events FROM window_rows GROUP BY patient_id, event_id),
dictionary AS (
    SELECT CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS idx, event_id
    FROM (SELECT DISTINCT event_id FROM window_rows)),
encoded AS (SELECT c.patient_id, d.idx, CAST(c.events AS DOUBLE) AS value FROM counts c JOIN dictionary d USING (event_id)),
normalized AS (
    SELECT e.patient_id, e.idx, e.value / m.max_value AS value
    FROM encoded e JOIN (SELECT idx, max(value) AS max_value FROM encoded GROUP BY idx) m USING (idx)),
labels AS (SELECT patient_id, CAST(min(label) AS INTEGER) AS label FROM window_rows GROUP BY patient_id),
features AS (
    SELECT patient_id, string_agg(printf('%d:%.6f', idx, floor(value * 1e6 + 0.5) / 1e6), ' ' ORDER BY idx) AS features
    FROM normalized GROUP BY patient_id),
samples AS (
    SELECT f.patient_id, l.label, f.features, CAST(l.label AS VARCHAR) || ' ' || f.features AS line
    FROM features f JOIN labels l USING (patient_id)),
split AS (
    SELECT patient_id, CAST(('0x' || substr(md5('6505:' || patient_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS u
    FROM samples)"""

INDEX_DEAD_EVENTS_SQL = "WITH " + _INDEXED + " SELECT * FROM dead"
INDEX_ALIVE_EVENTS_SQL = "WITH " + _INDEXED + " SELECT * FROM alive"
OBSERVATION_WINDOW_SQL = "WITH " + _INDEXED + " SELECT * FROM window_rows"
EVENT_COUNT_FEATURES_SQL = (
    "WITH " + _INDEXED + " SELECT patient_id, event_id, CAST(events AS BIGINT) AS events FROM counts"
)
FEATURE_DICTIONARY_SQL = "WITH " + _INDEXED + " SELECT * FROM dictionary"
ENCODE_FEATURES_SQL = "WITH " + _INDEXED + " SELECT * FROM encoded"
MAX_NORMALIZE_SQL = "WITH " + _INDEXED + " SELECT * FROM normalized"
PATIENT_LABELS_SQL = "WITH " + _INDEXED + " SELECT * FROM labels"
SVMLIGHT_FEATURES_SQL = "WITH " + _INDEXED + " SELECT * FROM features"
LABELED_SAMPLES_SQL = "WITH " + _INDEXED + " SELECT * FROM samples"
TRAIN_TEST_SPLIT_SQL = (
    "WITH " + _INDEXED + " SELECT patient_id, u, CASE WHEN u <= 0.2 THEN 'test' ELSE 'train' END AS split FROM split"
)
MORTALITY_DATASET_SQL = "WITH " + _INDEXED + """
SELECT s.patient_id, s.label, CASE WHEN p.u <= 0.2 THEN 'test' ELSE 'train' END AS split, s.line
FROM samples s JOIN split p USING (patient_id)"""
MORTALITY_DATASET_TRAIN_FITTED_SQL = "WITH " + _INDEXED + """,
sets AS (SELECT patient_id, CASE WHEN u <= 0.2 THEN 'test' ELSE 'train' END AS split FROM split),
fitted AS (
    SELECT event_id, max(events) AS most, row_number() OVER (ORDER BY event_id) - 1 AS idx
    FROM counts JOIN sets USING (patient_id) WHERE split = 'train' GROUP BY event_id),
own AS (
    SELECT patient_id, string_agg(printf('%d:%.6f', idx, floor(events / most * 1e6 + 0.5) / 1e6), ' ' ORDER BY idx) AS features
    FROM counts JOIN fitted USING (event_id) GROUP BY patient_id)
SELECT patient_id, label, split, CAST(label AS VARCHAR) || coalesce(' ' || features, '') AS line
FROM labels JOIN sets USING (patient_id) LEFT JOIN own USING (patient_id)"""
