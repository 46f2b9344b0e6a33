"""Mortality feature ETL: events and outcomes to labelled sparse samples.

The index date of a deceased patient is ``gap_days`` before death; that
of a living patient is its last dated event.  Events within
``window_days`` before the index date are counted per event id, the
counts are indexed, scaled by their per-feature maximum and written as
one ``label idx:value ...`` line per patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehrflow.functions.columns import sparse_pair_text, unit_uniform
from ehrflow.operators.cohorts import join_parts, join_patients
from ehrflow.sources.tables import tasks_for

INDEXED_COLUMNS = ["patient_id", "event_id", "value", "label", "time_difference"]


def index_dates(events: DataFrame, outcomes: DataFrame, gap_days: int = 30) -> DataFrame:
    """One row per patient with events: index date and label.

    Deceased patients (label 1) are indexed ``gap_days`` before death, living
    ones (label 0) at their last dated event.
    """
    last = events.groupBy("patient_id").agg(F.max("event_date").alias("last_date"))
    dead = outcomes.select("patient_id", F.date_sub("death_date", gap_days).alias("death_index"), F.lit(1).alias("dead"))
    return last.join(dead, "patient_id", "left").select(
        "patient_id",
        F.when(F.col("dead").isNotNull(), F.col("death_index")).otherwise(F.col("last_date")).alias("index_date"),
        F.coalesce("dead", F.lit(0)).cast("int").alias("label"),
    )


def indexed_events(events: DataFrame, index: DataFrame) -> DataFrame:
    """Every event with its patient's label and the days from it to the index date."""
    return join_patients(events, index).select(
        "patient_id", "event_id", "value", "label", F.datediff("index_date", "event_date").alias("time_difference")
    )


def indexed_parts(events: DataFrame, index: DataFrame) -> DataFrame:
    """As ``indexed_events``, with all rows of a patient's event id in one ``part``, for counting them where they are."""
    tasks = tasks_for(events.sparkSession, events.count())
    return join_parts(events, index, ("event_id",), tasks=tasks).select(
        "patient_id", "part", "event_id", "value", "label", F.datediff("index_date", "event_date").alias("time_difference")
    )


def index_dead_events(events: DataFrame, outcomes: DataFrame, gap_days: int = 30) -> DataFrame:
    """Events of deceased patients with days to the index date (death minus ``gap_days``)."""
    index = outcomes.select("patient_id", F.date_sub("death_date", gap_days).alias("index_date"), F.lit(1).alias("label"))
    return indexed_events(events, index)


def index_alive_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events of living patients with days to their last dated event."""
    return indexed_events(events, index_dates(events, outcomes).where("label = 0"))


def observation_window(indexed: DataFrame, window_days: int = 2000) -> DataFrame:
    """Indexed events with a value and 0 <= days to index <= ``window_days``."""
    return indexed.select(*[c for c in indexed.columns if c in (*INDEXED_COLUMNS, "part")]).where(
        F.col("value").isNotNull() & F.col("time_difference").between(0, window_days)
    )


def window_counts(window_rows: DataFrame) -> DataFrame:
    """In-window rows per (patient, event id), with the patient's label: all that the features are made from.

    Rows of ``indexed_parts`` are counted without another shuffle.
    """
    keys = [c for c in ("patient_id", "part", "event_id") if c in window_rows.columns]
    counts = window_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"), F.min("label").alias("label"))
    return counts.select("patient_id", "event_id", "events", "label")


def event_count_features(window_rows: DataFrame) -> DataFrame:
    """Number of in-window rows per (patient, event id)."""
    return window_rows.groupBy("patient_id", "event_id").agg(F.count(F.lit(1)).alias("events"))


def feature_dictionary(window_rows: DataFrame) -> DataFrame:
    """0-based index of each distinct event id in binary string order.

    The global window runs over the vocabulary only, which is bounded by
    the number of distinct event ids, never by the number of events.
    """
    ids = window_rows.select("event_id").distinct()
    return ids.select(
        (F.row_number().over(Window.orderBy("event_id")) - 1).cast("int").alias("idx"), "event_id"
    )


def encode_features(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each event id by its index; the count becomes a double value.

    The dictionary has a row per event id, however many patients there are, so
    it goes to the counts and they stay where they are.
    """
    return counts.join(F.broadcast(dictionary), "event_id").select(
        "patient_id", "idx", F.col("events").cast("double").alias("value")
    )


def feature_maxima(encoded: DataFrame) -> DataFrame:
    return encoded.groupBy("idx").agg(F.max("value").alias("max_value"))


def max_normalize(encoded: DataFrame, maxima: DataFrame | None = None) -> DataFrame:
    """Divide each value by its feature's maximum (over ``maxima``, default all rows)."""
    maxima = feature_maxima(encoded) if maxima is None else maxima
    return encoded.join(F.broadcast(maxima), "idx").select(
        "patient_id", "idx", (F.col("value") / F.col("max_value")).alias("value")
    )


def patient_labels(window_rows: DataFrame) -> DataFrame:
    """Smallest label among each patient's in-window rows."""
    return window_rows.groupBy("patient_id").agg(F.min("label").cast("int").alias("label"))


def svmlight_features(normalized: DataFrame) -> DataFrame:
    """One 'idx:value idx:value ...' text per patient, ascending idx, six decimals.

    A patient's list holds at most one entry per vocabulary id, so the
    per-patient collection is bounded by the vocabulary size.
    """
    pairs = F.array_sort(F.collect_list(F.struct("idx", "value")))
    return normalized.groupBy("patient_id").agg(pairs.alias("pairs")).select(
        "patient_id",
        F.array_join(F.transform("pairs", lambda p: sparse_pair_text(p["idx"], p["value"])), " ").alias("features"),
    )


def labeled_samples(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join feature text to labels; ``line`` is 'label features'."""
    return features.join(labels, "patient_id").select(
        "patient_id",
        "label",
        "features",
        F.concat_ws(" ", F.col("label").cast("string"), F.col("features")).alias("line"),
    )


def split_draw(seed: int = 6505) -> Column:
    """A per-patient draw in [0, 1) from md5('seed:patient_id')."""
    return unit_uniform(F.lit(str(seed)), F.col("patient_id"))


def split_name(draw: Column, test_fraction: float = 0.2) -> Column:
    return F.when(draw <= test_fraction, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(patients: DataFrame, seed: int = 6505, test_fraction: float = 0.2) -> DataFrame:
    """Every patient's draw and split: 'test' when the draw is at most ``test_fraction``."""
    return patients.select("patient_id", split_draw(seed).alias("u")).withColumn("split", split_name(F.col("u"), test_fraction))
