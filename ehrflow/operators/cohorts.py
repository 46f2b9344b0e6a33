"""Cohort statistics: how the records of living and deceased patients differ.

A patient is in the 'dead' cohort when it has an outcome row, else in the
'alive' cohort.  Every statistic is aggregated per patient first (a
partial, map-side combined aggregation that a hot patient cannot skew)
and only the small per-patient table is joined to the outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrflow.functions.columns import EVENT_ID_REGEX, event_domain
from ehrflow.sources.tables import tasks_for

#: Parts into which each patient's events are dealt when they meet a per-patient table.
SALTS = 16


def join_parts(events: DataFrame, per_patient: DataFrame, by: tuple[str, ...], how: str = "inner", tasks: int | None = None) -> DataFrame:
    """Join events to a table with one row per patient, each patient's events dealt by the columns ``by`` into numbered parts.

    The result keeps the number as ``part``: grouping by patient, part and
    columns ``by`` then needs no further shuffle.  Only the small table is repeated.
    ``tasks`` sets the number of partitions where the events are too many for one round of tasks.
    """
    dealt = events.withColumn("part", F.pmod(F.xxhash64(*by), F.lit(SALTS)).cast("int"))
    repeated = per_patient.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    if tasks and tasks > events.sparkSession.sparkContext.defaultParallelism:
        dealt, repeated = (t.repartition(tasks, "patient_id", "part") for t in (dealt, repeated))
    return dealt.join(repeated, ["patient_id", "part"], how)


def join_patients(events: DataFrame, per_patient: DataFrame, how: str = "inner") -> DataFrame:
    """Join events to a table with one row per patient, in several parts per patient.

    A patient may hold a large share of all events; dealing them out by event
    and date keeps any one task from getting them all.
    """
    return join_parts(events, per_patient, ("event_id", "event_date"), how).drop("part")


def valid_event_flag(events: DataFrame) -> DataFrame:
    """Tag each event row with ``reason``: null when valid, else why it is not."""
    reason = (
        F.when(F.col("event_id").isNull(), F.lit("null event_id"))
        .when(~F.col("event_id").rlike(EVENT_ID_REGEX), F.lit("malformed event_id"))
        .when(F.col("event_date").isNull(), F.lit("null event_date"))
    )
    return events.withColumn("reason", reason)


def clean_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into (distinct valid rows, quarantined rows with a reason).

    Few events are copies, so they are dealt out before they are compared: a
    task then holds a bounded number of rows instead of all those of an input split.
    """
    tagged = valid_event_flag(events)
    cols = ["patient_id", "event_id", "event_description", "event_date", "value"]
    dealt = tagged.where(F.col("reason").isNull()).select(*cols).repartition(
        tasks_for(events.sparkSession, events.count()), "patient_id", "event_id", "event_date"
    )
    valid = dealt.dropDuplicates(cols)
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def death_outcomes(mortality: DataFrame) -> DataFrame:
    """One outcome row per deceased patient: earliest death date, label 1.

    Reports without a patient are dropped; any report marks the patient
    deceased whatever its label, so re-sent and corrected reports collapse.
    """
    return (
        mortality.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("death_date").alias("death_date"))
        .select("patient_id", "death_date", F.lit(1).cast("int").alias("label"))
    )


def alive_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events of patients without an outcome row (anti join; null-safe unlike NOT IN)."""
    return join_patients(events, outcomes.select("patient_id"), "left_anti").select(
        "patient_id", "event_id", "event_date"
    )


def dead_events(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events of patients with an outcome row (semi join: outcomes never multiply events)."""
    return join_patients(events, outcomes.select("patient_id"), "left_semi").select(
        "patient_id", "event_id", "event_date"
    )


def with_cohort(per_patient: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``cohort`` ('dead' or 'alive') to a table keyed by patient_id."""
    dead = outcomes.select("patient_id", F.lit(True).alias("_dead"))
    return per_patient.join(dead, "patient_id", "left").withColumn(
        "cohort", F.when(F.col("_dead"), F.lit("dead")).otherwise(F.lit("alive"))
    ).drop("_dead")


def patient_summary(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per patient: event rows, distinct dates and record length in days, with its cohort."""
    per_patient = events.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("encounters"),
        F.datediff(F.max("event_date"), F.min("event_date")).alias("days"),
    )
    return with_cohort(per_patient, outcomes)


def event_count_stats(summary: DataFrame) -> DataFrame:
    return summary.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("events").alias("avg_events"),
        F.min("events").alias("min_events"),
        F.max("events").alias("max_events"),
    )


def encounter_count_stats(summary: DataFrame) -> DataFrame:
    return summary.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("encounters").alias("avg_encounters"),
        F.min("encounters").alias("min_encounters"),
        F.max("encounters").alias("max_encounters"),
    )


def record_length_stats(summary: DataFrame) -> DataFrame:
    """Record length statistics with an exact, interpolated median.

    ``percentile`` keeps a value -> count map per group, combined map-side,
    so its state is bounded by the number of distinct lengths (days in the
    covered date range), not by the number of patients.
    """
    return (
        summary.where(F.col("days").isNotNull())
        .groupBy("cohort")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.avg("days").alias("avg_days"),
            F.percentile("days", F.lit(0.5)).alias("median_days"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
        )
    )


def cohort_report(summary: DataFrame) -> DataFrame:
    """All per-cohort statistics in one aggregation over the per-patient summary."""
    return summary.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("events").alias("avg_events"),
        F.min("events").alias("min_events"),
        F.max("events").alias("max_events"),
        F.avg("encounters").alias("avg_encounters"),
        F.min("encounters").alias("min_encounters"),
        F.max("encounters").alias("max_encounters"),
        F.avg("days").alias("avg_days"),
        F.percentile("days", F.lit(0.5)).alias("median_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def record_length_median_approx(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median record length per cohort (rank error about 1/accuracy)."""
    return (
        summary.where(F.col("days").isNotNull())
        .groupBy("cohort")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.percentile_approx("days", F.lit(0.5), F.lit(accuracy)).cast("int").alias("median_days"),
        )
    )


def top_codes(events: DataFrame, outcomes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent event ids per cohort and domain, counting event rows.

    Rows are counted per (patient, event id) before the join to the
    outcomes, so the join sees one row per patient and code.
    """
    per_patient = (
        events.withColumn("domain", event_domain("event_id"))
        .where(F.col("domain").isNotNull())
        .groupBy("patient_id", "domain", "event_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        with_cohort(per_patient, outcomes)
        .groupBy("cohort", "domain", "event_id")
        .agg(F.sum("n").alias("events"))
    )
    w = Window.partitionBy("cohort", "domain").orderBy(F.desc("events"), F.asc("event_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("cohort", "domain", F.col("rank").cast("int"), "event_id", "events")
    )


def event_patients_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate distinct patient count (HyperLogLog++) per event id."""
    return events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("patient_id", rsd).cast("long").alias("patients_est"),
    )
