"""Continuous ingest of the event log and merging of death reports.

``ingest_clinical_events`` is a plain streaming plan: schema on read,
validation, ``dropDuplicates`` over a 128-bit print of all five columns
(the state store keeps prints, not rows) and file sinks, whose commit
protocol appends each batch exactly once; no watermark, so late rows are
never dropped.  ``merge_death_reports``, ``watch_lab_results`` and
``follow_episodes`` upsert each micro-batch into a versioned table through ``foreachBatch`` and a
commit log.  The table lies in parts by a hash of its key, and a batch
rewrites only the parts that hold its keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ehrflow import schemas
from ehrflow.operators.cohorts import death_outcomes, valid_event_flag
from ehrflow.operators.phenotype import abnormal_lab_predicate, load_lab_results
from ehrflow.streaming.commits import CommitLog

ALERT_SCHEMA = "member_id STRING, test STRING, first_ts TIMESTAMP, value DOUBLE"
EPISODE_SCHEMA = "patient_id STRING, days ARRAY<DATE>"
#: Parts of a merged table.
TABLE_PARTS = 16
EVENT_COLUMNS = ["patient_id", "event_id", "event_description", "event_date", "value"]


def file_stream(spark: SparkSession, schema, source: str, glob: str | None, max_files_per_trigger: int | None):
    """A Parquet file stream over folder ``source``, optionally only files matching ``glob``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def row_print() -> dict[str, Column]:
    """Two 64-bit hashes of an event row that tell nulls from empty texts."""
    nulls = [F.col(c).isNull() for c in EVENT_COLUMNS]
    return {f"_print{seed}": F.xxhash64(F.lit(seed), *EVENT_COLUMNS, *nulls) for seed in (1, 2)}


def ingest_clinical_events(
    spark: SparkSession,
    source: str,
    out_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[str, str]:
    """Run the ingest until every available file is processed; returns (events, quarantine) paths.

    Restarting with the same ``out_dir`` resumes from the checkpoints and
    skips batches already committed.
    """
    tagged = valid_event_flag(file_stream(spark, schemas.CLINICAL_EVENTS, source, glob, max_files_per_trigger))
    valid = tagged.where(F.col("reason").isNull()).withColumns(row_print()).dropDuplicates(list(row_print())).select(*EVENT_COLUMNS)
    invalid = tagged.where(F.col("reason").isNotNull())
    events_path, quarantine_path = f"{out_dir}/events", f"{out_dir}/quarantine"
    queries = [
        valid.writeStream.format("parquet")
        .option("path", events_path)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/events")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(),
        invalid.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(),
    ]
    for q in queries:
        q.awaitTermination()
    return events_path, quarantine_path


def committed_parts(log: CommitLog) -> dict[str, str]:
    """The folder of each part of a merged table, as of the last committed batch."""
    latest = log.latest()
    return json.loads(latest["payload"])["parts"] if latest else {}


def read_parts(spark: SparkSession, schema, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_into_parts(
    log: CommitLog, batch_id: int, name: str, key: str, new: DataFrame, schema, combine: Callable[[DataFrame], DataFrame], payload: dict
) -> None:
    """Combine new rows with the parts of the table that hold their keys, and commit those parts anew.

    ``combine`` must keep at least one row of every key.
    """
    part, parts = F.pmod(F.xxhash64(key), F.lit(TABLE_PARTS)), committed_parts(log)
    touched = [str(row["part"]) for row in new.select(part.alias("part")).distinct().collect()]
    current = read_parts(log.spark, schema, [parts[p] for p in touched if p in parts])
    location = log.attempt_dir(name, batch_id)
    combine(current.unionByName(new.select(*current.columns))).withColumn("part", part).write.partitionBy("part").parquet(location)
    log.commit(batch_id, location, payload | {"parts": parts | {p: f"{location}/part={p}" for p in touched}})


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest committed version of the outcomes table."""
    return read_parts(spark, schemas.MORTALITY, list(committed_parts(CommitLog(spark, out_dir)).values()))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reports without a patient, from committed batches only: an interrupted attempt counts once it is repeated."""
    paths = [p["quarantine"] for p in CommitLog(spark, out_dir).payloads()]
    return spark.read.schema(schemas.MORTALITY).parquet(*paths) if paths else spark.createDataFrame([], schemas.MORTALITY)


def merge_death_reports(
    spark: SparkSession,
    source: str,
    out_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Upsert streamed death reports into an outcomes table (earliest death date wins)."""
    log = CommitLog(spark, out_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if log.applied(batch_id):
            return
        quarantine = log.attempt_dir("quarantine", batch_id)
        batch.where(F.col("patient_id").isNull()).write.parquet(quarantine)
        known = batch.where(F.col("patient_id").isNotNull())
        merge_into_parts(log, batch_id, "outcomes", "patient_id", known, schemas.MORTALITY, death_outcomes, {"quarantine": quarantine})

    query = (
        file_stream(spark, schemas.MORTALITY, source, glob, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/merge")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out_dir


def first_alerts(results: DataFrame) -> DataFrame:
    """Per member and test the first abnormal result; without a readable time, the largest one.

    Alerts have the form of results, so alerts and new results merge alike.
    """
    dated = F.when(F.col("first_ts").isNotNull(), F.struct("first_ts", (-F.col("value")).alias("negated")))
    found = results.groupBy("member_id", "test").agg(F.min(dated).alias("first"), F.max("value").alias("largest"))
    return found.select(
        "member_id", "test", F.col("first.first_ts").alias("first_ts"), F.coalesce(-F.col("first.negated"), F.col("largest")).alias("value")
    )


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_parts(spark, ALERT_SCHEMA, list(committed_parts(CommitLog(spark, out_dir)).values()))


def watch_lab_results(
    spark: SparkSession, source: str, out_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Upsert alerts for abnormal results of each arriving batch; a restart goes on after the last committed one."""
    log = CommitLog(spark, out_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if log.applied(batch_id):
            return
        abnormal = load_lab_results(batch).where(abnormal_lab_predicate()).withColumnRenamed("result_ts", "first_ts")
        merge_into_parts(log, batch_id, "alerts", "member_id", abnormal, ALERT_SCHEMA, first_alerts, {})

    query = (
        file_stream(spark, schemas.LAB_RESULTS, source, glob, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/alerts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def episodes(rows: DataFrame, gap_days: int) -> DataFrame:
    """Join the days of care in ``rows`` to episodes whose neighbouring days lie at most ``gap_days`` apart."""
    days = rows.select("patient_id", F.explode("days").alias("day")).distinct()
    in_order = Window.partitionBy("patient_id").orderBy("day")
    opens = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap_days, F.lit(True))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(in_order))
    return numbered.groupBy("patient_id", "episode").agg(F.array_sort(F.collect_list("day")).alias("days")).select("patient_id", "days")


def read_episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The episodes of all committed batches."""
    rows = read_parts(spark, EPISODE_SCHEMA, list(committed_parts(CommitLog(spark, out_dir)).values()))
    return rows.select(
        "patient_id", F.element_at("days", 1).alias("start_date"), F.element_at("days", -1).alias("end_date"), F.size("days").cast("bigint").alias("encounters")
    )


def follow_episodes(
    spark: SparkSession, source: str, out_dir: str, gap_days: int = 30, glob: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Keep the episodes of care up to date with each batch of events, however late they come.

    An episode keeps its distinct days, so a late day can extend it or join it
    to the next; a patient has no more of them than days on record.
    """
    log = CommitLog(spark, out_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if log.applied(batch_id):
            return
        valid = valid_event_flag(batch).where(F.col("reason").isNull()).select("patient_id", "event_date").distinct()
        days = valid.select("patient_id", F.array("event_date").alias("days"))
        merge_into_parts(log, batch_id, "episodes", "patient_id", days, EPISODE_SCHEMA, lambda rows: episodes(rows, gap_days), {})

    query = (
        file_stream(spark, schemas.CLINICAL_EVENTS, source, glob, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/episodes")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
