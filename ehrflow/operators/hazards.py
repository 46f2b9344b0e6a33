"""Proportional-hazards regression: how features change the risk of death at any time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrflow.operators.fitting import fine_enough, minimise, sparse_entries
from ehrflow.operators.sums import collected, summed_rows
from ehrflow.session import ensure_checkpoint_dir


def follow_up(events: DataFrame, outcomes: DataFrame, start_days: int = 365) -> DataFrame:
    """Per patient the days observed after the first ``start_days`` of its record, whether it died, and its earlier event ids.

    Patients without a day after the start are left out.  Events are reduced
    to the first date of each id before they meet their patient.
    """
    firsts = events.groupBy("patient_id", "event_id").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    records = firsts.groupBy("patient_id").agg(
        F.min("first").alias("begin"), F.max("last").alias("end"), F.collect_list(F.struct("event_id", "first")).alias("events")
    )
    dead = outcomes.select("patient_id", "death_date", F.lit(True).alias("dead"))
    start = F.date_add("begin", start_days)
    end = F.when(F.col("dead"), F.col("death_date")).otherwise(F.col("end"))
    before = F.transform(F.filter("events", lambda e: e["first"] < start), lambda e: e["event_id"])
    return (
        records.join(dead, "patient_id", "left")
        .select("patient_id", F.datediff(end, start).alias("days"), F.coalesce("dead", F.lit(False)).alias("died"), before.alias("event_ids"))
        .where("days > 0")
    )


def indexed(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(event ids with an index and their number of patients, people with the indices of theirs)."""
    # Everyone has an event before the start, namely the first.
    entries = people.select("patient_id", "days", "died", F.explode("event_ids").alias("event_id"))
    ids = entries.groupBy("event_id").agg(F.count(F.lit(1)).alias("patients"))
    ids = ids.withColumn("idx", (F.row_number().over(Window.orderBy("event_id")) - 1).cast("int"))
    rows = entries.join(ids, "event_id").groupBy("patient_id", "days", "died").agg(F.collect_list("idx").alias("indices"))
    return ids, rows.select("days", "died", "indices", F.transform("indices", lambda i: F.lit(1.0)).alias("values"))


def fit_hazards(rows: DataFrame, n_features: int, mu: float = 0.005) -> np.ndarray | None:
    """Weights of a Cox model, with all who are still observed on a day of death at risk that day; None without deaths.

    They minimise the mean over the deaths of the negative log partial
    likelihood plus ``mu`` times the squared sum of weights.  Each step takes
    two passes: the first adds up everyone's hazard by day, from which the
    driver gets the sums at risk, one number a day; the second adds up the
    gradient.
    """
    days = {r["days"]: r["deaths"] for r in rows.groupBy("days").agg(F.count_if("died").alias("deaths")).collect()}
    deaths = np.zeros(max(days, default=0) + 1)
    deaths[list(days)] = list(days.values())
    if not (total := deaths.sum()):
        return None

    def holders(batch: pa.RecordBatch) -> np.ndarray:
        at, idx, _ = sparse_entries(batch)
        died = batch.column("died").to_numpy(zero_copy_only=False).astype(np.float64)
        return np.stack([np.bincount(idx, minlength=n_features), np.bincount(idx, died[at], n_features)])

    having, died_with = collected(summed_rows(rows, holders))

    def hazard(batch: pa.RecordBatch, w: np.ndarray) -> np.ndarray:
        at, idx, x = sparse_entries(batch)
        return np.exp(np.bincount(at, w[idx] * x, batch.num_rows))

    def evaluate(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w, some = weights[0], deaths > 0
        by_day = collected(summed_rows(rows, lambda b: np.bincount(b.column("days").to_numpy(), hazard(b, w), len(deaths))[None, :]))[0]
        at_risk = np.cumsum(by_day[::-1])[::-1]
        if not np.isfinite(at_risk[0]):  # a step much too long
            return np.array([np.inf]), np.zeros_like(weights)
        value = (deaths[some] @ np.log(at_risk[some]) - died_with @ w) / total + mu * (w @ w)
        share = np.zeros(len(deaths))
        share[some] = deaths[some] / at_risk[some]
        share = np.cumsum(share)

        def pull(batch: pa.RecordBatch) -> np.ndarray:
            at, idx, x = sparse_entries(batch)
            return np.bincount(idx, (hazard(batch, w) * share[batch.column("days").to_numpy()])[at] * x, n_features)[None, :]

        return np.array([value]), ((collected(summed_rows(rows, pull))[0] - died_with) / total + 2 * mu * w)[None, :]

    part = having / (having.max() + 1)
    return minimise(evaluate, (part * (1 - part) + 2 * mu)[None, :], fine_enough(mu))[0]


def death_hazard_ratios(events: DataFrame, outcomes: DataFrame, start_days: int = 365, mu: float = 0.005) -> DataFrame:
    """Per event id of the first ``start_days`` of a record its patients and the factor it puts on the hazard of death afterwards."""
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    ids, rows = indexed(follow_up(events, outcomes, start_days).checkpoint())
    ids, rows = ids.checkpoint(), rows.checkpoint()
    weights = fit_hazards(rows, ids.count(), mu)
    ratios = [] if weights is None else [(i, float(np.exp(w))) for i, w in enumerate(weights)]
    return ids.join(spark.createDataFrame(ratios, "idx int, hazard_ratio double"), "idx").select("event_id", "patients", "hazard_ratio")
