"""ROC points and area under the curve for scored, labelled samples.

Counts are taken per distinct score, then turned into running totals in
descending score order.  The running total is a two-level prefix sum:
scores are cut into quantile buckets, bucket totals (one row per bucket)
give each bucket's offset, and a window inside each bucket finishes the
sum.  No step orders all scores in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

ROC_SCHEMA = StructType(
    [StructField("threshold", DoubleType()), StructField("fpr", DoubleType()), StructField("tpr", DoubleType())]
)


def score_counts(scored: DataFrame, label_col: str = "label", score_col: str = "probability") -> DataFrame:
    """(score, pos, neg) per distinct non-null score."""
    return (
        scored.where(F.col(score_col).isNotNull())
        .groupBy(F.col(score_col).alias("score"))
        .agg(
            F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("long").alias("neg"),
        )
    )


def descending_running_totals(counts: DataFrame, buckets: int = 64) -> DataFrame:
    """Add cum_pos and cum_neg: totals over all scores >= this score."""
    cuts = counts.approxQuantile("score", [i / buckets for i in range(1, buckets)], 0.001)
    splits = sorted(set(cuts))
    splits = [float("-inf")] + [s for s in splits if s not in (float("-inf"), float("inf"))] + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bucket", handleInvalid="keep").transform(counts)
    totals = bucketed.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    # Offset of a bucket = totals of all buckets holding higher scores (one row per bucket).
    later = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bpos").over(later), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("bneg").over(later), F.lit(0)).alias("oneg"),
    )
    inside = Window.partitionBy("bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.join(F.broadcast(offsets), "bucket")
        .select(
            "score",
            "pos",
            "neg",
            (F.sum("pos").over(inside) + F.col("opos")).alias("cum_pos"),
            (F.sum("neg").over(inside) + F.col("oneg")).alias("cum_neg"),
        )
    )


def class_totals(counts: DataFrame) -> tuple[int, int]:
    row = counts.agg(F.sum("pos"), F.sum("neg")).first()
    return int(row[0] or 0), int(row[1] or 0)


def roc_curve(scored: DataFrame, label_col: str = "label", score_col: str = "probability") -> DataFrame:
    """(threshold, fpr, tpr): the origin, then one point per distinct score."""
    spark = scored.sparkSession
    counts = score_counts(scored, label_col, score_col)
    positives, negatives = class_totals(counts)
    if positives == 0 or negatives == 0:
        return spark.createDataFrame([], ROC_SCHEMA)
    running = descending_running_totals(counts)
    points = running.select(
        F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.lit(float(negatives))).alias("fpr"),
        (F.col("cum_pos") / F.lit(float(positives))).alias("tpr"),
    )
    origin = spark.createDataFrame([(None, 0.0, 0.0)], ROC_SCHEMA)
    return origin.unionByName(points)


def roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "probability") -> DataFrame:
    """Trapezoid area under the ROC points, computed as the rank statistic.

    Each distinct score t adds neg_t * (positives above t + pos_t / 2);
    the sum over P * N equals the trapezoid area in ascending fpr order.
    """
    spark = scored.sparkSession
    schema = StructType(
        [StructField("positives", LongType()), StructField("negatives", LongType()), StructField("auc", DoubleType())]
    )
    counts = score_counts(scored, label_col, score_col)
    positives, negatives = class_totals(counts)
    if positives == 0 or negatives == 0:
        return spark.createDataFrame([(positives, negatives, None)], schema)
    running = descending_running_totals(counts)
    area = running.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / F.lit(2.0))).alias("a")
    ).first()["a"]
    return spark.createDataFrame([(positives, negatives, float(area) / (positives * negatives))], schema)
