"""Linear models stored as a table of (model_id, idx, weight)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

MODEL_SCHEMA = StructType(
    [
        StructField("model_id", IntegerType(), False),
        StructField("idx", IntegerType(), False),
        StructField("weight", DoubleType(), False),
    ]
)


def save_models(weights: DataFrame, path: str) -> None:
    """Persist one model or an ensemble; one row per (model, feature)."""
    weights.select("model_id", "idx", "weight").write.mode("errorifexists").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)
