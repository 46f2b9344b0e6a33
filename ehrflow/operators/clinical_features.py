"""Per-patient clinical features in long form, and sparse vectors over a vocabulary.

The long table (member_id, domain, feature, value) is the interchange
format; vectors are built once from it over a sorted (domain, feature)
vocabulary so indices never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Which code_filters list limits which feature domain.
FILTER_LIST_OF_DOMAIN = {"diagnostic": "icd9", "medication": "med", "lab": "lab"}


def diagnosis_features(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.groupBy("member_id", "code").agg(F.count(F.lit(1)).cast("double").alias("value"))


def medication_features(medications: DataFrame) -> DataFrame:
    return (
        medications.where(F.col("drug").isNotNull())
        .groupBy("member_id", "drug")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
    )


def lab_features(labs: DataFrame) -> DataFrame:
    return labs.groupBy("member_id", "test").agg(F.avg("value").alias("value"))


def all_features(dx_features: DataFrame, med_features: DataFrame, lab_features_df: DataFrame) -> DataFrame:
    def tag(df, domain, name):
        return df.select("member_id", F.lit(domain).alias("domain"), F.col(name).alias("feature"), "value")

    return (
        tag(dx_features, "diagnostic", "code")
        .unionByName(tag(med_features, "medication", "drug"))
        .unionByName(tag(lab_features_df, "lab", "test"))
    )


def filtered_features(features: DataFrame, code_filters: DataFrame) -> DataFrame:
    """Keep rows whose lower-cased feature is in the domain's candidate list."""
    list_name = F.create_map(*[F.lit(x) for kv in FILTER_LIST_OF_DOMAIN.items() for x in kv])[F.col("domain")]
    keyed = features.withColumn("_list", list_name).withColumn("_entry", F.lower("feature"))
    lists = code_filters.select(F.col("list_name").alias("_list"), F.col("entry").alias("_entry")).distinct()
    return keyed.join(lists, ["_list", "_entry"], "left_semi").drop("_list", "_entry")


def feature_vocabulary(features: DataFrame) -> DataFrame:
    """Distinct (domain, feature) numbered from 0 in binary string order.

    The global window sees one row per vocabulary entry, never per record.
    """
    vocab = features.select("domain", "feature").distinct()
    return vocab.select(
        (F.row_number().over(Window.orderBy("domain", "feature")) - 1).cast("int").alias("idx"), "domain", "feature"
    )


def sparse_vectors(features: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """One (member_id, size, indices, values) row per member, indices ascending."""
    pairs = features.join(vocabulary, ["domain", "feature"]).groupBy("member_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("p")
    )
    return pairs.select(
        "member_id",
        F.lit(size).cast("int").alias("size"),
        F.transform("p", lambda e: e["idx"]).alias("indices"),
        F.transform("p", lambda e: e["value"]).alias("values"),
    )


def sparse_feature_vectors(features: DataFrame) -> DataFrame:
    vocabulary = feature_vocabulary(features)
    size = vocabulary.count()
    return sparse_vectors(features, vocabulary, size)
