"""Rule-based type 2 diabetes phenotyping over raw extracts.

Each rule is a per-member flag computed by one conditional aggregation,
instead of chains of intersections and set differences: one shuffle per
source instead of one per set operation.  A member missing from a source
has every flag of that source false, never unknown.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrflow.functions import codesets
from ehrflow.functions.columns import clean_decimal, parse_iso_instant


def load_medication_orders(orders: DataFrame) -> DataFrame:
    """Typed medication records: parsed order instant, lower-cased (untrimmed) drug."""
    return orders.select(
        "member_id",
        parse_iso_instant("order_date").alias("order_ts"),
        F.lower("drug_name").alias("drug"),
    )


def split_lab_results(labs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable results, dropped rows with a reason) from raw lab results."""
    value = clean_decimal("numeric_result")
    typed = labs.select(
        "member_id",
        parse_iso_instant("date_resulted").alias("result_ts"),
        F.lower("result_name").alias("test"),
        value.alias("value"),
        "numeric_result",
    )
    reason = (
        F.when(F.col("numeric_result").isNull(), F.lit("null result"))
        .when(F.trim(F.regexp_replace("numeric_result", ",", "")) == "", F.lit("empty result"))
        .otherwise(F.lit("not a finite number"))
    )
    kept = typed.where(F.col("value").isNotNull()).drop("numeric_result")
    dropped = typed.where(F.col("value").isNull()).withColumn("reason", reason).drop("value")
    return kept, dropped


def load_lab_results(labs: DataFrame) -> DataFrame:
    return split_lab_results(labs)[0]


def encounter_diagnoses(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Diagnosis codes joined to their encounter's member and parsed time."""
    enc = encounters.select("encounter_id", "member_id", parse_iso_instant("encounter_datetime").alias("dx_ts"))
    return encounter_dx.join(enc, "encounter_id").select("member_id", "dx_ts", "code")


def load_code_filters(filters: DataFrame) -> DataFrame:
    """Distinct (list_name, lower-cased entry) pairs; blanks are kept."""
    return filters.select("list_name", F.lower("entry").alias("entry")).distinct()


def _set_name(col, names_and_members):
    expr = None
    for name, members in names_and_members:
        cond = col.isin(members)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def code_set_patients(diagnoses: DataFrame, medications: DataFrame, sets: dict | None = None) -> DataFrame:
    """Records per member in each named diagnosis or drug set (exact matches)."""
    sets = sets or codesets.DIABETES_SETS
    dx_sets = [(n, m) for n, m in sets.items() if n.endswith("_dx")]
    drug_sets = [(n, m) for n, m in sets.items() if n.endswith("_drug")]
    dx = diagnoses.select("member_id", _set_name(F.col("code"), dx_sets).alias("set_name"))
    meds = medications.select("member_id", _set_name(F.col("drug"), drug_sets).alias("set_name"))
    return (
        dx.unionByName(meds)
        .where(F.col("set_name").isNotNull())
        .groupBy("member_id", "set_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def first_exposure_order(
    medications: DataFrame, t1_drugs=codesets.T1_DRUGS, t2_drugs=codesets.T2_DRUGS
) -> DataFrame:
    """Members whose first type 2 drug came no later than their first insulin-type drug."""
    dated = medications.where(F.col("order_ts").isNotNull() & F.col("drug").isin(list(t1_drugs) + list(t2_drugs)))
    firsts = dated.groupBy("member_id").agg(
        F.min(F.when(F.col("drug").isin(list(t2_drugs)), F.col("order_ts"))).alias("first_t2"),
        F.min(F.when(F.col("drug").isin(list(t1_drugs)), F.col("order_ts"))).alias("first_t1"),
    )
    return firsts.where(F.col("first_t2") <= F.col("first_t1"))


def phenotype_cases(code_sets: DataFrame, first_exposure: DataFrame) -> DataFrame:
    """Cases: a type 2 code, no type 1 code; path A no insulin, B no type 2 drug, C type 2 drug first."""
    flags = code_sets.groupBy("member_id").agg(
        *[F.bool_or(F.col("set_name") == n).alias(n) for n in ("t1_dx", "t2_dx", "t1_drug", "t2_drug")]
    )
    ordered = first_exposure.select("member_id", F.lit(True).alias("t2_first"))
    path = (
        F.when(~F.col("t1_drug"), F.lit("A"))
        .when(~F.col("t2_drug"), F.lit("B"))
        .when(F.coalesce(F.col("t2_first"), F.lit(False)), F.lit("C"))
    )
    return (
        flags.where(F.col("t2_dx") & ~F.col("t1_dx"))
        .join(ordered, "member_id", "left")
        .select("member_id", path.alias("path"))
        .where(F.col("path").isNotNull())
    )


def glucose_tested(labs: DataFrame) -> DataFrame:
    return labs.where(F.col("test").contains(codesets.GLUCOSE_TEST_SUBSTRING)).select("member_id").distinct()


def abnormal_lab_predicate(rules=codesets.ABNORMAL_LAB_RULES):
    """One predicate over (test, value) from (test, threshold, inclusive) rules."""
    terms = [
        (F.col("test") == name) & ((F.col("value") >= limit) if inclusive else (F.col("value") > limit))
        for name, limit, inclusive in rules
    ]
    return reduce(lambda a, b: a | b, terms)


def abnormal_labs(labs: DataFrame, rules=codesets.ABNORMAL_LAB_RULES) -> DataFrame:
    return labs.where(abnormal_lab_predicate(rules)).select("member_id").distinct()


def related_predicate():
    return F.col("code").isin(codesets.RELATED_DX) | F.col("code").contains(codesets.RELATED_DX_SUBSTRING)


def related_diagnoses(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.where(related_predicate()).select("member_id").distinct()


def phenotype_controls(tested: DataFrame, abnormal: DataFrame, related: DataFrame) -> DataFrame:
    return tested.join(abnormal, "member_id", "left_anti").join(related, "member_id", "left_anti")


def member_flags(diagnoses: DataFrame, medications: DataFrame, labs: DataFrame, sets: dict | None = None) -> DataFrame:
    """What the phenotype rules ask of every member in the three sources, one row each.

    Every source is read once: its rows turn into flags, and one aggregation
    over all of them combines the flags of a member before they are shuffled.
    """
    sets = sets or codesets.DIABETES_SETS
    seen = lambda column, name: F.col(column).isin(sets[name]).alias(name)
    first = lambda name: F.when(F.col("drug").isin(sets[name]), F.col("order_ts")).alias(f"first_{name}")
    rows = diagnoses.select("member_id", seen("code", "t1_dx"), seen("code", "t2_dx"), related_predicate().alias("related"))
    rows = rows.unionByName(
        medications.select("member_id", seen("drug", "t1_drug"), seen("drug", "t2_drug"), first("t1_drug"), first("t2_drug")), allowMissingColumns=True
    ).unionByName(
        labs.select("member_id", F.col("test").contains(codesets.GLUCOSE_TEST_SUBSTRING).alias("tested"), abnormal_lab_predicate().alias("abnormal")),
        allowMissingColumns=True,
    )
    flags = ("t1_dx", "t2_dx", "t1_drug", "t2_drug", "related", "tested", "abnormal")
    return rows.groupBy("member_id").agg(
        *[F.coalesce(F.bool_or(f), F.lit(False)).alias(f) for f in flags], *[F.min(f"first_{d}").alias(f"first_{d}") for d in ("t1_drug", "t2_drug")]
    )


def phenotype_labels(flags: DataFrame) -> DataFrame:
    """1 case, 2 control, 3 anyone else, by the rules of ``phenotype_cases`` and ``phenotype_controls``."""
    t2_first = F.coalesce(F.col("first_t2_drug") <= F.col("first_t1_drug"), F.lit(False))
    case = F.col("t2_dx") & ~F.col("t1_dx") & (~F.col("t1_drug") | ~F.col("t2_drug") | t2_first)
    control = F.col("tested") & ~F.col("abnormal") & ~F.col("related")
    return flags.select("member_id", F.when(case, 1).when(control, 2).otherwise(3).cast("int").alias("label"))
