"""Questions asked of the cohorts once they are built: comorbidity, treatment, matching, survival."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ehrflow.functions import codesets
from ehrflow.functions.columns import parse_iso_instant
from ehrflow.session import ensure_checkpoint_dir
from ehrflow.sources.tables import tasks_for, written

DAY_SECONDS = 86400


def lab_features_latest(labs: DataFrame) -> DataFrame:
    """Mean and latest value of each member's tests.

    The latest value is the largest of those at the latest readable time;
    results without one count in the mean only.
    """
    dated = F.when(F.col("result_ts").isNotNull(), F.struct("result_ts", "value"))
    last = labs.groupBy("member_id", "test").agg(F.avg("value").alias("mean_value"), F.max(dated).alias("last"))
    return last.select(
        "member_id", "test", "mean_value", F.col("last.value").alias("latest_value"), F.col("last.result_ts").alias("latest_ts")
    )


def comorbidity_pairs(diagnoses: DataFrame) -> DataFrame:
    """Pairs of codes that members have together, and how much more often than by chance.

    Each member contributes the pairs of its distinct codes; counts are
    combined before they are shuffled, so a common pair is no hot group.
    Members and pairs are dealt into parts by the number of pairs, which
    bounds the pairs that a task counts even where most of them are rare.
    """
    codes = diagnoses.select("member_id", "code").distinct()
    sets = written(codes.groupBy("member_id").agg(F.array_sort(F.collect_list("code")).alias("codes")), "member-codes")
    sizes = sets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    n = F.size("codes").cast("bigint")
    total, found = sets.agg(F.count("member_id"), F.sum(n * (n - 1) / 2)).first()
    tasks = tasks_for(sets.sparkSession, found or 0)
    dealt = sets.select(F.pmod(F.xxhash64("member_id"), F.lit(tasks)).alias("part"), "codes").repartition(tasks, "part")
    firsts = dealt.select("part", F.posexplode("codes").alias("at", "code1"), "codes")
    pairs = firsts.select("part", "code1", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("code2"))
    counted = pairs.groupBy("part", "code1", "code2").agg(F.count(F.lit(1)).alias("patients"))
    counts = counted.repartition(tasks, "code1", "code2").groupBy("code1", "code2").agg(F.sum("patients").alias("patients"))
    one = sizes.select(F.col("code").alias("code1"), F.col("n").alias("n1"))
    two = sizes.select(F.col("code").alias("code2"), F.col("n").alias("n2"))
    lift = F.col("patients") * F.lit(float(total)) / (F.col("n1").cast("double") * F.col("n2"))
    return counts.join(one, "code1").join(two, "code2").select("code1", "code2", "patients", lift.alias("lift"))


def treatment_response(
    medications: DataFrame, labs: DataFrame, drugs=codesets.T2_DRUGS, tests=("hba1c", "hemoglobin a1c"), wait_days: int = 90
) -> DataFrame:
    """Change of a lab value from before members start a drug to ``wait_days`` and more after."""
    starts = (
        medications.where(F.col("order_ts").isNotNull() & F.col("drug").isin(list(drugs)))
        .groupBy("member_id", "drug").agg(F.min("order_ts").alias("start"))
    )
    results = labs.where(F.col("result_ts").isNotNull() & F.col("test").isin(list(tests))).select("member_id", "result_ts", "value")
    seconds = F.unix_micros("result_ts") - F.unix_micros("start")
    before = F.max(F.when(seconds <= 0, F.struct("result_ts", "value")))
    # Of results at one instant the largest counts, so the value is negated where the smallest struct is taken.
    after = F.min(F.when(seconds >= wait_days * DAY_SECONDS * 1_000_000, F.struct("result_ts", (-F.col("value")).alias("negated"))))
    members = starts.join(results, "member_id").groupBy("member_id", "drug").agg(
        before["value"].alias("before"), (-after["negated"]).alias("after")
    )
    return members.where("before is not null and after is not null").groupBy("drug").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("before").alias("avg_before"),
        F.avg("after").alias("avg_after"),
        F.avg(F.col("after") - F.col("before")).alias("avg_change"),
    )


def matched_controls(cases: DataFrame, controls: DataFrame, patients: DataFrame, most_days: int = 365, k: int = 5) -> DataFrame:
    """The ``k`` controls of the same sex closest in birth date to each case.

    People are counted per sex and birth date, so a case only meets the
    dates near its own, and of each date no more than ``k`` controls: ties go
    to the smaller id.
    """
    valid = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    born = F.when(F.col("dob").rlike(valid), F.to_date(F.try_to_timestamp("dob", F.lit("yyyy-MM-dd HH:mm:ss"))))
    people = patients.select(
        F.col("subject_id").cast("string").alias("member_id"), "subject_id", "sex", born.alias("born")
    ).where("sex is not null and born is not null")
    by_day = Window.partitionBy("sex", "born").orderBy("subject_id")
    pool = (
        people.join(controls.select("member_id").distinct(), "member_id", "left_semi")
        .withColumn("place", F.row_number().over(by_day)).where(F.col("place") <= k)
        .select("sex", F.col("born").alias("control_born"), F.col("subject_id").alias("control_id"))
    )
    # Periods of most_days days: a fitting control lies in the case's own or a neighbouring one.
    period = lambda c: F.floor(F.datediff(c, F.lit("1900-01-01").cast("date")) / most_days)
    asked = people.join(cases.select("member_id").distinct(), "member_id", "left_semi").select(
        F.col("subject_id").alias("case_id"), "sex", "born", F.explode(F.array(*[period(F.col("born")) + i for i in (-1, 0, 1)])).alias("period")
    )
    days = F.abs(F.datediff("born", "control_born"))
    order = Window.partitionBy("case_id").orderBy("days_apart", "control_id")
    return (
        asked.join(pool.withColumn("period", period(F.col("control_born"))), ["sex", "period"])
        .select("case_id", "control_id", days.cast("int").alias("days_apart")).where(F.col("days_apart") <= most_days)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("case_id", F.col("rank").cast("int").alias("rank"), "control_id", "days_apart")
    )


def phenotype_survival(labels: DataFrame, events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by phenotype label, in days from the first record."""
    spans = events.groupBy(F.col("patient_id").alias("member_id")).agg(F.min("event_date").alias("entry"), F.max("event_date").alias("last"))
    deaths = outcomes.select(F.col("patient_id").alias("member_id"), "death_date", F.lit(1).alias("died"))
    day = F.datediff(F.when(F.col("died") == 1, F.col("death_date")).otherwise(F.col("last")), F.col("entry"))
    members = labels.join(spans, "member_id").join(deaths, "member_id", "left").select(
        "label", day.alias("day"), F.coalesce("died", F.lit(0)).alias("died")
    ).where("day >= 0")
    # One row per label and day, bounded by the days of the records.
    ends = members.groupBy("label", "day").agg(F.count(F.lit(1)).alias("ended"), F.sum("died").cast("bigint").alias("deaths"))
    later = Window.partitionBy("label").orderBy(F.desc("day"))
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(later)).where("deaths > 0")
    earlier = Window.partitionBy("label").orderBy("day")
    kept = F.aggregate(
        F.collect_list(1 - F.col("deaths") / F.col("at_risk")).over(earlier), F.lit(1.0), lambda product, share: product * share
    )
    return at_risk.select("label", "day", "at_risk", "deaths", kept.alias("survival"))


def cohort_report_by_year(events: DataFrame, outcomes: DataFrame, gap_days: int = 30) -> DataFrame:
    """Cohort statistics by the calendar year of each patient's index date."""
    per_patient = events.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("encounters"),
        F.datediff(F.max("event_date"), F.min("event_date")).alias("days"),
        F.max("event_date").alias("last_date"),
    )
    dead = outcomes.select("patient_id", "death_date", F.lit(True).alias("dead"))
    index = F.when(F.col("dead"), F.date_sub("death_date", gap_days)).otherwise(F.col("last_date"))
    rows = per_patient.join(dead, "patient_id", "left").select(
        F.when(F.col("dead"), F.lit("dead")).otherwise(F.lit("alive")).alias("cohort"), F.year(index).alias("index_year"), "events", "encounters", "days"
    )
    measures = [f(c).alias(f"{name}_{c}") for c in ("events", "encounters") for name, f in (("avg", F.avg), ("min", F.min), ("max", F.max))]
    return rows.groupBy("cohort", "index_year").agg(
        F.count(F.lit(1)).alias("patients"),
        *measures,
        F.avg("days").alias("avg_days"),
        F.percentile("days", F.lit(0.5)).alias("median_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def encounter_gaps(encounters: DataFrame, outcomes: DataFrame, as_of=None) -> DataFrame:
    """Living members whose last visit lies further back than their usual interval between visits.

    A visit is a day with an encounter.  Days are made distinct before they
    are put in order, so a member has no more rows there than days.
    """
    visits = encounters.select("member_id", F.to_date(parse_iso_instant("encounter_datetime")).alias("day")).where("day is not null").distinct()
    today = F.lit(as_of if as_of is not None else visits.agg(F.max("day")).first()[0]).cast("date")
    since = F.datediff("day", F.lag("day").over(Window.partitionBy("member_id").orderBy("day")))
    members = visits.where(F.col("day") <= today).select("member_id", "day", since.alias("since")).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("visits"), F.max("day").alias("last_visit"), F.percentile("since", F.lit(0.5)).alias("usual_days")
    )
    late = members.withColumn("days_since", F.datediff(today, "last_visit")).where((F.col("visits") >= 2) & (F.col("days_since") > F.col("usual_days")))
    return late.join(outcomes.select(F.col("patient_id").alias("member_id")), "member_id", "left_anti")


def drug_side_effect_signals(medications: DataFrame, diagnoses: DataFrame, max_days: int = 365) -> DataFrame:
    """How many members first had a diagnosis after, and how many before, they first took a drug.

    Only the first order of a drug and the first diagnosis of a code count, so
    members meet as many rows as they have distinct drugs and codes.
    """
    orders = medications.where("drug is not null").groupBy("member_id", "drug").agg(F.min("order_ts").alias("order_ts")).where("order_ts is not null")
    found = diagnoses.groupBy("member_id", "code").agg(F.min("dx_ts").alias("dx_ts")).where("dx_ts is not null")
    micros = F.unix_micros("dx_ts") - F.unix_micros("order_ts")
    near = (micros != 0) & (F.abs(micros) <= max_days * DAY_SECONDS * 1_000_000)
    counts = orders.join(found, "member_id").where(near).groupBy("drug", "code").agg(
        F.count_if(micros > 0).alias("after"), F.count_if(micros < 0).alias("before")
    )
    return counts.withColumn("ratio", F.when(F.col("before") > 0, F.col("after") / F.col("before")))


def care_pathways(diagnoses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Orders of diagnoses, two and more, that at least ``min_share`` of all members go through.

    Pathways grow by one code at a time.  A member stays with a pathway as
    the time of its last step, and meets only the frequent codes that it has
    later; a longer pathway can be frequent only if the part before its last
    step is, and the part after its first.
    """
    ensure_checkpoint_dir(diagnoses.sparkSession)
    firsts = diagnoses.where("dx_ts is not null").groupBy("member_id", "code").agg(F.min("dx_ts").alias("at"))
    members = firsts.select("member_id").distinct().count()
    enough = F.col("patients") >= F.lit(min_share) * members - 1e-9 * members
    common = firsts.groupBy("code").agg(F.count(F.lit(1)).alias("patients")).where(enough).select("code")
    steps = firsts.join(common, "code", "left_semi").select("member_id", F.col("code").alias("next"), F.col("at").alias("next_at")).checkpoint()
    held = steps.select("member_id", F.array("next").alias("pathway"), F.col("next_at").alias("at"))
    known, found = None, []
    while True:
        longer = held.join(steps, "member_id").where(F.col("next_at") > F.col("at"))
        if known is not None:
            # What follows the first step must be frequent too.
            tail = known.select(F.col("pathway").alias("tail"))
            longer = longer.withColumn("tail", F.concat(F.expr("slice(pathway, 2, size(pathway) - 1)"), F.array("next"))).join(tail, "tail", "left_semi")
        longer = longer.select("member_id", F.concat("pathway", F.array("next")).alias("pathway"), F.col("next_at").alias("at"))
        known = longer.groupBy("pathway").agg(F.count(F.lit(1)).alias("patients")).where(enough).checkpoint()
        found.append(known)
        if known.isEmpty():
            return reduce(DataFrame.unionByName, found).withColumn("share", F.col("patients") / F.lit(float(members)))
        held = longer.join(known.select("pathway"), "pathway", "left_semi").checkpoint()
