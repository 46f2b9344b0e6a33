"""Declared schemas of the input tables and of the stage outputs.

Every reader applies one of these instead of inferring types, so a
column that changes type upstream fails fast at the scan.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CLINICAL_EVENTS = _schema(
    ("patient_id", StringType()),
    ("event_id", StringType()),
    ("event_description", StringType()),
    ("event_date", DateType()),
    ("value", DoubleType()),
)

MORTALITY = _schema(
    ("patient_id", StringType()),
    ("death_date", DateType()),
    ("label", IntegerType()),
)

ENCOUNTERS = _schema(
    ("encounter_id", StringType()),
    ("member_id", StringType()),
    ("encounter_datetime", StringType()),
)

ENCOUNTER_DX = _schema(("encounter_id", StringType()), ("code", StringType()))

MEDICATION_ORDERS = _schema(
    ("member_id", StringType()),
    ("order_date", StringType()),
    ("drug_name", StringType()),
)

LAB_RESULTS = _schema(
    ("member_id", StringType()),
    ("date_resulted", StringType()),
    ("result_name", StringType()),
    ("numeric_result", StringType()),
)

CODE_FILTERS = _schema(("list_name", StringType()), ("entry", StringType()))

PATIENTS = _schema(
    ("subject_id", LongType()),
    ("sex", StringType()),
    ("dob", StringType()),
    ("dod", StringType()),
)

GRAPH_DIAGNOSES = _schema(
    ("subject_id", LongType()),
    ("date", LongType()),
    ("code", StringType()),
    ("sequence", IntegerType()),
)

GRAPH_LABS = _schema(
    ("subject_id", LongType()),
    ("date", LongType()),
    ("lab_name", StringType()),
    ("value", StringType()),
)

GRAPH_MEDICATIONS = _schema(
    ("subject_id", LongType()),
    ("date", LongType()),
    ("med_name", StringType()),
)

GRAPH_TRANSFERS = _schema(
    ("subject_id", LongType()),
    ("date", LongType()),
    ("domain", StringType()),
    ("concept", StringType()),
)

TABLES = {
    "clinical_events": CLINICAL_EVENTS,
    "mortality": MORTALITY,
    "encounters": ENCOUNTERS,
    "encounter_dx": ENCOUNTER_DX,
    "medication_orders": MEDICATION_ORDERS,
    "lab_results": LAB_RESULTS,
    "code_filters": CODE_FILTERS,
    "patients": PATIENTS,
    "graph_diagnoses": GRAPH_DIAGNOSES,
    "graph_labs": GRAPH_LABS,
    "graph_medications": GRAPH_MEDICATIONS,
    "graph_transfers": GRAPH_TRANSFERS,
}
