"""Dimension loads.

Every dimension but the calendar is a Type 1 load: the source batch overwrites
the attributes of known natural ids (NULLs included) while their surrogate keys
stay, new ids get new keys, and ids missing from the source keep their last
values. Each dimension also carries one unknown member with key -1, which fact
rows point at when a lookup fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.columns import EMERGENCY, ENCOUNTER_TYPES, INPATIENT, UNKNOWN_KEY
from carestar.functions.columns import date_key, full_name
from carestar.operators.joins import broadcast_if_small
from carestar.operators.keyed import (assign_surrogate_keys, assign_version_keys,
                                      insert_if_absent, upsert)
from carestar.plans.feeds import scd2_patient_history
from carestar.sources.schemas import HISTORY_WAREHOUSE, WAREHOUSE
from carestar.sources.store import conform

# The calendar covers the encounter window with a year of headroom
# on both sides.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)
UNKNOWN_DATE = dt.date(1900, 1, 1)

# Unknown members: key and natural id -1, these labels, other columns NULL.
UNKNOWN_ROWS = {
    "dim_date": {"date_key": UNKNOWN_KEY, "calendar_date": UNKNOWN_DATE, "year": 1900,
                 "quarter": 1, "month": 1, "month_name": "Unknown", "year_month": "Unknown",
                 "day_of_month": 1, "day_of_week": 1, "day_name": "Unknown",
                 "week_of_year": 1, "is_weekend": False},
    "dim_specialty": {"specialty_key": UNKNOWN_KEY, "specialty_id": UNKNOWN_KEY,
                      "specialty_name": "Unknown", "specialty_code": "UNK"},
    "dim_department": {"department_key": UNKNOWN_KEY, "department_id": UNKNOWN_KEY,
                       "department_name": "Unknown"},
    "dim_patient": {"patient_key": UNKNOWN_KEY, "patient_id": UNKNOWN_KEY, "mrn": "UNKNOWN",
                    "full_name": "Unknown Patient"},
    "dim_provider": {"provider_key": UNKNOWN_KEY, "provider_id": UNKNOWN_KEY,
                     "full_name": "Unknown Provider", "credential": "UNK",
                     "specialty_key": UNKNOWN_KEY, "specialty_name": "Unknown",
                     "department_key": UNKNOWN_KEY, "department_name": "Unknown"},
    "dim_encounter_type": {"encounter_type_key": UNKNOWN_KEY, "type_name": "Unknown",
                           "is_inpatient": False, "is_emergency": False},
    "dim_diagnosis": {"diagnosis_key": UNKNOWN_KEY, "diagnosis_id": UNKNOWN_KEY,
                      "icd10_code": "UNK", "icd10_description": "Unknown Diagnosis"},
    "dim_procedure": {"procedure_key": UNKNOWN_KEY, "procedure_id": UNKNOWN_KEY,
                      "cpt_code": "UNK", "cpt_description": "Unknown Procedure"},
}

# (natural key, surrogate key) of each Type 1 dimension.
DIM_KEYS = {
    "dim_specialty": ("specialty_id", "specialty_key"),
    "dim_department": ("department_id", "department_key"),
    "dim_patient": ("patient_id", "patient_key"),
    "dim_provider": ("provider_id", "provider_key"),
    "dim_encounter_type": ("type_name", "encounter_type_key"),
    "dim_diagnosis": ("diagnosis_id", "diagnosis_key"),
    "dim_procedure": ("procedure_id", "procedure_key"),
}


def unknown_member(spark: SparkSession, table: str) -> DataFrame:
    """The one-row unknown member of a dimension, in its declared schema."""
    spec = WAREHOUSE[table]
    values = UNKNOWN_ROWS[table]
    row = tuple(values.get(c) for c in spec.names)
    return spark.createDataFrame([row], spec.schema)


def unknown_members(spark: SparkSession, wh: dict) -> dict:
    """Every dimension of ``wh`` with exactly one unknown member: the literal
    row is added where it is missing, and an existing one is left as it is."""
    out = dict(wh)
    for table, values in UNKNOWN_ROWS.items():
        if table in wh:
            key = WAREHOUSE[table].key[0]
            out[table] = insert_if_absent(conform(wh[table], WAREHOUSE[table]),
                                          unknown_member(spark, table), key)
    return out


def with_unknown(spark: SparkSession, table: str, real: DataFrame) -> DataFrame:
    """Real members plus exactly one unknown member."""
    spec = WAREHOUSE[table]
    return (conform(real.where(F.col(spec.key[0]) != UNKNOWN_KEY), spec)
            .unionByName(unknown_member(spark, table)))


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END,
             prev: DataFrame | None = None) -> DataFrame:
    """One row per day from start to end, both included, plus the unknown day.

    A reload only adds days the previous calendar lacks.
    """
    d = F.col("d")
    dow = (F.weekday(d) + 1)  # ISO: Monday = 1
    days = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
                    .alias("d"))
            .select(date_key(d).alias("date_key"), d.alias("calendar_date"),
                    F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                    F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
                    F.date_format(d, "yyyy-MM").alias("year_month"),
                    F.dayofmonth(d).alias("day_of_month"), dow.alias("day_of_week"),
                    F.date_format(d, "EEEE").alias("day_name"),
                    F.weekofyear(d).alias("week_of_year"), dow.isin(6, 7).alias("is_weekend")))
    fresh = conform(days, WAREHOUSE["dim_date"]).unionByName(unknown_member(spark, "dim_date"))
    if prev is None:
        return fresh
    return insert_if_absent(conform(prev, WAREHOUSE["dim_date"]), fresh, "date_key")


def type1_dimension(spark: SparkSession, table: str, batch: DataFrame,
                    prev: DataFrame | None) -> DataFrame:
    """Type 1 upsert of a source batch into a dimension, with stable keys.

    ``batch`` holds the natural key and the attribute columns; ``prev`` is the
    previously published dimension, or None on a first load.
    """
    nk, sk = DIM_KEYS[table]
    spec = WAREHOUSE[table]
    prev_real = None
    if prev is not None:
        prev_real = conform(prev, spec).where(F.col(sk) != UNKNOWN_KEY)
    keys = assign_surrogate_keys(prev_real, batch, nk, sk)
    keyed = batch.join(keys.where("is_new").select(nk, sk), nk, "left")
    merged = upsert(prev_real, conform(keyed, spec), nk, keep=(sk,))
    return with_unknown(spark, table, merged)


def dim_specialty(spark, specialties: DataFrame, prev=None) -> DataFrame:
    """Specialty name and code by specialty_id."""
    return type1_dimension(spark, "dim_specialty",
                           specialties.select("specialty_id", "specialty_name", "specialty_code"),
                           prev)


def dim_department(spark, departments: DataFrame, prev=None) -> DataFrame:
    """Department name, floor and capacity by department_id."""
    return type1_dimension(spark, "dim_department",
                           departments.select("department_id", "department_name", "floor",
                                              "capacity"), prev)


def patient_attributes(patients: DataFrame) -> DataFrame:
    """Patient rows as dimension attributes, adding full_name."""
    return patients.select("patient_id", "mrn", "first_name", "last_name",
                           full_name("first_name", "last_name").alias("full_name"),
                           "date_of_birth", "gender")


def dim_patient(spark, patients: DataFrame, prev=None,
                encounters: DataFrame | None = None) -> DataFrame:
    """Patient demographics by patient_id, with full_name.

    With ``encounters``, patients that encounters name but the extract lacks
    get key-only inferred rows (inserted only if absent), so fact rows point at
    a real key from the first load; the rows are filled in by a later upsert
    when the patient's record arrives.
    """
    dim = type1_dimension(spark, "dim_patient", patient_attributes(patients), prev)
    if encounters is None:
        return dim
    spec = WAREHOUSE["dim_patient"]
    known = dim.where(F.col("patient_key") != UNKNOWN_KEY).select("patient_id", "patient_key")
    ids = (encounters.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
           .join(known.select("patient_id"), "patient_id", "left_anti"))
    keys = assign_surrogate_keys(known, ids, "patient_id", "patient_key").where("is_new")
    return dim.unionByName(conform(keys.select("patient_id", "patient_key"), spec))


def dim_patient_history(spark: SparkSession, patients: DataFrame, patient_updates: DataFrame,
                        prev: DataFrame | None = None) -> DataFrame:
    """The patient dimension with a row for each version of a patient.

    A key stands for (patient_id, version) and stays on a reload. Patients that
    the sources no longer hold keep their last published versions.
    """
    spec = HISTORY_WAREHOUSE["dim_patient"]
    versions = scd2_patient_history(patients, patient_updates).withColumn(
        "full_name", full_name("first_name", "last_name"))
    real = None if prev is None else conform(prev, spec).where(F.col("patient_key") != UNKNOWN_KEY)
    keys = assign_version_keys(real, versions, "patient_id", "patient_key")
    rows = conform(versions.join(keys, ["patient_id", "version"]), spec)
    if real is not None:
        rows = rows.unionByName(real.join(patients.select("patient_id").unionByName(
            patient_updates.select("patient_id")), "patient_id", "left_anti"))
    return rows.unionByName(conform(unknown_member(spark, "dim_patient"), spec))


def encounter_types(spark: SparkSession) -> DataFrame:
    """The curated encounter types; declared, never derived from the data."""
    rows = [(t, t == INPATIENT, t == EMERGENCY) for t in ENCOUNTER_TYPES]
    schema = T.StructType([T.StructField("type_name", T.StringType()),
                           T.StructField("is_inpatient", T.BooleanType()),
                           T.StructField("is_emergency", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def dim_encounter_type(spark, prev=None) -> DataFrame:
    """Outpatient, Inpatient and ER with their flags."""
    return type1_dimension(spark, "dim_encounter_type", encounter_types(spark), prev)


def dim_diagnosis(spark, diagnoses: DataFrame, prev=None) -> DataFrame:
    """ICD-10 code and description by diagnosis_id."""
    return type1_dimension(spark, "dim_diagnosis",
                           diagnoses.select("diagnosis_id", "icd10_code", "icd10_description"),
                           prev)


def dim_procedure(spark, procedures: DataFrame, prev=None) -> DataFrame:
    """CPT code and description by procedure_id."""
    return type1_dimension(spark, "dim_procedure",
                           procedures.select("procedure_id", "cpt_code", "cpt_description"),
                           prev)


def provider_attributes(providers: DataFrame, specialty_dim: DataFrame,
                        department_dim: DataFrame) -> DataFrame:
    """Providers flattened with their specialty and home department.

    A NULL or unknown specialty or department gives key -1 and 'Unknown'.
    """
    sp = broadcast_if_small(specialty_dim.where(F.col("specialty_key") != UNKNOWN_KEY)
                            .select("specialty_id", "specialty_key", "specialty_name"))
    dp = broadcast_if_small(department_dim.where(F.col("department_key") != UNKNOWN_KEY)
                            .select("department_id", "department_key", "department_name"))
    return (providers.join(sp, "specialty_id", "left").join(dp, "department_id", "left")
            .select("provider_id", "first_name", "last_name",
                    full_name("first_name", "last_name").alias("full_name"), "credential",
                    F.coalesce("specialty_key", F.lit(UNKNOWN_KEY)).alias("specialty_key"),
                    F.coalesce("specialty_name", F.lit("Unknown")).alias("specialty_name"),
                    F.coalesce("department_key", F.lit(UNKNOWN_KEY)).alias("department_key"),
                    F.coalesce("department_name", F.lit("Unknown")).alias("department_name")))


def dim_provider(spark, providers: DataFrame, specialty_dim: DataFrame,
                 department_dim: DataFrame, prev=None) -> DataFrame:
    """Flattened provider dimension; load dim_specialty and dim_department first."""
    return type1_dimension(spark, "dim_provider",
                           provider_attributes(providers, specialty_dim, department_dim), prev)
