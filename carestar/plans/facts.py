"""Fact and bridge loads.

The fact has one row per encounter. Every child table is aggregated to one row
per encounter before it is joined, so diagnoses never multiply procedures or
claims; all those joins are on encounter_id, which Spark shuffles once and then
reuses. Dimension lookups are left joins, so no encounter is dropped, and a
failed lookup points at the unknown member (-1).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import (ENCOUNTER_TYPES, INPATIENT, UNKNOWN_KEY,
                                        completed_years, date_key_or_unknown, is_payable,
                                        is_type, ntz, stay_hours, whole_days)
from carestar.operators.asof import join_latest_event, next_event_after
from carestar.operators.joins import broadcast_if_small
from carestar.operators.keyed import assign_surrogate_keys
from carestar.sources.schemas import WAREHOUSE
from carestar.sources.store import conform

READMIT_DAYS = 30


def child_counts(encounters: DataFrame, encounter_diagnoses: DataFrame,
                 encounter_procedures: DataFrame) -> DataFrame:
    """Diagnosis and procedure row counts per encounter, each counted apart."""
    dx = encounter_diagnoses.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("dx_n"))
    px = encounter_procedures.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("px_n"))
    return (encounters.select("encounter_id")
            .join(dx, "encounter_id", "left").join(px, "encounter_id", "left")
            .select("encounter_id",
                    F.coalesce("dx_n", F.lit(0)).cast("smallint").alias("diagnosis_count"),
                    F.coalesce("px_n", F.lit(0)).cast("smallint").alias("procedure_count")))


def claim_totals(billing: DataFrame) -> DataFrame:
    """Payable claims rolled up per encounter_id (no encounter filter)."""
    return (billing.where(is_payable("claim_status") & F.col("encounter_id").isNotNull())
            .groupBy("encounter_id")
            .agg(F.count(F.lit(1)).alias("claim_n"),
                 F.sum("claim_amount").alias("claim_sum"),
                 F.sum("allowed_amount").alias("allowed_sum")))


def money_columns() -> list:
    """claim_count and both totals from claim_totals' columns; 0 when absent."""
    return [F.coalesce("claim_n", F.lit(0)).cast("smallint").alias("claim_count"),
            F.coalesce("claim_sum", F.lit(0)).cast("decimal(14,2)").alias("total_claim_amount"),
            F.coalesce("allowed_sum", F.lit(0)).cast("decimal(14,2)")
            .alias("total_allowed_amount")]


def billing_rollup(encounters: DataFrame, billing: DataFrame) -> DataFrame:
    """Claim count, claimed and allowed totals per encounter over claims whose
    status is neither NULL nor exactly 'Denied'; 0 when there is none."""
    return (encounters.select("encounter_id")
            .join(claim_totals(billing), "encounter_id", "left")
            .select("encounter_id", *money_columns()))


def date_keys(encounters: DataFrame) -> DataFrame:
    """Admission and discharge date keys, -1 for a missing date."""
    return encounters.select("encounter_id",
                             date_key_or_unknown("encounter_date").alias("admit_date_key"),
                             date_key_or_unknown("discharge_date").alias("discharge_date_key"))


def stay_measures(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Length of stay in hours, completed years of age and the inpatient flag."""
    dob = patients.select("patient_id", "date_of_birth")
    return (encounters.join(broadcast_if_small(dob), "patient_id", "left")
            .select("encounter_id",
                    stay_hours("encounter_date", "discharge_date").alias("length_of_stay_hours"),
                    completed_years("date_of_birth", "encounter_date").alias("age_at_encounter"),
                    is_type("encounter_type", INPATIENT).alias("is_inpatient")))


def next_encounter(encounters: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Earliest start of another encounter of the same patient strictly after
    each encounter's discharge. Returns (encounter_id, next_encounter_date)
    for the probes (all encounters by default) that have one; join it back with
    a left join."""
    probes = encounters if probes is None else probes
    return next_event_after(
        encounters.select("patient_id", F.col("encounter_date").alias("t"), "encounter_id"),
        probes.select("patient_id", F.col("discharge_date").alias("t"), "encounter_id"),
        group="patient_id", time="t", ident="encounter_id", out="next_encounter_date")


def next_encounter_all(encounters: DataFrame) -> DataFrame:
    """next_encounter for every encounter, NULL where none qualifies."""
    return (encounters.select("encounter_id")
            .join(next_encounter(encounters), "encounter_id", "left"))


def readmission_columns(days: int = READMIT_DAYS) -> list:
    """Flag and day count from encounter_type, discharge_date, next_encounter_date."""
    nxt, dis = F.col("next_encounter_date"), F.col("discharge_date")
    flag = (is_type("encounter_type", INPATIENT) & dis.isNotNull() & nxt.isNotNull()
            & (nxt <= dis + F.expr(f"INTERVAL {int(days)} DAYS")))
    return [F.coalesce(flag, F.lit(False)).alias("is_readmit_30d"),
            whole_days("discharge_date", "next_encounter_date").alias("days_to_next_encounter")]


def readmission_flags(encounters: DataFrame, days: int = READMIT_DAYS) -> DataFrame:
    """is_readmit_30d and days_to_next_encounter per encounter.

    The flag compares timestamps and is never derived from the day count.
    """
    return (encounters.join(next_encounter(encounters), "encounter_id", "left")
            .select("encounter_id", *readmission_columns(days)))


def patient_on_admission(encounters: DataFrame, patient_dim: DataFrame) -> DataFrame:
    """Encounters with their patient's patient_key and date_of_birth, NULL if unresolved.

    In a dimension with history, these come from the version valid on admission;
    an encounter before the first version takes that one.
    """
    real = patient_dim.where(F.col("patient_key") != UNKNOWN_KEY)
    if "version" not in patient_dim.columns:
        return encounters.join(
            broadcast_if_small(real.select("patient_id", "patient_key", "date_of_birth")),
            "patient_id", "left")
    start = F.when(F.col("version") == 1, ntz(dt.datetime.min)).otherwise(F.col("valid_from"))
    return join_latest_event(encounters, real.withColumn("start", start), "patient_id",
                             "encounter_date", "start", ["version", "patient_key", "date_of_birth"])


def resolve_members(encounters: DataFrame, patient_dim: DataFrame, provider_dim: DataFrame,
                    department_dim: DataFrame, type_dim: DataFrame) -> DataFrame:
    """Each encounter's resolved members and their surrogate keys.

    Returns the encounter columns plus patient/provider/specialty/department
    natural ids (-1 when unresolved), the curated type name ('Unknown' when the
    type is not listed exactly), the five keys and the patient's birth date.
    The patient dimension grows with the data, so it is only broadcast after a
    size check; otherwise the join shuffles and AQE splits hot patient ids.
    """
    prov = broadcast_if_small(provider_dim.where(F.col("provider_key") != UNKNOWN_KEY)
                              .select("provider_id", "provider_key", "specialty_key"))
    dept = broadcast_if_small(department_dim.where(F.col("department_key") != UNKNOWN_KEY)
                              .select("department_id", "department_key"))
    types = broadcast_if_small(type_dim.where(F.col("encounter_type_key") != UNKNOWN_KEY)
                               .select(F.col("type_name").alias("encounter_type"),
                                       "encounter_type_key"))
    j = (patient_on_admission(encounters, patient_dim)
         .join(prov, "provider_id", "left")
         .join(dept, "department_id", "left")
         .join(types, "encounter_type", "left"))
    return j.select(
        "encounter_id", "patient_id", "provider_id", "department_id", "encounter_type",
        "encounter_date", "discharge_date", "date_of_birth",
        F.coalesce("patient_key", F.lit(UNKNOWN_KEY)).alias("patient_key"),
        F.coalesce("provider_key", F.lit(UNKNOWN_KEY)).alias("provider_key"),
        F.coalesce("specialty_key", F.lit(UNKNOWN_KEY)).alias("specialty_key"),
        F.coalesce("department_key", F.lit(UNKNOWN_KEY)).alias("department_key"),
        F.coalesce("encounter_type_key", F.lit(UNKNOWN_KEY)).alias("encounter_type_key"),
        F.when(F.col("patient_key").isNotNull(), F.col("patient_id"))
        .otherwise(F.lit(UNKNOWN_KEY)).alias("resolved_patient_id"),
        F.when(F.col("provider_key").isNotNull(), F.col("provider_id"))
        .otherwise(F.lit(UNKNOWN_KEY)).alias("resolved_provider_id"),
        F.when(F.col("department_key").isNotNull(), F.col("department_id"))
        .otherwise(F.lit(UNKNOWN_KEY)).alias("resolved_department_id"),
        F.when(F.col("encounter_type").isin(*ENCOUNTER_TYPES), F.col("encounter_type"))
        .otherwise(F.lit("Unknown")).alias("resolved_type"),
    )


def fact_rows(encounters: DataFrame, encounter_diagnoses: DataFrame,
              encounter_procedures: DataFrame, billing: DataFrame, dims: dict,
              readmission_scope: DataFrame | None = None) -> DataFrame:
    """Fact rows (without encounter_sk) for ``encounters``.

    ``dims`` holds dim_patient, dim_provider, dim_department and
    dim_encounter_type of the same load. ``readmission_scope`` is the encounter
    set the next-encounter lookup searches (all encounters by default), so a
    slice of encounters still sees every later visit.
    """
    res = resolve_members(encounters, dims["dim_patient"], dims["dim_provider"],
                          dims["dim_department"], dims["dim_encounter_type"])
    dx = encounter_diagnoses.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("dx_n"))
    px = encounter_procedures.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("px_n"))
    scope = encounters if readmission_scope is None else readmission_scope
    nxt = next_encounter(scope, probes=encounters)
    j = (res.join(dx, "encounter_id", "left").join(px, "encounter_id", "left")
         .join(claim_totals(billing), "encounter_id", "left")
         .join(nxt, "encounter_id", "left"))
    return j.select(
        "encounter_id",
        date_key_or_unknown("encounter_date").alias("admit_date_key"),
        date_key_or_unknown("discharge_date").alias("discharge_date_key"),
        "patient_key", "provider_key", "specialty_key", "department_key", "encounter_type_key",
        F.lit(1).cast("smallint").alias("encounter_count"),
        F.coalesce("dx_n", F.lit(0)).cast("smallint").alias("diagnosis_count"),
        F.coalesce("px_n", F.lit(0)).cast("smallint").alias("procedure_count"),
        *money_columns(),
        stay_hours("encounter_date", "discharge_date").alias("length_of_stay_hours"),
        completed_years("date_of_birth", "encounter_date").alias("age_at_encounter"),
        is_type("encounter_type", INPATIENT).alias("is_inpatient"),
        *readmission_columns(),
    )


def key_fact_rows(rows: DataFrame, prev: DataFrame | None) -> DataFrame:
    """Give fact rows their encounter_sk: kept for known encounters, new above."""
    prev_keys = None if prev is None else prev.select("encounter_id", "encounter_sk")
    keys = assign_surrogate_keys(prev_keys, rows, "encounter_id", "encounter_sk")
    return rows.join(keys.select("encounter_id", "encounter_sk"), "encounter_id")


def merge_fact(rows: DataFrame, prev: DataFrame | None) -> DataFrame:
    """Upsert keyed fact rows into the previous fact on encounter_id.

    Every measure and key is overwritten, encounter_sk stays, and encounters
    missing from a later source keep their rows.
    """
    spec = WAREHOUSE["fact_encounters"]
    keyed = conform(key_fact_rows(rows, prev), spec)
    if prev is None:
        return keyed
    # Keyed rows are whole rows that already carry the kept encounter_sk. Distinct ids
    # need none of the joins that work out the measures.
    ids = rows.select("encounter_id").distinct()
    return conform(prev, spec).join(ids, "encounter_id", "left_anti").select(*spec.names).unionByName(keyed)


def fact_encounters(src: dict, dims: dict, prev: DataFrame | None = None) -> DataFrame:
    """The encounter fact for a full load."""
    rows = fact_rows(src["encounters"], src["encounter_diagnoses"],
                     src["encounter_procedures"], src["billing"], dims)
    return merge_fact(rows, prev)


def bridge_diagnosis_rows(encounters: DataFrame, encounter_diagnoses: DataFrame,
                          diagnoses: DataFrame) -> DataFrame:
    """Distinct resolved (encounter_id, diagnosis_id) pairs with their lowest
    sequence and primary flag (natural ids)."""
    dx_ids = broadcast_if_small(diagnoses.select("diagnosis_id").distinct())
    return (encounter_diagnoses
            .join(encounters.select("encounter_id"), "encounter_id", "left_semi")
            .join(dx_ids, "diagnosis_id", "left_semi")
            .groupBy("encounter_id", "diagnosis_id")
            .agg(F.min("diagnosis_sequence").cast("smallint").alias("diagnosis_sequence"))
            .withColumn("is_primary", F.col("diagnosis_sequence") == 1))


def bridge_diagnoses(src: dict, fact: DataFrame, diagnosis_dim: DataFrame,
                     prev: DataFrame | None = None) -> DataFrame:
    """bridge_encounter_diagnoses keyed by encounter_sk and diagnosis_key.

    A reload inserts only pairs not yet present.
    """
    rows = bridge_diagnosis_rows(src["encounters"], src["encounter_diagnoses"],
                                 src["diagnoses"])
    fresh = new_bridge_diagnoses(rows, fact.select("encounter_id", "encounter_sk"),
                                 diagnosis_dim, prev)
    return _with_previous(prev, fresh, WAREHOUSE["bridge_encounter_diagnoses"])


def _with_previous(prev: DataFrame | None, fresh: DataFrame, spec) -> DataFrame:
    fresh = conform(fresh, spec)
    return fresh if prev is None else conform(prev, spec).unionByName(fresh)


def new_bridge_diagnoses(rows: DataFrame, fact_keys: DataFrame, diagnosis_dim: DataFrame,
                         prev: DataFrame | None) -> DataFrame:
    """Those of ``rows`` (distinct pairs of natural ids) that the bridge lacks, with their keys."""
    dxk = broadcast_if_small(diagnosis_dim.where(F.col("diagnosis_key") != UNKNOWN_KEY)
                             .select("diagnosis_id", "diagnosis_key"))
    keyed = rows.join(fact_keys, "encounter_id").join(dxk, "diagnosis_id")
    key = ["encounter_sk", "diagnosis_key"]
    return keyed if prev is None else keyed.join(prev.select(*key), key, "left_anti")


def bridge_procedure_rows(encounters: DataFrame, encounter_procedures: DataFrame,
                          procedures: DataFrame) -> DataFrame:
    """Resolved encounter_procedures rows with their date key (natural ids)."""
    px_ids = broadcast_if_small(procedures.select("procedure_id").distinct())
    return (encounter_procedures
            .join(encounters.select("encounter_id"), "encounter_id", "left_semi")
            .join(px_ids, "procedure_id", "left_semi")
            .select("encounter_procedure_id", "encounter_id", "procedure_id",
                    date_key_or_unknown("procedure_date").alias("procedure_date_key")))


def bridge_procedures(src: dict, fact: DataFrame, procedure_dim: DataFrame,
                      prev: DataFrame | None = None) -> DataFrame:
    """bridge_encounter_procedures with a stable bridge_sk. Repeats are kept;
    a reload inserts only encounter_procedure_ids not yet present."""
    spec = WAREHOUSE["bridge_encounter_procedures"]
    rows = bridge_procedure_rows(src["encounters"], src["encounter_procedures"],
                                 src["procedures"])
    fresh = new_bridge_procedures(rows, fact.select("encounter_id", "encounter_sk"), procedure_dim, prev,
                                  spread=src["encounter_procedures"])
    return _with_previous(prev, fresh, spec)


def new_bridge_procedures(rows: DataFrame, fact_keys: DataFrame, procedure_dim: DataFrame,
                          prev: DataFrame | None, bridge: DataFrame | None = None,
                          spread: DataFrame | None = None) -> DataFrame:
    """Those of ``rows`` that ``prev`` lacks, with their keys and bridge_sk above all present ones.

    If ``prev`` holds only the encounters in question, ``bridge`` is the whole bridge.
    ``spread`` is the stored table that ``rows`` come from.
    """
    pxk = broadcast_if_small(procedure_dim.where(F.col("procedure_key") != UNKNOWN_KEY)
                             .select("procedure_id", "procedure_key"))
    fresh, top = rows.join(fact_keys, "encounter_id").join(pxk, "procedure_id"), 0
    if prev is not None:
        top = (prev if bridge is None else bridge).agg(F.max("bridge_sk")).collect()[0][0] or 0
        fresh = fresh.join(prev.select("encounter_procedure_id"), "encounter_procedure_id", "left_anti")
    keys = assign_surrogate_keys(None, fresh, "encounter_procedure_id", "own", spread=spread)
    return (fresh.join(keys, "encounter_procedure_id")
            .withColumn("bridge_sk", F.col("own") + F.lit(top)).drop("own", "is_new"))
