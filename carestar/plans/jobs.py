"""Runnable jobs: each takes (spark, source folder) and returns a DataFrame.

The source folder holds the ten extracts and the two feeds as
``<name>.parquet``. Jobs over the warehouse use the load kept in the shared
work folder for those sources (loading it first if needed); jobs that change a
warehouse work on a private clone of it, so the shared load stays as built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.columns import UNKNOWN_KEY
from carestar.operators.constraints import constraint_violations
from carestar.functions.checks import union_all
from carestar.plans import audits as A
from carestar.plans import dimensions as D
from carestar.plans import facts as FX
from carestar.plans import feeds as FD
from carestar.plans import late_coding as LC
from carestar.plans import refresh as RF
from carestar.plans import reports as R
from carestar.plans.load import load_warehouse as _load, loaded_dimension, loaded_warehouse
from carestar.plans.load import load_patient_history, publish_pair_summary
from carestar.session import apply_settings, new_run_dir
from carestar.sources.schemas import (HISTORY_WAREHOUSE, PATIENT_SKETCHES, SOURCE_ORDER, SOURCES,
                                      WAREHOUSE)
from carestar.sources.store import WarehouseStore, publish_table as _publish_table
from carestar.sources.tables import feed_tables, read_source_tables as _read_sources
from carestar.sources.tables import source_tables

# Parameters of the refresh jobs.
INCREMENTAL_SINCE = dt.datetime(2025, 7, 1)
RECOMPUTE_CUTOFF = dt.datetime(2025, 7, 1)

DIM_COLUMNS = {t: WAREHOUSE[t].names for t in WAREHOUSE}


def _src(spark, sf_dir):
    apply_settings(spark)
    return source_tables(spark, sf_dir)


def _wh(spark, sf_dir):
    apply_settings(spark)
    return loaded_warehouse(spark, sf_dir)


def _fresh_load(spark, sf_dir, label) -> tuple:
    src = _src(spark, sf_dir)
    store = WarehouseStore(spark, new_run_dir(spark, label))
    _load(spark, src, store)
    return src, store


def _private_store(spark, sf_dir, label) -> tuple:
    src, wh, store = _wh(spark, sf_dir)
    return src, store.clone(new_run_dir(spark, label))


# -- sources ---------------------------------------------------------------

def read_source_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_sources(spark, sf_dir)


SOURCE_CHECKS = ("primary_key", "unique", "length", "foreign_key")


def validate_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Constraint violations of the ten extracts; every check appears."""
    src = _src(spark, sf_dir)
    return union_all([constraint_violations(src[n], SOURCES[n], src, n, SOURCE_CHECKS)
                      for n in SOURCE_ORDER])


def publish_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the patient dimension into a fresh store and read it back."""
    src = _src(spark, sf_dir)
    store = WarehouseStore(spark, new_run_dir(spark, "publish_table"))
    return _publish_table(store, "dim_patient", D.dim_patient(spark, src["patients"]),
                          WAREHOUSE["dim_patient"],
                          load_ts=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


# -- feeds -----------------------------------------------------------------

def upsert_patients_from_updates(spark, sf_dir):
    src, feeds = _src(spark, sf_dir), feed_tables(spark, sf_dir)
    return FD.upsert_patients_from_updates(src["patients"], feeds["patient_updates"])


def apply_claim_updates(spark, sf_dir):
    src, feeds = _src(spark, sf_dir), feed_tables(spark, sf_dir)
    return FD.apply_claim_updates(src["billing"], feeds["claim_updates"])


def insert_new_claims(spark, sf_dir):
    src, feeds = _src(spark, sf_dir), feed_tables(spark, sf_dir)
    return FD.insert_new_claims(src["billing"], feeds["claim_updates"])


def assign_surrogate_keys(spark, sf_dir):
    src, feeds = _src(spark, sf_dir), feed_tables(spark, sf_dir)
    return FD.patient_surrogate_keys(src["patients"], feeds["patient_updates"])


def scd2_patient_history(spark, sf_dir):
    src, feeds = _src(spark, sf_dir), feed_tables(spark, sf_dir)
    return FD.scd2_patient_history(src["patients"], feeds["patient_updates"])


def inferred_members(spark, sf_dir):
    """Load with inferred patients, apply the patient feed, and report the
    inferred patients as they end up in dim_patient."""
    src = _src(spark, sf_dir)
    feeds = feed_tables(spark, sf_dir)
    store = WarehouseStore(spark, new_run_dir(spark, "inferred_members"))
    _load(spark, src, store, infer_members=True)
    RF.nightly_refresh(spark, src, feeds, store)
    return FD.inferred_member_rows(store.current("dim_patient"), src["encounters"],
                                   src["patients"], feeds["patient_updates"])


# -- dimensions ------------------------------------------------------------

def _dim(table):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        apply_settings(spark)
        return loaded_dimension(spark, sf_dir, table).select(*DIM_COLUMNS[table])
    job.__name__ = table
    job.__doc__ = f"The published {table}, with its unknown member."
    return job


dim_specialty = _dim("dim_specialty")
dim_department = _dim("dim_department")
dim_patient = _dim("dim_patient")
dim_provider = _dim("dim_provider")
dim_diagnosis = _dim("dim_diagnosis")
dim_procedure = _dim("dim_procedure")
dim_encounter_type = _dim("dim_encounter_type")
dim_date = _dim("dim_date")


# -- fact parts from the sources --------------------------------------------

def child_counts(spark, sf_dir):
    s = _src(spark, sf_dir)
    return FX.child_counts(s["encounters"], s["encounter_diagnoses"], s["encounter_procedures"])


def billing_rollup(spark, sf_dir):
    s = _src(spark, sf_dir)
    return FX.billing_rollup(s["encounters"], s["billing"])


def date_keys(spark, sf_dir):
    return FX.date_keys(_src(spark, sf_dir)["encounters"])


def stay_measures(spark, sf_dir):
    s = _src(spark, sf_dir)
    return FX.stay_measures(s["encounters"], s["patients"])


def next_encounter(spark, sf_dir):
    return FX.next_encounter_all(_src(spark, sf_dir)["encounters"])


def readmission_flags(spark, sf_dir):
    return FX.readmission_flags(_src(spark, sf_dir)["encounters"])


def resolve_dimension_keys(spark, sf_dir):
    """Resolved natural members per encounter, from the sources' dimensions."""
    s = _src(spark, sf_dir)
    sp = D.dim_specialty(spark, s["specialties"])
    dp = D.dim_department(spark, s["departments"])
    dims = {"dim_patient": D.dim_patient(spark, s["patients"]),
            "dim_provider": D.dim_provider(spark, s["providers"], sp, dp),
            "dim_department": dp, "dim_encounter_type": D.dim_encounter_type(spark)}
    res = FX.resolve_members(s["encounters"], dims["dim_patient"], dims["dim_provider"],
                             dp, dims["dim_encounter_type"])
    sp_ids = sp.select("specialty_key", F.col("specialty_id").alias("resolved_specialty_id"))
    return (res.join(F.broadcast(sp_ids), "specialty_key", "left")
            .select("encounter_id", F.col("resolved_patient_id").alias("patient_id"),
                    F.col("resolved_provider_id").alias("provider_id"),
                    F.coalesce("resolved_specialty_id", F.lit(UNKNOWN_KEY)).alias("specialty_id"),
                    F.col("resolved_department_id").alias("department_id"),
                    F.col("resolved_type").alias("encounter_type")))


# -- warehouse tables --------------------------------------------------------

def fact_encounters(spark, sf_dir):
    _, wh, _ = _wh(spark, sf_dir)
    return wh["fact_encounters"].select(*WAREHOUSE["fact_encounters"].names)


def bridge_diagnoses(spark, sf_dir):
    """The stored diagnosis bridge, with natural ids in place of keys."""
    _, wh, _ = _wh(spark, sf_dir)
    return (wh["bridge_encounter_diagnoses"]
            .join(wh["fact_encounters"].select("encounter_sk", "encounter_id"), "encounter_sk")
            .join(F.broadcast(wh["dim_diagnosis"].select("diagnosis_key", "diagnosis_id")),
                  "diagnosis_key")
            .select("encounter_id", "diagnosis_id", "diagnosis_sequence", "is_primary"))


def bridge_procedures(spark, sf_dir):
    """The stored procedure bridge, with natural ids in place of keys."""
    _, wh, _ = _wh(spark, sf_dir)
    return (wh["bridge_encounter_procedures"]
            .join(wh["fact_encounters"].select("encounter_sk", "encounter_id"), "encounter_sk")
            .join(F.broadcast(wh["dim_procedure"].select("procedure_key", "procedure_id")),
                  "procedure_key")
            .select("encounter_procedure_id", "encounter_id", "procedure_id",
                    "procedure_date_key"))


def load_warehouse(spark, sf_dir):
    """A fresh full load into its own store; one row per published table."""
    store = WarehouseStore(spark, new_run_dir(spark, "load_warehouse"))
    return _load(spark, _src(spark, sf_dir), store)


def scd2_warehouse_load(spark, sf_dir):
    """A fresh load whose encounters point at the patient record valid on admission."""
    src, feeds = _src(spark, sf_dir), feed_tables(spark, sf_dir, ("patient_updates",))
    store = WarehouseStore(spark, new_run_dir(spark, "scd2_warehouse_load"), HISTORY_WAREHOUSE)
    return load_patient_history(spark, src, feeds["patient_updates"], store)


# -- reports -----------------------------------------------------------------

def monthly_encounters(spark, sf_dir):
    s = _src(spark, sf_dir)
    return R.monthly_encounters(s["encounters"], s["providers"], s["specialties"])


def monthly_encounters_approx(spark, sf_dir):
    s = _src(spark, sf_dir)
    return R.monthly_encounters_approx(s["encounters"], s["providers"], s["specialties"])


def top_dx_px_pairs(spark, sf_dir):
    s = _src(spark, sf_dir)
    return R.top_dx_px_pairs(s["encounter_diagnoses"], s["diagnoses"],
                             s["encounter_procedures"], s["procedures"])


def readmission_rate(spark, sf_dir):
    s = _src(spark, sf_dir)
    return R.readmission_rate(s["encounters"], s["providers"], s["specialties"])


def revenue_by_specialty(spark, sf_dir):
    s = _src(spark, sf_dir)
    return R.revenue_by_specialty(s["billing"], s["encounters"], s["providers"],
                                  s["specialties"])


def revenue_restatement(spark, sf_dir):
    s = _src(spark, sf_dir)
    return R.revenue_restatement(s["encounters"], s["billing"],
                                 feed_tables(spark, sf_dir, ("claim_updates",))["claim_updates"])


def department_census(spark, sf_dir):
    s = _src(spark, sf_dir)
    return R.department_census(s["encounters"], s["departments"])


def star_monthly_encounters(spark, sf_dir):
    return R.star_monthly_encounters(_wh(spark, sf_dir)[1])


def star_top_dx_px_pairs(spark, sf_dir):
    return R.star_top_dx_px_pairs(_wh(spark, sf_dir)[1])


def star_readmission_rate(spark, sf_dir):
    return R.star_readmission_rate(_wh(spark, sf_dir)[1])


def star_revenue_by_specialty(spark, sf_dir):
    return R.star_revenue_by_specialty(_wh(spark, sf_dir)[1])


def weighted_bridge_revenue(spark, sf_dir):
    return R.weighted_bridge_revenue(_wh(spark, sf_dir)[1])


def diagnosis_revenue_shares(spark, sf_dir):
    """The stored revenue share of every diagnosis recorded on an encounter."""
    return _wh(spark, sf_dir)[1]["diagnosis_revenue_shares"]


def patient_counts_by_period(spark, sf_dir):
    """Store the monthly patient summaries, and answer all periods from them."""
    s = _src(spark, sf_dir)
    store = WarehouseStore(spark, new_run_dir(spark, "patient_counts"))
    return R.patient_counts_by_period(_publish_table(
        store, "patient_sketches", R.patient_sketches(s["encounters"], s["providers"], s["specialties"]),
        PATIENT_SKETCHES))


def pair_summary_table(spark, sf_dir):
    """Every pair count from the bridges, published whole as a warehouse table."""
    src, store = _private_store(spark, sf_dir, "pair_summary")
    return publish_pair_summary(store)


# -- audits ------------------------------------------------------------------

def _audit(fn):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        src, wh, _ = _wh(spark, sf_dir)
        return fn(src, wh)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


audit_grain = _audit(lambda src, wh: A.audit_grain(wh))
audit_row_counts = _audit(A.audit_row_counts)
audit_unknown_keys = _audit(lambda src, wh: A.audit_unknown_keys(wh))
audit_orphans = _audit(A.audit_orphans)
audit_unknown_members = _audit(lambda src, wh: A.audit_unknown_members(wh))
audit_child_counts = _audit(A.audit_child_counts)
audit_money = _audit(A.audit_money)
audit_bridges = _audit(A.audit_bridges)
audit_calendar = _audit(A.audit_calendar)
audit_readmission_flag = _audit(A.audit_readmission_flag)


def audit_type_coverage(spark, sf_dir):
    return A.audit_type_coverage(_src(spark, sf_dir)["encounters"])


def audit_parity(spark, sf_dir):
    src, wh, _ = _wh(spark, sf_dir)
    return A.report_parity(src, wh, pairs=False)


def audit_topk_parity(spark, sf_dir):
    src, wh, _ = _wh(spark, sf_dir)
    return A.audit_topk_parity(
        R.dx_px_pair_counts(src["encounter_diagnoses"], src["diagnoses"],
                            src["encounter_procedures"], src["procedures"]),
        R.star_pair_counts(wh), R.rank_pairs, "encounter_count", R.TOP_K, "q2")


def audit_idempotency(spark, sf_dir):
    src, store = _private_store(spark, sf_dir, "idempotency")
    return A.audit_idempotency(spark, src, store)


def audit_reload_digests(spark, sf_dir):
    src, store = _private_store(spark, sf_dir, "digests")
    return A.audit_reload_digests(spark, src, store)


def report_parity_suite(spark, sf_dir):
    """The eight report results written beside a fresh load, then compared pair by pair."""
    src, store = _fresh_load(spark, sf_dir, "report_parity")
    return A.report_parity(src, store.tables(), store=store)


def warehouse_audit_suite(spark, sf_dir):
    """Every audit against a fresh load, written as one combined report."""
    src, store = _fresh_load(spark, sf_dir, "audit_suite")
    report = A.warehouse_audits(spark, src, store.tables(), store)
    return store.publish_many({"audit_report": report}, "audits")["audit_report"]


# -- refreshes ---------------------------------------------------------------

def incremental_fact_load(spark, sf_dir):
    src, store = _private_store(spark, sf_dir, "incremental")
    store.append_load_audit("previous", "load_warehouse", INCREMENTAL_SINCE)
    return RF.incremental_fact_load(spark, src, store, RF.last_loaded_at(store))


def late_billing_refresh(spark, sf_dir):
    src, store = _private_store(spark, sf_dir, "late_billing")
    feeds = feed_tables(spark, sf_dir)
    return RF.late_billing_refresh(spark, src, store, feeds["claim_updates"])


def readmission_recompute(spark, sf_dir):
    src, store = _private_store(spark, sf_dir, "readmission_recompute")
    changes = RF.readmission_changes(src["encounters"], RECOMPUTE_CUTOFF)
    RF.apply_readmission_changes(spark, store, changes)
    return changes


def _late_coding(spark, sf_dir, label) -> tuple:
    src, store = _private_store(spark, sf_dir, label)
    feeds = feed_tables(spark, sf_dir, ("diagnosis_updates", "procedure_updates"))
    return LC.late_coding_refresh(src, feeds, store), store


def late_coding_refresh(spark, sf_dir):
    """Bring late diagnoses and procedures into a loaded warehouse; the added bridge rows."""
    added, store = _late_coding(spark, sf_dir, "late_coding")
    return LC.added_rows(added, store.tables())


def pair_summary_refresh(spark, sf_dir):
    """The stored pair counts after late diagnoses and procedures, and their increase."""
    return _late_coding(spark, sf_dir, "pair_refresh")[0]["pairs"]


def nightly_incremental_refresh(spark, sf_dir):
    src, store = _private_store(spark, sf_dir, "nightly")
    fact = RF.nightly_refresh(spark, src, feed_tables(spark, sf_dir), store)
    return fact.select(*WAREHOUSE["fact_encounters"].names)


# -- streams -----------------------------------------------------------------

def stream_claim_updates(spark, sf_dir):
    """Run the claim feed as a stream over a fresh state; per-encounter money."""
    from carestar.streaming.feeds import feed_location, run_claim_stream
    from carestar.sources.tables import table_path

    src = _src(spark, sf_dir)
    run = new_run_dir(spark, "stream_claims")
    store = WarehouseStore(spark, f"{run}/state")
    folder, name = feed_location(table_path(sf_dir, "claim_updates"))
    return run_claim_stream(spark, folder, store, src["encounters"], src["billing"],
                            f"{run}/checkpoint", file_name=name)


def stream_patient_updates(spark, sf_dir):
    """Run the patient feed as a stream into a loaded warehouse; current patients."""
    from carestar.streaming.feeds import feed_location, run_patient_stream
    from carestar.sources.tables import table_path

    src = _src(spark, sf_dir)
    run = new_run_dir(spark, "stream_patients")
    store = _wh(spark, sf_dir)[2].clone(f"{run}/state")
    folder, name = feed_location(table_path(sf_dir, "patient_updates"))
    out = run_patient_stream(spark, folder, store, src["patients"], f"{run}/checkpoint",
                             file_name=name)
    return out.drop("patient_key")


# -- stand-in data ------------------------------------------------------------

def _books(spark, sf_dir):
    return source_tables(spark, sf_dir, ("specialties", "departments", "providers", "diagnoses",
                                         "procedures"))


def generate_lookups(spark, sf_dir):
    """The five code books extended to ten times their rows, written as Parquet."""
    from carestar.plans.synth import generate_lookups as gen
    apply_settings(spark)
    out = new_run_dir(spark, "generate_lookups")
    written = []
    for book, rows in gen(_books(spark, sf_dir)).items():
        rows.write.parquet(f"{out}/{book}.parquet")
        written.append(spark.read.parquet(f"{out}/{book}.parquet"))
    return union_all(written)


def generate_patients(spark, sf_dir):
    """As many stand-in patients as the extract holds, with ids above its ids."""
    from carestar.plans.synth import generate_patients as gen
    p = _src(spark, sf_dir)["patients"]
    stats = p.agg(F.count(F.lit(1)).alias("n"), F.max("patient_id").alias("top")).collect()[0]
    return gen(spark, int(stats["n"]), int(stats["top"] or 0) + 1)


def generate_encounters(spark, sf_dir):
    """Ten stand-in encounters per patient of the extract."""
    from carestar.plans.synth import ENCOUNTERS_PER_PATIENT, generate_encounters as gen
    s = _src(spark, sf_dir)
    n = s["patients"].count() * ENCOUNTERS_PER_PATIENT
    return gen(s["providers"], s["departments"], s["patients"], n, 10 ** 12)


def generate_diagnoses(spark, sf_dir):
    from carestar.plans.synth import generate_diagnoses as gen
    s = _src(spark, sf_dir)
    return gen(s["diagnoses"], s["encounters"])


def generate_procedures(spark, sf_dir):
    from carestar.plans.synth import generate_procedures as gen
    s = _src(spark, sf_dir)
    return gen(s["procedures"], s["encounters"])


def generate_billing(spark, sf_dir):
    from carestar.plans.synth import generate_billing as gen
    return gen(_src(spark, sf_dir)["encounters"])


def generate_volume(spark, sf_dir, patients_per_provider: int = 50):
    """Stand-in sources on the code books (50 patients per provider), written
    as Parquet to a fresh folder ready for a load; one row per written table."""
    from carestar.plans.synth import generate_volume as gen
    books = _books(spark, sf_dir)
    n = books["providers"].count() * patients_per_provider
    out = new_run_dir(spark, "generate_volume")
    parts = []
    for name, df in gen(books, n).items():
        df.write.parquet(f"{out}/{name}.parquet")
        parts.append(spark.read.parquet(f"{out}/{name}.parquet")
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    return union_all(parts)
