"""Refreshes of a loaded warehouse (incremental, late billing, readmission and nightly).

Each refresh recomputes only the encounters a change can reach, finds them by
semi-joins on the touched encounter or patient ids, and upserts them into the
published fact, so encounter_sk and every untouched row stay; only the parts of
the fact that hold such encounters are written.
Look-back windows are not used to find the touched rows: a claim can arrive
months after discharge and a day count to the next visit has no upper bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.checks import union_all
from carestar.functions.columns import ntz
from carestar.operators.constraints import constraint_violations
from carestar.plans import dimensions as D
from carestar.plans import facts as FX
from carestar.plans.feeds import apply_claim_updates, upsert_patients_from_updates
from carestar.plans.load import LoadRejected, publish_derived, stage_tables
from carestar.sources.schemas import WAREHOUSE, WAREHOUSE_ORDER
from carestar.sources.store import WarehouseStore, conform, new_load_id

LOOKBACK_DAYS = 7
MONEY = ["claim_count", "total_claim_amount", "total_allowed_amount"]
FLAGS = ["is_readmit_30d", "days_to_next_encounter"]


def publish_changes(store: WarehouseStore, job: str, changed: dict | None = None,
                    added: dict | None = None, replaced: dict | None = None, last_loaded_at=None,
                    load_id: str | None = None) -> dict:
    """Publish a refresh in one manifest commit and note it in the load audit.

    ``changed`` holds whole rows that replace those with the same key, ``added``
    rows whose keys the table lacks, and ``replaced`` whole tables. Only changed
    and added rows are checked and written, with the parts of a table that they
    fall into. If a check fails, LoadRejected is raised and nothing published.
    Returns the changed and added rows as written, by table.
    """
    load_id = load_id or new_load_id()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    changed, added, replaced = changed or {}, added or {}, replaced or {}
    written, entries = {}, []
    for name, df in {**changed, **added}.items():
        written[name] = store.write_version(f"{name}_changes", conform(df, store.specs[name], now), load_id)
    for name, df in replaced.items():
        written[name] = store.write_version(name, df, load_id)
    rows = {name: store.read(path, name) for name, (path, _) in written.items()}
    # The keys of added bridge rows come from the fact itself, which is not searched for them again.
    parents = {n: df for n, df in store.tables().items() if n.startswith("dim_")} | {
        n: rows[n] for n in replaced}
    checks = union_all([constraint_violations(df, store.specs[n], parents, n)
                        for n, df in rows.items() if n in store.specs])
    bad = [r.asDict() for r in checks.where("violations > 0").collect()]
    if bad:
        raise LoadRejected(bad)
    for name, (path, n) in written.items():
        if not n and name not in replaced:
            continue
        if name in changed:
            path, n = store.update_version(name, rows[name], load_id)
        elif name in added:
            path, n = store.extended(name, path, n)
        entries.append((load_id, name, path, n))
    store.record(entries, "published", job)
    store.append_load_audit(load_id, job, last_loaded_at or now)
    return {name: rows[name] for name in rows if name not in replaced}


def last_loaded_at(store: WarehouseStore):
    """When the last load of encounters began. Refreshes that load none don't move it."""
    loads = store.load_audit().where(F.col("job").isin("load_warehouse", "incremental_fact_load"))
    return loads.agg(F.max_by("last_loaded_at", "seq")).collect()[0][0]


def incremental_fact_load(spark: SparkSession, src: dict, store: WarehouseStore, since,
                          lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Reload encounters admitted on or after ``since`` minus the look-back.

    Only the slice's encounters and their children are read (the date filter is
    pushed into the encounter scan, the children are semi-joined on the slice's
    ids); the next-encounter lookup still searches every encounter. The slice is
    upserted into the fact, the time the load began appended to the load audit,
    and the slice's fact rows returned.
    """
    began = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start = since - dt.timedelta(days=lookback_days)
    enc = src["encounters"]
    sl = enc.where(F.col("encounter_date") >= ntz(start))
    ids = sl.select("encounter_id")
    rows = FX.fact_rows(sl,
                        src["encounter_diagnoses"].join(ids, "encounter_id", "left_semi"),
                        src["encounter_procedures"].join(ids, "encounter_id", "left_semi"),
                        src["billing"].join(ids, "encounter_id", "left_semi"),
                        store.tables(), readmission_scope=enc)
    keyed = FX.key_fact_rows(rows, store.current("fact_encounters"))
    written = publish_changes(store, "incremental_fact_load", {"fact_encounters": keyed},
                              last_loaded_at=began)
    return written["fact_encounters"].select(*WAREHOUSE["fact_encounters"].names)


def touched_by_claims(billing: DataFrame, claim_updates: DataFrame) -> DataFrame:
    """Encounter ids any version of an updated claim names, old or new."""
    ids = claim_updates.select("billing_id").distinct()
    old = billing.join(ids, "billing_id", "left_semi").select("encounter_id")
    return (claim_updates.select("encounter_id").unionByName(old)
            .where(F.col("encounter_id").isNotNull()).distinct())


def late_billing_refresh(spark: SparkSession, src: dict, store: WarehouseStore,
                         claim_updates: DataFrame) -> DataFrame:
    """Recompute the money measures of encounters whose claims arrived or changed
    after loading; returns the touched encounters' new measures."""
    merged = apply_claim_updates(src["billing"], claim_updates)
    touched = (touched_by_claims(src["billing"], claim_updates)
               .join(src["encounters"].select("encounter_id"), "encounter_id", "left_semi"))
    money = FX.billing_rollup(touched, merged.join(touched, "encounter_id", "left_semi"))
    fact = store.current("fact_encounters")
    written = publish_changes(store, "late_billing_refresh", {
        "fact_encounters": fact.drop(*MONEY).join(money, "encounter_id")})
    return written["fact_encounters"].select("encounter_id", *MONEY)


def readmission_changes(encounters: DataFrame, cutoff) -> DataFrame:
    """Loaded encounters (admitted before ``cutoff``) of patients with a new
    encounter, with their flags over all encounters and whether those differ
    from the flags over loaded encounters alone."""
    cut = ntz(cutoff)
    loaded = encounters.where(F.col("encounter_date") < cut)
    new = encounters.where(F.col("encounter_date") >= cut)
    patients = new.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    revisit = loaded.join(patients, "patient_id", "left_semi")
    after = (revisit.join(FX.next_encounter(encounters, probes=revisit), "encounter_id", "left")
             .select("encounter_id", *FX.readmission_columns()))
    before = (revisit.join(FX.next_encounter(loaded, probes=revisit), "encounter_id", "left")
              .select("encounter_id", *[c.alias(f"old_{n}") for c, n in
                                        zip(FX.readmission_columns(), FLAGS)]))
    j = after.join(before, "encounter_id")
    changed = ~(F.col("is_readmit_30d").eqNullSafe(F.col("old_is_readmit_30d"))
                & F.col("days_to_next_encounter").eqNullSafe(F.col("old_days_to_next_encounter")))
    return j.select("encounter_id", "is_readmit_30d", "days_to_next_encounter",
                    changed.alias("changed"))


def apply_readmission_changes(spark: SparkSession, store: WarehouseStore,
                              changes: DataFrame) -> DataFrame:
    """Upsert changed flags into the published fact, keeping encounter_sk."""
    upd = changes.where("changed").select("encounter_id", *FLAGS)
    publish_changes(store, "readmission_recompute", {
        "fact_encounters": store.current("fact_encounters").drop(*FLAGS).join(upd, "encounter_id")})
    return store.current("fact_encounters")


def nightly_refresh(spark: SparkSession, src: dict, feeds: dict,
                    store: WarehouseStore) -> DataFrame:
    """Apply the patient and claim feeds to a loaded warehouse.

    dim_patient takes the latest images (late patients get real keys); the fact
    rows of encounters whose patient changed (age, patient key) or whose claims
    changed (money) are recomputed against the merged sources and upserted.
    Diagnosis and procedure rows that the bridges lack are added, and the pair
    counts made anew from them. Everything else is left as published. The
    refreshed fact equals a full load over the merged sources, keys aside.
    """
    patients = upsert_patients_from_updates(src["patients"], feeds["patient_updates"])
    billing = apply_claim_updates(src["billing"], feeds["claim_updates"])
    enc = src["encounters"]
    changed_patients = feeds["patient_updates"].select("patient_id").distinct()
    touched = (enc.join(changed_patients, "patient_id", "left_semi").select("encounter_id")
               .unionByName(touched_by_claims(src["billing"], feeds["claim_updates"]))
               .distinct())
    prev = store.tables()
    dim_patient = D.dim_patient(spark, patients, prev.get("dim_patient"))
    load_id = new_load_id()
    staged = stage_tables(spark, {}, store, load_id, names=["dim_patient"],
                          builders={"dim_patient": lambda built, p: dim_patient},
                          job="nightly_incremental_refresh")
    dims = dict(prev)
    dims.update(staged)
    sl = enc.join(touched, "encounter_id", "left_semi")
    ids = sl.select("encounter_id")
    rows = FX.fact_rows(sl,
                        src["encounter_diagnoses"].join(ids, "encounter_id", "left_semi"),
                        src["encounter_procedures"].join(ids, "encounter_id", "left_semi"),
                        billing.join(ids, "encounter_id", "left_semi"),
                        dims, readmission_scope=enc)
    changed = FX.key_fact_rows(rows, prev["fact_encounters"])
    fact_keys = prev["fact_encounters"].select("encounter_id", "encounter_sk")
    # The staged patient dimension is published together with the refreshed fact and bridges.
    publish_changes(store, "nightly_incremental_refresh", {"fact_encounters": changed}, {
        "bridge_encounter_diagnoses": FX.new_bridge_diagnoses(
            FX.bridge_diagnosis_rows(enc, src["encounter_diagnoses"], src["diagnoses"]),
            fact_keys, prev["dim_diagnosis"], prev["bridge_encounter_diagnoses"]),
        "bridge_encounter_procedures": FX.new_bridge_procedures(
            FX.bridge_procedure_rows(enc, src["encounter_procedures"], src["procedures"]),
            fact_keys, prev["dim_procedure"], prev["bridge_encounter_procedures"],
            spread=src["encounter_procedures"]),
    }, {"dim_patient": staged["dim_patient"]}, load_id=load_id)
    publish_derived(store)
    return store.current("fact_encounters")
