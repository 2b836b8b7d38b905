"""Laws of the refreshes, the load and the streams, on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carestar.plans import audits as A
from carestar.plans import facts as FX
from carestar.plans import feeds as FD
from carestar.plans import refresh as RF
from carestar.plans.feeds import apply_claim_updates, upsert_patients_from_updates
from carestar.plans.load import load_warehouse, loaded_warehouse, resume_warehouse_load
from carestar.plans.load import stage_tables
from carestar.session import new_run_dir
from carestar.sources.schemas import WAREHOUSE, WAREHOUSE_ORDER
from carestar.sources.store import WarehouseStore, new_load_id, publish_table
from carestar.sources.tables import feed_tables, read_source_tables, source_tables
from carestar.streaming import feeds as SF
from carestar.streaming.feeds import claim_batch_merger, encounter_money, run_claim_stream

MEASURES = [c for c in WAREHOUSE["fact_encounters"].names
            if not c.endswith("_key") and c != "encounter_sk"] + ["admit_date_key",
                                                                  "discharge_date_key"]


def natural_fact(wh):
    """Fact rows with the patient's natural id in place of surrogate keys."""
    pat = wh["dim_patient"].select("patient_key", "patient_id")
    return (wh["fact_encounters"].join(pat, "patient_key", "left")
            .select(*MEASURES, "patient_id"))


def same(a, b):
    return a.subtract(b).count() == 0 and b.subtract(a).count() == 0 and a.count() == b.count()


@pytest.fixture(scope="module")
def base(spark, sf001):
    src, wh, store = loaded_warehouse(spark, sf001)
    return src, store


def test_nightly_refresh_equals_full_reload(spark, sf001, base):
    src, store = base
    feeds = feed_tables(spark, sf001)
    private = store.clone(new_run_dir(spark, "test-nightly"))
    RF.nightly_refresh(spark, src, feeds, private)
    merged = dict(src)
    merged["patients"] = upsert_patients_from_updates(src["patients"], feeds["patient_updates"])
    merged["billing"] = apply_claim_updates(src["billing"], feeds["claim_updates"])
    full = WarehouseStore(spark, new_run_dir(spark, "test-nightly-full"))
    load_warehouse(spark, merged, full)
    assert same(natural_fact(private.tables()), natural_fact(full.tables()))
    old = store.current("dim_patient").select("patient_id", "patient_key")
    new = private.current("dim_patient").select("patient_id", "patient_key")
    assert old.subtract(new).count() == 0  # loaded members keep their keys


def test_late_billing_equals_full_money(spark, sf001, base):
    src, store = base
    feed = feed_tables(spark, sf001)["claim_updates"]
    private = store.clone(new_run_dir(spark, "test-late"))
    RF.late_billing_refresh(spark, src, private, feed)
    merged = apply_claim_updates(src["billing"], feed)
    want = FX.billing_rollup(src["encounters"], merged)
    got = private.current("fact_encounters").select(*want.columns)
    assert same(got, want)


def test_incremental_equals_full(spark, base):
    src, store = base
    private = store.clone(new_run_dir(spark, "test-incremental"))
    since = dt.datetime(2025, 7, 1)
    recent = src["encounters"].where(F.col("encounter_date") >= F.lit(since)).select("encounter_id")
    fact = store.current("fact_encounters")
    publish_table(private, "fact_encounters", fact.join(recent, "encounter_id", "left_anti"),
                  WAREHOUSE["fact_encounters"])
    assert private.current("fact_encounters").count() < fact.count()
    rows = RF.incremental_fact_load(spark, src, private, since)
    assert rows.count() > 0
    assert same(natural_fact(private.tables()), natural_fact(store.tables()))
    audit = private.load_audit().orderBy("seq").collect()
    assert [r["job"] for r in audit] == ["load_warehouse", "incremental_fact_load"]


def test_nightly_refresh_adds_missing_bridge_rows_once(spark, sf001, base):
    src, store = base
    private = store.clone(new_run_dir(spark, "test-nightly-bridges"))
    whole = {t: store.current(t) for t in ("bridge_encounter_diagnoses", "bridge_encounter_procedures")}
    for table, rows in whole.items():
        publish_table(private, table, rows.where("encounter_sk % 5 > 0"), WAREHOUSE[table])
    feeds = feed_tables(spark, sf001)
    fact = RF.nightly_refresh(spark, src, feeds, private).drop("load_ts")
    added = {t: private.current(t).drop("load_ts") for t in whole}
    assert {t: rows.count() for t, rows in added.items()} == {t: rows.count() for t, rows in whole.items()}
    assert same(RF.nightly_refresh(spark, src, feeds, private).drop("load_ts"), fact)
    for table, rows in added.items():
        assert same(private.current(table).drop("load_ts"), rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_readmission_audit_agrees_with_the_flags(spark, folder):
    src = source_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    src["encounters"] = src["encounters"].dropDuplicates(["encounter_id"])
    checks = A.audit_readmission_flag(src, {"fact_encounters": FX.readmission_flags(src["encounters"])})
    assert {r["check_name"]: r["passed"] for r in checks.collect()} == {
        "readmit_flag_mismatches": True, "days_to_next_mismatches": True, "readmissions_exist": True}


def test_part_file_of_another_type_is_refused(spark, sf001, tmp_path):
    book = spark.read.parquet(f"{sf001}/specialties.parquet")
    book.write.parquet(f"{tmp_path}/specialties.parquet")
    book.withColumn("specialty_id", F.col("specialty_id").cast("string")).write.mode("append").parquet(
        f"{tmp_path}/specialties.parquet")
    with pytest.raises(Exception, match="(?i)merge"):
        read_source_tables(spark, str(tmp_path))


def test_readmission_recompute_law(spark, base):
    src, _ = base
    enc = src["encounters"]
    cutoff = dt.datetime(2025, 7, 1)
    changes = RF.readmission_changes(enc, cutoff)
    loaded = enc.where(F.col("encounter_date") < F.lit(cutoff))
    before = FX.readmission_flags(loaded)
    upd = changes.where("changed").select("encounter_id", "is_readmit_30d",
                                          "days_to_next_encounter")
    applied = before.join(upd, "encounter_id", "left_anti").unionByName(upd)
    want = FX.readmission_flags(enc).join(loaded.select("encounter_id"), "encounter_id",
                                          "left_semi")
    assert same(applied, want)
    assert changes.where("changed").count() > 0


def test_rejected_load_publishes_nothing(spark, base):
    src, _ = base
    bad = dict(src)
    bad["encounters"] = src["encounters"].unionByName(src["encounters"].limit(1))
    store = WarehouseStore(spark, new_run_dir(spark, "test-reject"))
    out = load_warehouse(spark, bad, store)
    assert "violations" in out.columns and out.count() > 0
    assert store.published() == {}


def test_resume_equals_uninterrupted(spark, base):
    src, store = base
    private = WarehouseStore(spark, new_run_dir(spark, "test-resume"))
    lid = new_load_id()
    stage_tables(spark, src, private, lid, names=WAREHOUSE_ORDER[:5])
    src["encounters"].write.parquet(f"{private.root}/fact_encounters/{lid}-partial")
    resume_warehouse_load(spark, src, private)
    a, b = private.tables(), store.tables()
    assert same(natural_fact(a), natural_fact(b))
    for t in WAREHOUSE_ORDER:
        assert a[t].count() == b[t].count(), t


def test_claim_stream_restart_is_exactly_once(spark, sf001, base):
    src, _ = base
    feed = feed_tables(spark, sf001)["claim_updates"]
    landing = tempfile.mkdtemp(prefix="carestar-landing-")
    run = new_run_dir(spark, "test-stream")
    store = WarehouseStore(spark, f"{run}/state")
    halves = feed.randomSplit([0.5, 0.5], seed=3)
    halves[0].coalesce(1).write.parquet(os.path.join(landing, "part1"))
    src_dir = os.path.join(landing, "feed")
    os.makedirs(src_dir)
    for f in os.listdir(os.path.join(landing, "part1")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(landing, "part1", f), os.path.join(src_dir, "a-" + f))
    run_claim_stream(spark, src_dir, store, src["encounters"], src["billing"], f"{run}/ckpt")
    halves[1].coalesce(1).write.parquet(os.path.join(landing, "part2"))
    for f in os.listdir(os.path.join(landing, "part2")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(landing, "part2", f), os.path.join(src_dir, "b-" + f))
    got = run_claim_stream(spark, src_dir, store, src["encounters"], src["billing"],
                           f"{run}/ckpt")
    want = encounter_money(src["encounters"], apply_claim_updates(src["billing"], feed))
    assert same(got, want)
    # Replaying a batch whose commit already landed changes nothing.
    merge = claim_batch_merger(store, src["encounters"])
    before = SF.current_money(store, src["encounters"])
    merge(halves[0], 0)
    assert same(SF.current_money(store, src["encounters"]), before)


def test_inferred_members_keep_their_key(spark, sf001, base):
    src, _ = base
    feeds = feed_tables(spark, sf001)
    store = WarehouseStore(spark, new_run_dir(spark, "test-inferred"))
    load_warehouse(spark, src, store, infer_members=True)
    before = store.current("dim_patient").select("patient_id", "patient_key")
    fact = store.current("fact_encounters")
    missing = (src["encounters"].where("patient_id is not null")
               .join(src["patients"], "patient_id", "left_anti").select("encounter_id"))
    assert fact.join(missing, "encounter_id", "left_semi").where("patient_key = -1").count() == 0
    RF.nightly_refresh(spark, src, feeds, store)
    after = store.current("dim_patient").select("patient_id", "patient_key")
    assert before.subtract(after).count() == 0
    want = FD.inferred_patients(src["encounters"], src["patients"], feeds["patient_updates"])
    got = FD.inferred_member_rows(store.current("dim_patient"), src["encounters"],
                                  src["patients"], feeds["patient_updates"])
    cols = [c for c in got.columns if c != "patient_key"]
    assert same(got.select(*cols), want.select(*cols))


def test_streams_compact_and_match_batch_merges(spark, sf001, base, monkeypatch):
    """Several micro-batches with compaction in between give the batch answers."""
    src, _ = base
    feeds = feed_tables(spark, sf001)
    monkeypatch.setattr(SF, "COMPACT_EVERY", 2)
    landing = tempfile.mkdtemp(prefix="carestar-landing-")
    for name in ("claim_updates", "patient_updates"):
        feeds[name].repartition(5).write.parquet(os.path.join(landing, name))
    run = new_run_dir(spark, "test-stream-compact")
    store = WarehouseStore(spark, f"{run}/claims")
    got = SF.run_claim_stream(spark, os.path.join(landing, "claim_updates"), store,
                              src["encounters"], src["billing"], f"{run}/c1",
                              max_files_per_trigger=1)
    want = encounter_money(src["encounters"],
                           apply_claim_updates(src["billing"], feeds["claim_updates"]))
    assert same(got, want)
    assert any(r["load_id"].startswith("compact-") for r in store.manifest())
    pstore = WarehouseStore(spark, f"{run}/patients")
    pats = SF.run_patient_stream(spark, os.path.join(landing, "patient_updates"), pstore,
                                 src["patients"], f"{run}/c2", max_files_per_trigger=1)
    merged = upsert_patients_from_updates(src["patients"], feeds["patient_updates"])
    cols = ["patient_id", "first_name", "last_name", "date_of_birth", "gender", "mrn"]
    assert same(pats.select(*cols), merged.select(*cols))
    assert pats.count() == pats.select("patient_key").distinct().count()


def test_patient_stream_keeps_the_keys_of_the_warehouse(spark, sf001, base):
    src, store = base
    run = new_run_dir(spark, "test-stream-keys")
    private = store.clone(f"{run}/state")
    feed_tables(spark, sf001)["patient_updates"].write.parquet(f"{run}/feed")
    SF.run_patient_stream(spark, f"{run}/feed", private, src["patients"], f"{run}/checkpoint")
    keys = lambda s: s.current("dim_patient").select("patient_id", "patient_key")
    assert keys(store).exceptAll(keys(private)).count() == 0
    assert keys(private).count() > keys(store).count()
