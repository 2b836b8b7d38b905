"""Late diagnoses and procedures: the refreshed warehouse against one built anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar.plans import facts as FX
from carestar.plans.late_coding import DX, PX, added_rows, late_coding_refresh
from carestar.plans.load import loaded_warehouse
from carestar.plans.reports import star_pair_counts
from carestar.session import new_run_dir
from carestar.sources.tables import feed_tables


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    src, before, store = loaded_warehouse(spark, sf001)
    feeds = feed_tables(spark, sf001, ("diagnosis_updates", "procedure_updates"))
    copy = store.clone(new_run_dir(spark, "test-late-coding"))
    added = late_coding_refresh(src, feeds, copy)
    return src, feeds, before, copy, added


def merged(src, feeds, table, feed, ident):
    late = feeds[feed].drop("received_at").dropDuplicates([ident])
    return src[table].unionByName(late.join(src[table].select(ident), ident, "left_anti"))


def test_bridges_and_counts_equal_a_merged_source(refreshed):
    src, feeds, before, store, added = refreshed
    wh = store.tables()
    dx = merged(src, feeds, "encounter_diagnoses", "diagnosis_updates", "encounter_diagnosis_id")
    px = merged(src, feeds, "encounter_procedures", "procedure_updates", "encounter_procedure_id")
    counts = ("encounter_id", "diagnosis_count", "procedure_count")
    assert rows(wh["fact_encounters"].select(*counts)) == rows(FX.child_counts(src["encounters"], dx, px))

    names = wh["fact_encounters"].select("encounter_sk", "encounter_id")
    pairs = wh[DX].join(names, "encounter_sk").join(wh["dim_diagnosis"], "diagnosis_key")
    want = FX.bridge_diagnosis_rows(src["encounters"], dx, src["diagnoses"])
    assert rows(pairs.select("encounter_id", "diagnosis_id")) == rows(want.select("encounter_id", "diagnosis_id"))
    events = wh[PX].join(names, "encounter_sk").join(wh["dim_procedure"], "procedure_key")
    want = FX.bridge_procedure_rows(src["encounters"], px, src["procedures"])
    assert rows(events.select(*want.columns)) == rows(want)
    assert wh[PX].select("bridge_sk").distinct().count() == wh[PX].count()


def test_old_rows_stay_and_added_rows_are_returned(refreshed):
    _, _, before, store, added = refreshed
    wh = store.tables()
    for table in (DX, PX):
        assert before[table].exceptAll(wh[table]).count() == 0
    new = added_rows(added, wh)
    grown = sum(wh[t].count() - before[t].count() for t in (DX, PX))
    assert new.count() == grown > 0
    assert new.where("bridge = 'diagnoses'").select("encounter_id", "code_id").distinct().count() == \
        new.where("bridge = 'diagnoses'").count()
    untouched = before["fact_encounters"].join(new.select("encounter_id"), "encounter_id", "left_anti")
    same = ["encounter_id", "encounter_sk", "patient_key", "total_allowed_amount"]
    assert untouched.select(*same).exceptAll(wh["fact_encounters"].select(*same)).count() == 0


def test_pair_counts_equal_a_rebuild(refreshed):
    _, _, before, store, added = refreshed
    wh = store.tables()
    assert rows(wh["pair_summary"]) == rows(star_pair_counts(wh))
    old = {tuple(r[:4]): r[4] for r in star_pair_counts(before).collect()}
    found = added["pairs"].collect()
    assert all(r.added == r.encounter_count - old.get(tuple(r[:4]), 0) for r in found)
    assert any(r.added for r in found) and any(not r.added for r in found)


def test_a_second_run_changes_nothing(refreshed):
    src, feeds, _, store, _ = refreshed
    before = {t: rows(store.current(t).drop("load_ts")) for t in (DX, PX, "fact_encounters", "pair_summary")}
    again = late_coding_refresh(src, feeds, store)
    assert again[DX].count() == again[PX].count() == again["pairs"].where("added <> 0").count() == 0
    assert {t: rows(store.current(t).drop("load_ts")) for t in before} == before


def test_an_update_writes_only_the_parts_it_touches(spark, refreshed):
    _, _, _, store, _ = refreshed
    copy = store.clone(new_run_dir(spark, "test-parts"))
    fact = copy.current("fact_encounters")
    one = fact.orderBy("encounter_id").limit(1).withColumn("claim_count", F.lit(99).cast("smallint"))
    path, n = copy.update_version("fact_encounters", one, "test")
    assert n == fact.count()
    old = set(copy.published()["fact_encounters"]["path"].split("\n"))
    written = [line for line in path.split("\n") if line.startswith(copy.root)]
    assert old and len(written) == 1 and len(written[0].split("|")[2].split(",")) == 1
    changed = copy.read(path, "fact_encounters").exceptAll(fact).collect()
    assert [r.claim_count for r in changed] == [99]
