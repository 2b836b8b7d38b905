"""The warehouse with patient history: as-of join, stable version keys and the load."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carestar.operators.asof import join_latest_event
from carestar.operators.keyed import assign_version_keys
from carestar.plans.feeds import scd2_patient_history
from carestar.plans.load import load_patient_history
from carestar.session import new_run_dir
from carestar.sources.schemas import HISTORY_WAREHOUSE
from carestar.sources.store import WarehouseStore
from carestar.sources.tables import feed_tables, source_tables

START = dt.datetime(2025, 1, 1)


def test_latest_event_matches_brute_force_with_one_very_frequent_group(spark):
    rng = random.Random(2)
    group = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])
    time = lambda: rng.choice([None, *[START + dt.timedelta(hours=6 * rng.randrange(80))] * 9])
    events = [(group(), time(), i) for i in range(150)]
    probes = [(i, group(), time()) for i in range(400)]
    got = join_latest_event(
        spark.createDataFrame(probes, "id int, g int, t timestamp_ntz"),
        spark.createDataFrame(events, "g int, at timestamp_ntz, v int"), "g", "t", "at", ["v"]).collect()

    def latest(g, t):
        past = [(at, v) for own, at, v in events if None not in (g, t, at) and own == g and at <= t]
        return max(past)[1] if past else None
    assert sorted((r.id, r.v) for r in got) == [(i, latest(g, t)) for i, g, t in probes]


def test_version_keys_are_dense_and_stay(spark):
    versions = lambda counts: spark.createDataFrame(
        [(i, v) for i, n in counts.items() for v in range(1, n + 1)], "id long, version int")
    first = assign_version_keys(None, versions({5: 2, 9: 1, 7: 40}), "id", "k", key_range=2)
    old = {(r.id, r.version): r.k for r in first.collect()}
    assert sorted(old.values()) == list(range(1, 44))
    new = {(r.id, r.version): r.k for r in
           assign_version_keys(first, versions({5: 3, 9: 1, 7: 41, 8: 2}), "id", "k").collect()}
    assert {k: new[k] for k in old} == old
    assert sorted(new.values()) == list(range(1, 48))


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    src = source_tables(spark, sf001)
    updates = feed_tables(spark, sf001)["patient_updates"]
    store = WarehouseStore(spark, new_run_dir(spark, "test-history"), HISTORY_WAREHOUSE)
    rows = load_patient_history(spark, src, updates, store)
    return src, updates, store, {r.encounter_id: r for r in rows.collect()}


def test_encounters_take_the_version_valid_on_admission(spark, loaded):
    src, updates, store, rows = loaded
    history = {}
    for v in scd2_patient_history(src["patients"], updates).collect():
        history.setdefault(v.patient_id, []).append(v)
    encounters = src["encounters"].collect()
    assert len(rows) == len(encounters)
    later = 0
    for e in encounters:
        row = rows[e.encounter_id]
        if e.patient_id not in history:
            assert (row.patient_key, row.patient_id, row.version) == (-1, -1, None)
            continue
        valid = [v.version for v in history[e.patient_id] if v.valid_from <= e.encounter_date
                 and (v.valid_to is None or e.encounter_date < v.valid_to)]
        assert row.patient_id == e.patient_id and row.version == (valid[0] if valid else 1)
        later += row.version > 1
    assert later > 0


def test_reload_keeps_keys_and_adds_versions(spark, loaded):
    src, updates, _, rows = loaded
    store = WarehouseStore(spark, new_run_dir(spark, "test-history-reload"), HISTORY_WAREHOUSE)
    early = updates.where("changed_at < '2025-06-01'")
    keys = lambda: {(r.patient_id, r.version): r.patient_key for r in store.current("dim_patient").collect()}
    load_patient_history(spark, src, early, store)
    before = keys()
    again = {r.encounter_id: r for r in load_patient_history(spark, src, updates, store).collect()}
    after = keys()
    assert len(after) > len(before) and {k: after[k] for k in before} == before
    assert {i: (r.patient_id, r.version) for i, r in again.items()} == {
        i: (r.patient_id, r.version) for i, r in rows.items()}
