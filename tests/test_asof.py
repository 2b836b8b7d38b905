"""The forward as-of lookup against a brute-force search."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from carestar.operators import asof
from carestar.operators.asof import next_event_after
from carestar.plans.facts import next_encounter_all

SCHEMA = T.StructType([T.StructField("encounter_id", T.LongType()),
                       T.StructField("patient_id", T.LongType()),
                       T.StructField("encounter_date", T.TimestampNTZType()),
                       T.StructField("discharge_date", T.TimestampNTZType())])
T0 = dt.datetime(2024, 1, 1)


def made_up_encounters(n=1500, seed=7):
    """Invented visits: ties, overlaps, zero-length and inverted stays, NULL
    patients and discharges, and one patient holding a third of all rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        patient = 1 if rnd.random() < 0.33 else rnd.choice([None] + list(range(2, 60)))
        start = T0 + dt.timedelta(minutes=rnd.choice([0, 60, 90, 1440]) * rnd.randint(0, 400))
        kind = rnd.random()
        if kind < 0.05:
            dis = None
        elif kind < 0.10:
            dis = start - dt.timedelta(hours=rnd.randint(1, 72))  # discharged before admission
        elif kind < 0.15:
            dis = start
        else:
            dis = start + dt.timedelta(minutes=rnd.choice([0, 30, 60, 1440]) * rnd.randint(0, 20))
        rows.append((i + 1, patient, start, dis))
    # Exact boundary returns for one stay.
    rows += [(10001, 500, T0, T0 + dt.timedelta(days=1)),
             (10002, 500, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1, hours=1)),
             (10003, 500, T0 + dt.timedelta(days=1, microseconds=1), T0 + dt.timedelta(days=2))]
    return rows


def brute_force(rows):
    out = {}
    for eid, pid, _, dis in rows:
        best = None
        if pid is not None and dis is not None:
            for oid, opid, ostart, _ in rows:
                if opid == pid and oid != eid and ostart > dis and (best is None or ostart < best):
                    best = ostart
        out[eid] = best
    return out


def test_next_encounter_matches_brute_force(spark):
    rows = made_up_encounters()
    want = brute_force(rows)
    for parts in (1, 7):
        enc = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        got = {r["encounter_id"]: r["next_encounter_date"]
               for r in next_encounter_all(enc).collect()}
        assert got == want


def test_boundaries_are_strict(spark):
    rows = made_up_encounters()
    got = {r["encounter_id"]: r["next_encounter_date"]
           for r in next_encounter_all(spark.createDataFrame(rows, SCHEMA)).collect()}
    # A return exactly at discharge does not count; a microsecond later does.
    assert got[10001] == T0 + dt.timedelta(days=1, microseconds=1)


def test_generic_operator_ignores_own_event(spark):
    schema = "grp long, t timestamp_ntz, id long"
    events = spark.createDataFrame([(1, T0 + dt.timedelta(hours=5), 1),
                                    (1, T0 + dt.timedelta(hours=6), 2)], schema)
    probes = spark.createDataFrame([(1, T0 + dt.timedelta(hours=1), 1)], schema)
    got = next_event_after(events, probes).collect()
    assert got[0]["next_t"] == T0 + dt.timedelta(hours=6)


def test_large_groups_are_divided(spark, monkeypatch):
    """Invented visits, of which only one patient's are more than a bucket holds."""
    rows = made_up_encounters(600)
    monkeypatch.setattr(asof, "LARGE_GROUP", 100)
    found = next_encounter_all(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["encounter_id"]: r["next_encounter_date"] for r in found} == brute_force(rows)
