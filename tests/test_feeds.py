"""Change-feed merges: latest image wins, NULLs overwrite, pieces equal whole."""

from __future__ import annotations

import datetime as dt

from carestar.plans.feeds import (apply_claim_updates, insert_new_claims, scd2_patient_history,
                                  upsert_patients_from_updates)
from carestar.sources.schemas import FEEDS, SOURCES
from carestar.sources.tables import feed_tables, source_tables

T = dt.datetime


def test_patient_upsert_semantics(spark):
    # Made-up patients and images for the test.
    patients = spark.createDataFrame(
        [(1, "Ana", "Lee", dt.date(1980, 1, 1), "F", "MRN-1"),
         (2, "Bo", "Kim", None, "M", "MRN-2")], SOURCES["patients"].schema)
    updates = spark.createDataFrame(
        [(1, None, "Lee", dt.date(1980, 1, 2), "F", "MRN-1", T(2024, 3, 1)),
         (1, "Anna", "Lee", dt.date(1980, 1, 1), "F", "MRN-1", T(2024, 2, 1)),
         (1, None, "Lee", dt.date(1980, 1, 2), "F", "MRN-1", T(2024, 3, 1)),
         (3, "Cy", "Ng", None, "X", None, T(2024, 1, 5))], FEEDS["patient_updates"].schema)
    got = {r["patient_id"]: tuple(r) for r in
           upsert_patients_from_updates(patients, updates).collect()}
    assert got[1] == (1, None, "Lee", dt.date(1980, 1, 2), "F", "MRN-1")
    assert got[2] == (2, "Bo", "Kim", None, "M", "MRN-2")
    assert got[3] == (3, "Cy", "Ng", None, "X", None)


def test_claims_in_pieces_equal_at_once(spark, sf01):
    src = source_tables(spark, sf01)
    feed = feed_tables(spark, sf01)["claim_updates"]
    mid = feed.selectExpr("percentile_approx(unix_micros(cast(received_at as timestamp)), 0.5)"
                          ).collect()[0][0]
    early = feed.where(f"unix_micros(cast(received_at as timestamp)) <= {mid}")
    late = feed.where(f"unix_micros(cast(received_at as timestamp)) > {mid}")
    whole = apply_claim_updates(src["billing"], feed)
    pieces = apply_claim_updates(apply_claim_updates(src["billing"], early), late)
    assert whole.subtract(pieces).count() == 0 and pieces.subtract(whole).count() == 0
    again = apply_claim_updates(whole, feed)
    assert again.subtract(whole).count() == 0
    assert whole.count() == whole.select("billing_id").distinct().count()


def test_insert_new_claims_leaves_existing(spark, sf01):
    src = source_tables(spark, sf01)
    feed = feed_tables(spark, sf01)["claim_updates"]
    out = insert_new_claims(src["billing"], feed)
    assert src["billing"].subtract(out).count() == 0
    assert out.count() == out.select("billing_id").distinct().count()
    assert insert_new_claims(out, feed).subtract(out).count() == 0


def test_scd2_versions(spark):
    # Made-up patient and images for the test.
    patients = spark.createDataFrame([(1, "Ana", "Lee", None, "F", "MRN-1")],
                                     SOURCES["patients"].schema)
    updates = spark.createDataFrame(
        [(1, "Ana", "Lee", None, "F", "MRN-1", T(2024, 2, 1)),   # no change
         (1, "ANA", "Lee", None, "F", "MRN-1", T(2024, 3, 1)),   # case counts
         (1, "ANA", "Lee", None, "F", "MRN-1", T(2024, 3, 1)),   # replay
         (2, "Bo", "Kim", None, "M", None, T(2024, 5, 1))], FEEDS["patient_updates"].schema)
    rows = sorted(tuple(r[:5]) for r in scd2_patient_history(patients, updates).collect())
    assert rows == [(1, 1, T(2024, 1, 1), T(2024, 3, 1), False),
                    (1, 2, T(2024, 3, 1), None, True),
                    (2, 1, T(2024, 5, 1), None, True)]


def test_scd2_matches_a_sequential_replay(spark, sf01):
    """Versions equal a per-patient replay of the feed in plain Python."""
    src = source_tables(spark, sf01)
    feed = feed_tables(spark, sf01)["patient_updates"]
    attrs = ["mrn", "first_name", "last_name", "date_of_birth", "gender"]
    rows = {}
    for r in src["patients"].collect():
        rows.setdefault(r["patient_id"], []).append((T(2024, 1, 1), 0, tuple(r[a] for a in attrs)))
    for r in feed.distinct().collect():
        rows.setdefault(r["patient_id"], []).append((r["changed_at"], 1, tuple(r[a] for a in attrs)))
    want = set()
    for pid, hist in rows.items():
        hist.sort(key=lambda x: (x[0], x[1]))
        kept = []
        for ts, _, a in hist:
            if not kept or kept[-1][1] != a:
                kept.append((ts, a))
        for i, (ts, a) in enumerate(kept):
            nxt = kept[i + 1][0] if i + 1 < len(kept) else None
            want.add((pid, i + 1, ts, nxt, nxt is None) + a)
    got = {tuple(r) for r in scd2_patient_history(src["patients"], feed).collect()}
    assert got == want
