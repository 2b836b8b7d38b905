"""Revenue shares in whole cents, patient counts of longer periods and table digests."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carestar.plans import audits as A
from carestar.plans import reports as R
from carestar.plans.load import loaded_warehouse


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    return loaded_warehouse(spark, sf001)


def test_shares_add_up_and_differ_by_a_cent_at_most(loaded):
    wh = loaded[1]
    totals = {r.encounter_id: r.total_allowed_amount for r in wh["fact_encounters"].collect()}
    shares = defaultdict(list)
    for r in wh["diagnosis_revenue_shares"].collect():
        shares[r.encounter_id].append(r)
    assert sum(map(len, shares.values())) == wh["bridge_encounter_diagnoses"].count()
    for encounter, rows in shares.items():
        own = [r.allowed_share for r in rows]
        assert sum(own) == totals[encounter] and max(own) - min(own) <= Decimal("0.01")
        assert {r.allocation_factor for r in rows} == {round(Decimal(1) / len(rows), 5)}


def test_left_over_cents_go_to_the_first_diagnoses(spark):
    wh = {"fact_encounters": spark.createDataFrame([(1, 10, Decimal("1.00"))],
                                                   "encounter_sk long, encounter_id long, total_allowed_amount decimal(14,2)"),
          "dim_diagnosis": spark.createDataFrame([(i, 100 - i) for i in range(6)], "diagnosis_key long, diagnosis_id long"),
          "bridge_encounter_diagnoses": spark.createDataFrame(
              [(1, 0, None), (1, 1, 2), (1, 2, 2), (1, 3, 1), (1, 4, None), (1, 5, None)],
              "encounter_sk long, diagnosis_key long, diagnosis_sequence short")}
    found = {r.diagnosis_id: str(r.allowed_share) for r in R.diagnosis_revenue_shares(wh).collect()}
    assert found == {97: "0.17", 98: "0.17", 99: "0.17", 95: "0.17", 96: "0.16", 100: "0.16"}


def test_longer_periods_from_monthly_summaries(loaded):
    src = loaded[0]
    parts = (src["encounters"], src["providers"], src["specialties"])
    found = {tuple(r[:3]): (r[3], r[4]) for r in R.patient_counts_by_period(R.patient_sketches(*parts)).collect()}
    rows = src["encounters"].join(R.provider_specialty(*parts[1:]), "provider_id")
    exact = {}
    for period in R.PERIODS:
        start = F.trunc("encounter_date", period).alias("start")
        counts = (F.count(F.lit(1)), F.count_distinct("patient_id"))
        exact |= {(period, r[0], r[1]): r[2:] for r in rows.groupBy(start, "specialty_name").agg(*counts).collect()}
        exact |= {(period, r[0], None): r[1:] for r in rows.groupBy(start).agg(*counts).collect()}
    assert found.keys() == exact.keys()
    assert all(found[k][0] == n and abs(found[k][1] - patients) <= 0.05 * patients
               for k, (n, patients) in exact.items())


def test_digest_sees_one_value_but_not_the_order(loaded):
    fact = loaded[1]["fact_encounters"]
    digest = lambda df: A.table_digest(df).collect()[0][0]
    some = fact.agg(F.min("encounter_id")).first()[0]
    changed = fact.withColumn("days_to_next_encounter", F.when(F.col("encounter_id") == some, F.lit(12345))
                              .otherwise(F.col("days_to_next_encounter")))
    assert digest(fact.orderBy(F.desc("encounter_id"))) == digest(fact) != digest(changed)
