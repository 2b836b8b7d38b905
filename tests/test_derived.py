"""Laws of the derived tables and the stand-in generators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.operators.constraints import constraint_violations
from carestar.plans import jobs
from carestar.plans import reports as R
from carestar.plans import synth as G
from carestar.plans.load import load_warehouse, loaded_warehouse
from carestar.session import new_run_dir
from carestar.sources.schemas import SOURCES
from carestar.sources.store import WarehouseStore
from carestar.sources.tables import source_tables


@pytest.fixture(scope="module")
def wh001(spark, sf001):
    return loaded_warehouse(spark, sf001)


def test_pair_summary_top_equals_star_top(spark, sf001, wh001):
    table = jobs.pair_summary_table(spark, sf001)
    assert R.rank_pairs(table, 20).collect() == R.star_top_dx_px_pairs(wh001[1]).collect()
    assert table.count() == table.select(*R.PAIR_LABELS).distinct().count()


def test_weighted_revenue_adds_back(spark, wh001):
    _, wh, _ = wh001
    alloc = R.weighted_bridge_revenue(wh).agg(F.sum("allocated_allowed")).collect()[0][0]
    with_bridge = (wh["fact_encounters"]
                   .join(wh["bridge_encounter_diagnoses"].select("encounter_sk").distinct(),
                         "encounter_sk", "left_semi")
                   .agg(F.sum("total_allowed_amount")).collect()[0][0])
    assert abs(alloc - float(with_bridge)) < 1e-6 * max(1.0, float(with_bridge))


def test_publish_table_round_trip(spark, sf001):
    out = jobs.publish_table(spark, sf001)
    src = source_tables(spark, sf001)
    assert out.count() == src["patients"].count() + 1
    assert "load_ts" in out.columns and out.where("load_ts is null").count() == 0


def test_generators_do_not_depend_on_partitioning(spark, sf001):
    books = source_tables(spark, sf001, ("specialties", "departments", "providers",
                                         "diagnoses", "procedures"))
    a = G.generate_volume(books, 300)
    books2 = {k: v.repartition(5) for k, v in books.items()}
    b = G.generate_volume(books2, 300)
    for name in a:
        assert a[name].subtract(b[name]).count() == 0 and a[name].count() == b[name].count()


def test_generated_sources_load_cleanly(spark, sf001):
    books = source_tables(spark, sf001, ("specialties", "departments", "providers",
                                         "diagnoses", "procedures"))
    gen = G.generate_volume(books, 500)
    src = dict(books)
    src.update(gen)
    for name in gen:
        bad = constraint_violations(src[name], SOURCES[name], src, name,
                                    ("primary_key", "length")).where("violations > 0")
        assert bad.count() == 0, name
    enc = gen["encounters"]
    n = enc.count()
    assert n == 5000
    shares = {r["encounter_type"]: r["count"] / n for r in enc.groupBy("encounter_type").count().collect()}
    assert abs(shares["Outpatient"] - 0.70) < 0.03 and abs(shares["Inpatient"] - 0.12) < 0.03
    assert enc.agg(F.min("encounter_date")).collect()[0][0] >= dt.datetime(2024, 1, 1)
    dx = gen["encounter_diagnoses"].groupBy("encounter_id").agg(
        F.count("*").alias("n"), F.countDistinct("diagnosis_id").alias("d"))
    assert dx.where("n < 1 or n > 4 or n <> d").count() == 0
    px_none = 1 - gen["encounter_procedures"].select("encounter_id").distinct().count() / n
    assert abs(px_none - 1 / 6) < 0.03
    claims = gen["billing"].count() / n
    assert abs(claims - 0.88) < 0.03
    store = WarehouseStore(spark, new_run_dir(spark, "test-generated"))
    summary = {r["table_name"]: r["row_count"] for r in load_warehouse(spark, src, store).collect()}
    assert summary["fact_encounters"] == n


def test_dimensions_round_trip_their_sources(spark, sf001, wh001):
    src, wh, _ = wh001
    pairs = {"dim_specialty": ("specialties", ["specialty_id", "specialty_name", "specialty_code"]),
             "dim_department": ("departments", ["department_id", "department_name", "floor",
                                                "capacity"]),
             "dim_diagnosis": ("diagnoses", ["diagnosis_id", "icd10_code", "icd10_description"]),
             "dim_procedure": ("procedures", ["procedure_id", "cpt_code", "cpt_description"]),
             "dim_patient": ("patients", ["patient_id", "mrn", "first_name", "last_name",
                                          "date_of_birth", "gender"])}
    for dim, (table, cols) in pairs.items():
        key = cols[0].replace("_id", "_key")
        real = wh[dim].where(F.col(key) != -1).select(*cols)
        assert real.subtract(src[table].select(*cols)).count() == 0, dim
        assert src[table].select(*cols).subtract(real).count() == 0, dim
        assert real.count() == src[table].count()
        assert wh[dim].where(F.col(key) <= 0).count() == 1


def test_fact_equals_its_parts(spark, sf001, wh001):
    """Every stored measure equals the separately computed (and reference-checked)
    per-encounter job."""
    _, wh, _ = wh001
    parts = None
    for name in ("date_keys", "child_counts", "billing_rollup", "stay_measures",
                 "readmission_flags"):
        df = getattr(jobs, name)(spark, sf001)
        parts = df if parts is None else parts.join(df, "encounter_id")
    cols = parts.columns
    fact = wh["fact_encounters"].select(*cols)
    assert fact.subtract(parts).count() == 0 and parts.subtract(fact).count() == 0


def test_fact_keys_name_the_resolved_members(spark, sf001, wh001):
    _, wh, _ = wh001
    f = wh["fact_encounters"]
    named = (f.join(wh["dim_patient"].select("patient_key", "patient_id"), "patient_key")
             .join(wh["dim_provider"].select("provider_key", "provider_id"), "provider_key")
             .join(wh["dim_specialty"].select("specialty_key", "specialty_id"), "specialty_key")
             .join(wh["dim_department"].select("department_key", "department_id"),
                   "department_key")
             .join(wh["dim_encounter_type"].select("encounter_type_key",
                                                   F.col("type_name").alias("encounter_type")),
                   "encounter_type_key")
             .select("encounter_id", "patient_id", "provider_id", "specialty_id",
                     "department_id", "encounter_type"))
    want = jobs.resolve_dimension_keys(spark, sf001)
    assert named.count() == f.count()
    assert named.subtract(want).count() == 0 and want.subtract(named).count() == 0
