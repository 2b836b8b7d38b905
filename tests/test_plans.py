"""Plan checks: no nested-loop or cartesian joins, no Python evaluation, column
pruning and filter pushdown reach the Parquet scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from carestar.plans import facts as FX
from carestar.plans import jobs
from carestar.sources.tables import source_tables

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["monthly_encounters", "top_dx_px_pairs", "readmission_rate",
                                  "revenue_by_specialty", "next_encounter",
                                  "readmission_flags", "child_counts", "billing_rollup",
                                  "star_monthly_encounters", "star_top_dx_px_pairs",
                                  "star_readmission_rate", "star_revenue_by_specialty",
                                  "upsert_patients_from_updates", "apply_claim_updates",
                                  "scd2_patient_history", "weighted_bridge_revenue"])
def test_no_pairwise_joins_or_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.monthly_encounters(spark, sf001))
    scans = [ln for ln in text.splitlines() if ln.strip().startswith("ReadSchema")]
    enc = [ln for ln in scans if "encounter_type" in ln]
    assert enc and all("discharge_date" not in ln and "department_id" not in ln for ln in enc)


def test_slice_filter_reaches_the_scan(spark, sf001):
    src = source_tables(spark, sf001)
    start = dt.datetime(2025, 6, 24)
    sl = src["encounters"].where(src["encounters"].encounter_date >= start)
    text = plan_text(FX.date_keys(sl))
    assert "PushedFilters: [IsNotNull(encounter_date), GreaterThanOrEqual(encounter_date" in text
