"""Each job that has a reference query returns exactly that query's rows.

The reference queries restate the jobs' definitions in DuckDB SQL over the
same Parquet tables, independently of the Spark code. They run on the regular
tables and on the copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from carestar.plans import jobs, reference_sql, reference_sql_names
from helpers import duck_rows, same_multiset, spark_rows

# Their row order is part of the answer (with ties broken the same way on both sides).
ORDERED = {"top_dx_px_pairs", "monthly_encounters", "readmission_rate", "revenue_by_specialty"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(root, reference_sql(name))
    ok, extra, missing = same_multiset(got, want)
    assert ok, f"{name}: extra {extra} missing {missing}"
    assert len(got) > 0
    if name in ORDERED:
        assert got == want


def test_approximate_monthly_counts_within_five_percent(spark, sf01):
    exact = {tuple(r[:3]): r["unique_patients"] for r in jobs.monthly_encounters(spark, sf01).collect()}
    approx = {tuple(r[:3]): r["unique_patients_approx"]
              for r in jobs.monthly_encounters_approx(spark, sf01).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
