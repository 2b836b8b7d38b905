"""Audit check rows: (check_name, actual, expected, passed).

passed is actual <=> expected (null-safe equality), so a NULL actual never
passes against a number. Each check is a one-row aggregate DataFrame; a report
is their union, so a failing check never hides the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_TYPE = "decimal(38,2)"


def check(df: DataFrame, name: str, actual: Column, expected: Column) -> DataFrame:
    """One check row computed from a one-row aggregate over ``df``.

    ``actual`` and ``expected`` are aggregate expressions over ``df``.
    """
    return (df.agg(actual.cast(CHECK_TYPE).alias("actual"),
                   expected.cast(CHECK_TYPE).alias("expected"))
            .select(F.lit(name).alias("check_name"), "actual", "expected",
                    F.col("actual").eqNullSafe(F.col("expected")).alias("passed")))


def check_values(name: str, actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """One check row from two one-row, one-column DataFrames (actual, expected).

    The two scalars are stacked and folded in one aggregate, so no join is needed.
    """
    a = actual_df.select(F.lit(0).alias("side"),
                         F.col(actual_df.columns[0]).cast(CHECK_TYPE).alias("v"))
    e = expected_df.select(F.lit(1).alias("side"),
                           F.col(expected_df.columns[0]).cast(CHECK_TYPE).alias("v"))
    both = a.unionByName(e)
    return check(both, name,
                 F.max(F.when(F.col("side") == 0, F.col("v"))),
                 F.max(F.when(F.col("side") == 1, F.col("v"))))


def scalar(df: DataFrame, expr: Column, alias: str = "v") -> DataFrame:
    """A one-row, one-column aggregate."""
    return df.agg(expr.alias(alias))


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
