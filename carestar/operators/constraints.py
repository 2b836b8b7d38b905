"""Constraint violation counts.

Parquet tables enforce no primary, unique, not-null, length or foreign-key
constraint, so they are counted before anything is published. Each table costs
one aggregate pass for NULLs and lengths, one grouped count per key, and one
for all its foreign keys together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.checks import union_all
from carestar.sources.schemas import TableSpec

VIOLATION_COLUMNS = ["table_name", "check_name", "column_name", "violations"]


def _row(df: DataFrame, table: str, check: str, column: str, count_col) -> DataFrame:
    return df.agg(F.coalesce(count_col, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"), "violations")


def key_violations(df: DataFrame, table: str, key: tuple, check: str = "primary_key",
                   allow_null: bool = False) -> DataFrame:
    """Rows whose key is NULL (unless allowed) or occurs more than once, every
    copy counted."""
    label = ",".join(key)
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    if allow_null:
        groups = groups.where(~null_key)
        bad = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
    else:
        bad = F.sum(F.when(null_key | (F.col("n") > 1), F.col("n")).otherwise(0))
    return _row(groups, table, check, label, bad)


ALL_CHECKS = ("primary_key", "unique", "not_null", "length", "foreign_key")


def constraint_violations(df: DataFrame, spec: TableSpec, parents: dict | None = None,
                          table: str | None = None, checks=ALL_CHECKS) -> DataFrame:
    """(table_name, check_name, column_name, violations) for one table.

    Checks: primary_key, unique, not_null, length and foreign_key. ``parents``
    maps a parent table name to its DataFrame; foreign keys to tables not given
    are skipped. Every check appears, even with zero violations.
    """
    name = table or spec.name
    parts = []
    if spec.key and "primary_key" in checks:
        parts.append(key_violations(df, name, spec.key))
    for u in (spec.unique if "unique" in checks else ()):
        parts.append(key_violations(df, name, (u,) if isinstance(u, str) else u, "unique",
                                    allow_null=True))
    aggs, labels = [], []
    for col in (spec.required if "not_null" in checks else ()):
        if col in spec.key:
            continue
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"nn_{len(aggs)}"))
        labels.append(("not_null", col))
    for col, limit in (spec.lengths.items() if "length" in checks else ()):
        aggs.append(F.count_if(F.char_length(F.col(col)) > limit).alias(f"ln_{len(aggs)}"))
        labels.append(("length", col))
    if aggs:
        one = df.agg(*aggs)
        stack = ", ".join(f"'{chk}', '{col}', cast(`{one.columns[i]}` as bigint)"
                          for i, (chk, col) in enumerate(labels))
        parts.append(one.selectExpr(f"stack({len(labels)}, {stack}) as "
                                    "(check_name, column_name, violations)")
                     .select(F.lit(name).alias("table_name"), "check_name", "column_name",
                             "violations"))
    fks = [(col, parent, pcol) for col, parent, pcol in
           (spec.parents if "foreign_key" in checks else ()) if parents and parent in parents]
    if fks:
        parts.append(foreign_key_violations(df, name, fks, parents))
    return union_all(parts)


def foreign_key_violations(df: DataFrame, table: str, fks: list, parents: dict) -> DataFrame:
    """Non-null child values with no parent row, for all foreign keys of a table.

    The key columns and the parents' keys are stacked into (number of the foreign
    key, value) and grouped together; a value that only child rows have is an
    orphan. Repeats are added up before anything is shuffled, so a large parent
    costs its own keys and never one row per child row. One row per foreign key,
    zero included.
    """
    integral = all(isinstance(df.schema[c].dataType, T.IntegralType) for c, _, _ in fks)
    vtype = "bigint" if integral else "string"
    children = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("fk"), F.col(c).cast(vtype).alias("v"), F.lit(1).alias("child"))
        for i, (c, _, _) in enumerate(fks)])))
    keys = [parents[p].select(F.lit(i).alias("fk"), F.col(pc).cast(vtype).alias("v"), F.lit(0).alias("child"))
            for i, (_, p, pc) in enumerate(fks)]
    orphans = (union_all([children, *keys]).where(F.col("v").isNotNull())
               .groupBy("fk", "v").agg(F.sum("child").alias("n"), F.min("child").alias("lone"))
               .where("lone = 1").groupBy("fk").agg(F.sum("n").alias("n")))
    spark = df.sparkSession
    every = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(fks)], "fk int, column_name string")
    return (every.join(orphans, "fk", "left")
            .select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("check_name"),
                    "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations")))
