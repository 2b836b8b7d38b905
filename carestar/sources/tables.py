"""Readers for the source extracts and the change feeds.

Every table is read with its declared schema. The file's own schema is checked
first (a Parquet footer read, no data scan): a missing declared column or one
stored with another type fails the read, rather than turning into NULLs or a
silent cast. Extra columns are ignored, and no value is trimmed, filtered or
deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.sources.schemas import FEEDS, SOURCE_ORDER, SOURCES, TableSpec


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampNTZType):
        # Zone-less timestamps are declared; a zoned column would shift values.
        return isinstance(found, T.TimestampNTZType)
    return found == declared


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one Parquet table with its declared schema, failing on mismatch."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for col, declared in spec.columns:
        if col not in found:
            problems.append(f"{spec.name}.{col} is missing")
        elif not _same_type(found[col], declared):
            problems.append(f"{spec.name}.{col} is {found[col].simpleString()}, "
                            f"declared {declared.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return spark.read.schema(spec.schema).parquet(path).select(*spec.names)


def source_tables(spark: SparkSession, root: str, names=SOURCE_ORDER) -> dict:
    """The ten source extracts under ``root`` as DataFrames keyed by table name."""
    return {n: read_table(spark, table_path(root, n), SOURCES[n]) for n in names}


def feed_tables(spark: SparkSession, root: str,
                names=("patient_updates", "claim_updates")) -> dict:
    """Change feeds by name: by default those of patients and claims."""
    return {n: read_table(spark, table_path(root, n), FEEDS[n]) for n in names}


def read_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per source table: its row count and number of declared columns.

    The schemas of all files of a table are merged first, in a Spark job, so a
    part file whose column has another type than the rest fails the read.
    """
    for name in SOURCE_ORDER:
        spark.read.option("mergeSchema", True).parquet(table_path(root, name))
    src = source_tables(spark, root)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(SOURCES[name].columns)).alias("column_count"))
             for name, df in src.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
