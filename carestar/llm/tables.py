"""Tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestar.session import new_run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write df to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks and nothing upstream is computed twice.
    The write's shuffle files go as soon as it is done.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm-{label}")
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
