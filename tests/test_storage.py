"""What a load reads, moves and writes, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from carestar.operators.constraints import foreign_key_violations
from carestar.session import new_run_dir
from carestar.sources.store import WarehouseStore


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_orphans_of_several_parents(spark):
    child = spark.createDataFrame([(1, 7), (1, 8), (2, 9), (3, None), (None, 9)], "a long, b int")
    parents = {"p": spark.createDataFrame([(1,), (4,)], "a long"),
               "q": spark.createDataFrame([(7,), (7,), (None,)], "b int")}
    found = foreign_key_violations(child, "child", [("a", "p", "a"), ("b", "q", "b")], parents)
    assert {r["column_name"]: r["violations"] for r in found.collect()} == {"a": 2, "b": 3}
    # Child rows are added up before they move, never joined with a parent one by one.
    assert "LeftAnti" not in found._jdf.queryExecution().executedPlan().toString()


def test_rows_joined_on_the_key_are_written_where_they_are(spark):
    for size in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(size, "-1")
    try:
        ids = spark.range(1000).select(F.col("id").alias("encounter_id"))
        joined = ids.join(ids.withColumn("n", F.lit(1)), "encounter_id")
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert shuffles(joined.repartition(parts, "encounter_id")) == shuffles(joined)
        store = WarehouseStore(spark, new_run_dir(spark, "parts"))
        path, n = store.write_version("fact_encounters", joined, "load")
        assert n == 1000 and store.read(path).count() == 1000
        for line in path.split("\n"):
            folder = line.split("|")[0]
            files = spark.read.parquet(folder).select("part", F.input_file_name().alias("f")).distinct()
            assert files.count() == files.select("part").distinct().count() <= parts
    finally:
        for size in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(size)
