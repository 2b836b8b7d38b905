"""Keyed writes: Type 1 upsert, insert-if-absent and stable surrogate keys."""

from __future__ import annotations

import copy

from carestar.operators.keyed import assign_surrogate_keys, insert_if_absent, upsert


def test_upsert_overwrites_with_nulls_and_keeps_missing(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, v string, sk long")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k long, v string")
    batch = batch.withColumn("sk", batch.k * 100)
    got = {r["k"]: (r["v"], r["sk"]) for r in upsert(target, batch, "k", keep=("sk",)).collect()}
    assert got == {1: ("a", 10), 2: (None, 20), 3: ("c", 300)}


def test_insert_if_absent_collapses_repeats(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    batch = spark.createDataFrame([(1, "z"), (2, "b"), (2, "b"), (3, "c")], "k long, v string")
    got = sorted(tuple(r) for r in insert_if_absent(target, batch, "k").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_surrogate_keys_stable_and_partition_free(spark):
    ids = spark.createDataFrame([(i,) for i in (5, 3, 9, 2 ** 21 + 1, 7)], "pid long")
    first = {r["pid"]: r["k"] for r in assign_surrogate_keys(None, ids, "pid", "k").collect()}
    again = {r["pid"]: r["k"] for r in
             assign_surrogate_keys(None, ids.repartition(3), "pid", "k").collect()}
    assert first == again
    assert sorted(first.values()) == [1, 2, 3, 4, 5]
    existing = spark.createDataFrame(list(first.items()), "pid long, k long")
    more = spark.createDataFrame([(4,), (5,), (1,)], "pid long")
    out = assign_surrogate_keys(existing, more, "pid", "k").collect()
    keys = {r["pid"]: (r["k"], r["is_new"]) for r in out}
    assert all(keys[p] == (k, False) for p, k in first.items())
    assert keys[1] == (6, True) and keys[4] == (7, True)


def test_sparse_ids_rank_the_same_with_any_ranges(spark, monkeypatch):
    """Very sparse made-up ids take quantile ranges; keys stay the global rank."""
    import carestar.operators.keyed as K

    ids = [(i * 7_919_000_000_003 % (1 << 62),) for i in range(1, 400)]
    df = spark.createDataFrame(ids, "pid long")
    monkeypatch.setattr(K, "MAX_FIXED_RANGES", 3)
    got = {r["pid"]: r["k"] for r in assign_surrogate_keys(None, df, "pid", "k", key_range=16)
           .collect()}
    want = {pid: i + 1 for i, (pid,) in enumerate(sorted(ids))}
    assert got == want
    dense = {r["pid"]: r["k"] for r in assign_surrogate_keys(None, df, "pid", "k").collect()}
    assert dense == want


def test_stored_table_gives_the_ranges(spark):
    """Ranges fitted to a larger made-up table leave the keys as they are."""
    stored = spark.range(0, 5000, 7)
    batch = stored.where("id % 3 = 0")
    keys = assign_surrogate_keys(None, batch, "id", "k", key_range=64, spread=stored).collect()
    assert {r["id"]: r["k"] for r in keys} == {i: n for n, i in enumerate(range(0, 5000, 21), 1)}
