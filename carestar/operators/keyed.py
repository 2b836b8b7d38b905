"""Keyed writes over DataFrames: Type 1 upsert, insert-if-absent, latest version
per key and stable surrogate keys.

Parquet tables cannot be updated in place, so each operator returns the merged
table; the store writes it to a new version folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_list(key):
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(df: DataFrame, key, order_col: str, earliest: bool = False) -> DataFrame:
    """One row per key: the row with the latest (or earliest) ``order_col``.

    Exact replays collapse. The choice is a max/min aggregate over a struct led by
    ``order_col``, so it is deterministic, partially aggregated before the shuffle
    (a hot key is reduced map-side) and never collects a group.
    """
    keys = _as_list(key)
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in others])
    pick = F.min(packed) if earliest else F.max(packed)
    return (df.groupBy(*keys).agg(pick.alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [order_col] + others])
            .select(*df.columns))


def upsert(target: DataFrame | None, batch: DataFrame, key, keep=()) -> DataFrame:
    """Type 1 merge of ``batch`` into ``target`` on ``key``.

    Keys in the batch take every attribute from it, NULLs included; columns in
    ``keep`` (such as a surrogate key) stay as the target has them. Keys only in
    the target stay unchanged, keys only in the batch are inserted (``keep``
    columns then come from the batch), nothing is deleted. The side is chosen by a presence marker, not by coalescing values,
    so a NULL in the batch overwrites. ``batch`` must be unique on ``key``.
    """
    keys = _as_list(key)
    if target is None:
        return batch
    cols = [c for c in target.columns]
    t = target.withColumn("_in_t", F.lit(True))
    b = batch.withColumn("_in_b", F.lit(True))
    j = t.alias("t").join(b.alias("b"), keys, "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c not in batch.columns:
            out.append(F.col(f"t.{c}").alias(c))
        elif c in keep:
            out.append(F.when(F.col("t._in_t"), F.col(f"t.{c}"))
                       .otherwise(F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.when(F.col("b._in_b"), F.col(f"b.{c}"))
                       .otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(*out)


def replace_rows(target: DataFrame | None, batch: DataFrame, key) -> DataFrame:
    """Upsert for batches that carry whole rows: target rows whose key is in the
    batch are dropped and the batch rows added.

    Equal to ``upsert`` when every batch row is complete (including the columns
    ``upsert`` would keep). The batch keys are broadcast after a size check, so
    a refresh touching a small share of a large table drops the old rows
    without shuffling the table.
    """
    keys = _as_list(key)
    if target is None:
        return batch
    from carestar.operators.joins import broadcast_if_small

    ids = broadcast_if_small(batch.select(*keys))
    return (target.join(ids, keys, "left_anti").select(*target.columns)
            .unionByName(batch.select(*target.columns)))


def insert_if_absent(target: DataFrame | None, batch: DataFrame, key) -> DataFrame:
    """Add the batch rows whose key the target lacks; existing rows stay as they are.

    Repeated keys in the batch collapse to one row, chosen deterministically (the
    smallest row in column order).
    """
    keys = _as_list(key)
    others = [c for c in batch.columns if c not in keys]
    if others:
        packed = F.min(F.struct(*[F.col(c) for c in others])).alias("_v")
        dedup = (batch.groupBy(*keys).agg(packed)
                 .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])
                 .select(*batch.columns))
    else:
        dedup = batch.distinct()
    if target is None:
        return dedup
    fresh = dedup.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


# Natural keys are ranked inside value ranges holding about this many ids, so no
# window ever spans more than a range; the ranges are then laid end to end.
KEY_RANGE = 1 << 20
# Beyond this many fixed-width ranges (very sparse ids), ranges are cut at
# approximate quantiles of the ids instead, so there are about n / KEY_RANGE.
MAX_FIXED_RANGES = 100_000


def _with_ranges(new: DataFrame, natural_key: str, key_range: int, spread: DataFrame | None) -> DataFrame:
    """Add ``_r``, a range index that never decreases with the natural key.

    Keys come out as base + global rank among the new ids, so where the ranges
    are cut changes nothing but the size of the windows. They may thus be fitted
    to ``spread``, a table that holds the new ids among others, which is cheaper
    than working out the new ids once more.
    """
    if not isinstance(new.schema[natural_key].dataType, T.IntegralType):
        # Non-integer keys (short curated lists such as encounter types).
        return new.withColumn("_r", F.lit(0))
    spread = new if spread is None else spread
    stats = spread.agg(F.count(F.lit(1)).alias("n"), F.min(natural_key).alias("lo"),
                    F.max(natural_key).alias("hi")).collect()[0]
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n or n <= key_range:
        return new.withColumn("_r", F.lit(0))
    if (hi - lo) // key_range <= MAX_FIXED_RANGES:
        return new.withColumn("_r", F.expr(f"`{natural_key}` div {key_range}"))
    from pyspark.ml.feature import Bucketizer

    parts = -(-n // key_range)
    cuts = spread.approxQuantile(natural_key, [i / parts for i in range(1, parts)],
                              1.0 / (4 * parts))
    splits = [float("-inf")] + sorted({float(c) for c in cuts}) + [float("inf")]
    dbl = new.withColumn("_d", F.col(natural_key).cast("double"))
    return (Bucketizer(splits=splits, inputCol="_d", outputCol="_r").transform(dbl)
            .drop("_d"))


def _running_total(ids: DataFrame, natural_key: str, amount: str, key_range: int,
                   spread: DataFrame | None = None) -> DataFrame:
    """Add ``_before``, the total ``amount`` of all smaller natural keys (unique in ``ids``)."""
    ids = _with_ranges(ids, natural_key, key_range, spread)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = ids.groupBy("_r").agg(F.sum(amount).alias("_size")).select(
        "_r", F.sum("_size").over(before(Window.orderBy("_r"))).alias("_off"))
    inside = F.sum(amount).over(before(Window.partitionBy("_r").orderBy(natural_key)))
    # One row per range: small, and AQE broadcasts it once its size is known.
    return (ids.withColumn("_in", inside).join(offsets, "_r")
            .withColumn("_before", F.coalesce("_off", F.lit(0)) + F.coalesce("_in", F.lit(0)))
            .drop("_r", "_off", "_in"))


def assign_surrogate_keys(existing: DataFrame | None, batch: DataFrame, natural_key: str,
                          key_col: str, key_range: int = KEY_RANGE,
                          spread: DataFrame | None = None) -> DataFrame:
    """Stable surrogate keys for every natural key in ``existing`` or ``batch``.

    Returns (natural_key, key_col, is_new). Known ids keep their key. New ids get
    keys above the largest existing one (at least 1, since -1 is the unknown
    member and 0 is never used), in natural-key order, so the result depends only
    on the sets of ids: not on partitioning, row order or how often it runs.
    ``existing`` holds (natural_key, key_col); the unknown member is left out.
    If ``batch`` is costly to work out, ``spread`` may name a stored table with its ids.
    """
    ids = batch.select(natural_key).where(F.col(natural_key).isNotNull()).distinct()
    if existing is not None:
        known = (existing.select(natural_key, key_col)
                 .where(F.col(natural_key).isNotNull() & (F.col(key_col) > 0)))
        base_row = known.agg(F.max(key_col).alias("m")).collect()[0]
        base = int(base_row["m"] or 0)
        new = ids.join(known.select(natural_key), natural_key, "left_anti")
    else:
        known, base = None, 0
        new = ids
    fresh = (_running_total(new.withColumn("_one", F.lit(1)), natural_key, "_one", key_range,
                            spread)
             .select(natural_key, (F.lit(base) + F.col("_before") + 1).cast("bigint").alias(key_col),
                     F.lit(True).alias("is_new")))
    if known is None:
        return fresh
    return known.withColumn("is_new", F.lit(False)).unionByName(fresh)


def assign_version_keys(existing: DataFrame | None, versions: DataFrame, natural_key: str,
                        key_col: str, key_range: int = KEY_RANGE) -> DataFrame:
    """Stable surrogate keys for members that keep history.

    ``versions`` numbers the versions of each natural key 1, 2, 3 and so on.
    Returns (natural_key, version, key_col) for each of them: a version in
    ``existing`` keeps its key, and new ones get consecutive keys above the largest. Only one
    row per natural key is ranked, so a member with very many versions costs no more.
    """
    counts = versions.groupBy(natural_key).agg(F.max("version").alias("_all"))
    if existing is None:
        known, base = None, 0
        new = counts.withColumn("_old", F.lit(0))
    else:
        known = existing.where(F.col(key_col) > 0).select(natural_key, "version", key_col)
        base = int(known.agg(F.max(key_col)).collect()[0][0] or 0)
        old = known.groupBy(natural_key).agg(F.max("version").alias("_old"))
        new = counts.join(old, natural_key, "left").withColumn("_old", F.coalesce("_old", F.lit(0)))
    new = new.withColumn("_more", F.col("_all") - F.col("_old")).where("_more > 0")
    fresh = (versions.select(natural_key, "version")
             .join(_running_total(new, natural_key, "_more", key_range), natural_key)
             .where("version > _old")
             .select(natural_key, "version", (F.lit(base) + F.col("_before") + F.col("version")
                                              - F.col("_old")).cast("bigint").alias(key_col)))
    if known is None:
        return fresh
    return known.join(versions, [natural_key, "version"], "left_semi").unionByName(fresh)
