"""As-of lookups: the next event of the same group, or the latest one so far.

The forward lookup: for every probe (group, time, id) this finds the smallest event time strictly
greater than the probe time among events of the same group, never the probe's
own event. It is the "next encounter after discharge" lookup.

A per-group window would put every row of one group into one task, and one
patient id (the alias for unidentified arrivals) can hold a large share of all
encounters. So the lookup runs in two levels, both bounded. Groups of up to LARGE_GROUP rows
are one bucket each, which answers all their probes on the first level:

1. Per (group, hour bucket): events and probes are sorted by time descending
   within the bucket, and each probe carries the nearest later event of its own
   bucket, plus the one after it for the case where the nearest is its own
   event (a stay discharged before its admission).
2. Per group, over bucket summaries only: each bucket contributes its two
   earliest events. A probe with no answer in its own bucket takes the earliest
   event of the nearest later non-empty bucket (or the next one when that is
   its own event). This level has at most one row per active hour and group.

Probe rows never meet event rows by pairs, so the cost is one sort of the rows
plus a sort of the bucket summaries, whatever the size of one group.

The backward join goes the same two levels the other way. It is the "patient
record valid on admission" lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EVENT, _PROBE = 1, 0

# Groups with more rows than this are divided into time buckets.
LARGE_GROUP = 10_000


def _summary_type(rows: DataFrame) -> str:
    """Type of a bucket summary: its earliest event and the second one."""
    t = rows.schema["t"].dataType.simpleString()
    i = rows.schema["id"].dataType.simpleString()
    return f"struct<t:{t},id:{i},second:struct<t:{t},id:{i}>>"


def next_event_after(events: DataFrame, probes: DataFrame, group: str = "grp",
                     time: str = "t", ident: str = "id", out: str = "next_t",
                     bucket_unit: str = "hour") -> DataFrame:
    """Return (ident, out) for each probe: the earliest event time after it.

    ``events`` and ``probes`` both have columns (group, time, ident), and probe
    idents are unique. Probes with a NULL group or time are left out of the
    result, so a left join of the probes onto it gives them NULL, as it does for
    probes with no later event. An event with the probe's own ident is never
    its answer.
    """
    ev = (events.where(F.col(group).isNotNull() & F.col(time).isNotNull())
          .select(F.col(group).alias("g"), F.col(time).alias("t"), F.col(ident).alias("id"),
                  F.lit(_EVENT).alias("kind")))
    pr = (probes.select(F.col(group).alias("g"), F.col(time).alias("t"),
                        F.col(ident).alias("id"))
          .where(F.col("g").isNotNull() & F.col("t").isNotNull())
          .withColumn("kind", F.lit(_PROBE)))

    rows = ev.unionByName(pr)
    # At most one group in LARGE_GROUP rows is large, so their list is short.
    large = (rows.groupBy("g").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_GROUP)
             .select("g", F.lit(True).alias("large")))
    rows = (rows.join(F.broadcast(large), "g", "left")
            .withColumn("b", F.when(F.col("large"), F.date_trunc(bucket_unit, F.col("t")))).drop("large"))

    # Level 1: inside one (group, bucket), latest time first, probes before
    # events at equal times (so "later" is strict), larger ids first.
    w = Window.partitionBy("g", "b").orderBy(F.col("t").desc(), F.col("kind").asc(),
                                              F.col("id").desc())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    me = F.when(F.col("kind") == _EVENT, F.struct(F.col("t").alias("t"), F.col("id").alias("id")))
    pair = F.when(F.col("kind") == _EVENT,
                  F.struct(me.alias("cur"), F.col("prev").alias("nxt")))
    inside = F.when(F.col("kind") == _PROBE,
                    F.when(F.col("near.cur.id") != F.col("id"), F.col("near.cur.t"))
                    .otherwise(F.col("near.nxt.t")))
    # Each select adds the window columns of one dependency level; all share one
    # sort of the (group, bucket) partition.
    lvl1 = (rows
            .select("*", F.last(me, ignorenulls=True).over(before).alias("prev"))
            .select("*", F.last(pair, ignorenulls=True).over(upto).alias("near"),
                    # The bucket's earliest event with the one after it (the last
                    # event in this ordering).
                    F.last(pair, ignorenulls=True).over(whole).alias("top"),
                    F.row_number().over(w).alias("rn"))
            .select("*", inside.alias("inside"),
                    # Whether any probe of the bucket found nothing inside it.
                    F.max(F.when((F.col("kind") == _PROBE) & inside.isNull(), 1))
                    .over(whole).alias("needs")))

    # Level 2, over one or two summary rows per bucket: an event row carrying the
    # bucket's two earliest events, and a probe row when a probe found nothing
    # inside its own bucket.
    top_of = F.struct(F.col("top.cur.t").alias("t"), F.col("top.cur.id").alias("id"),
                      F.col("top.nxt").alias("second"))
    summary = F.array_compact(F.array(
        F.when(F.col("top").isNotNull(), F.struct(F.lit(_EVENT).alias("kind"),
                                                  top_of.alias("top"))),
        F.when(F.col("needs") == 1, F.struct(F.lit(_PROBE).alias("kind"),
                                             F.lit(None).cast(_summary_type(rows)).alias("top")))))
    brows = (lvl1.where((F.col("rn") == 1) & F.col("b").isNotNull())
             .select("g", "b", F.explode(summary).alias("s"))
             .select("g", "b", "s.kind", "s.top"))
    w2 = Window.partitionBy("g").orderBy(F.col("b").desc(), F.col("kind").asc())
    before2 = w2.rowsBetween(Window.unboundedPreceding, -1)
    upto2 = w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_of = F.struct(F.col("top.t").alias("t"), F.col("top.id").alias("id"))
    later = F.last(F.when(F.col("kind") == _EVENT, first_of), ignorenulls=True).over(before2)
    lvl2 = (brows
            .select("*", later.alias("later"))
            .select("g", "b", "kind",
                    F.last(F.when(F.col("kind") == _EVENT,
                                  F.struct(F.col("top").alias("top"),
                                           F.col("later").alias("later"))),
                           ignorenulls=True).over(upto2).alias("far"))
            .where(F.col("kind") == _PROBE)
            .select("g", "b", "far"))
    # Every probe row meets its bucket's level-2 answer; the probe rows keep the
    # (group, bucket) partitioning of level 1, so only the summary side moves.
    found = (lvl1.where(F.col("kind") == _PROBE).select("g", "b", "id", "inside")
             .join(lvl2, ["g", "b"], "left")
             .select("id", F.coalesce(
                 F.col("inside"),
                 F.when(F.col("far.top.id") != F.col("id"), F.col("far.top.t"))
                 .otherwise(F.coalesce(F.col("far.top.second.t"), F.col("far.later.t"))))
                 .alias("nt")))
    return found.select(F.col("id").alias(ident), F.col("nt").alias(out))


def join_latest_event(probes: DataFrame, events: DataFrame, group: str, time: str, event_time: str,
                      values: list, bucket_unit: str = "day") -> DataFrame:
    """Every probe row with the ``values`` of its group's latest event so far.

    An event counts if its ``event_time`` is at or before the probe's ``time``;
    of events at the same time the one with the greatest values does. Probes
    without such an event, or with a NULL group or time, get NULLs. No probe is
    lost or repeated.
    """
    value = F.struct(*values)
    happened = (events.where(F.col(group).isNotNull() & F.col(event_time).isNotNull())
                .select(F.col(group).alias("g"), F.col(event_time).alias("t"), value.alias("event")))
    asked = probes.select(F.col(group).alias("g"), F.col(time).alias("t"),
                          F.struct(*[F.col(c) for c in probes.columns]).alias("probe"))
    rows = (happened.unionByName(asked, allowMissingColumns=True)
            .withColumn("b", F.date_trunc(bucket_unit, F.col("t"))))
    # Inside one (group, bucket), events come before probes at equal times.
    w = Window.partitionBy("g", "b").orderBy("t", F.col("event").asc_nulls_last())
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inside = (rows.withColumn("near", F.last("event", ignorenulls=True).over(so_far))
              .withColumn("top", F.last("event", ignorenulls=True).over(whole))
              .withColumn("rn", F.row_number().over(w)))
    # One row per bucket: the last event of the buckets before it.
    earlier = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (inside.where("rn = 1 AND g IS NOT NULL")
               .select("g", "b", F.last("top", ignorenulls=True).over(earlier).alias("far")))
    return (inside.where("probe IS NOT NULL").join(buckets, ["g", "b"], "left")
            .withColumn("found", F.coalesce("near", "far")).select("probe.*", "found.*"))
