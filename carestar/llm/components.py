"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carestar.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that a link (a, b) names.

    component is the smallest node reachable, the node itself included.
    Each round moves every node to its first neighbour (or itself) in some
    order, and carries the links along, which keeps components connected.
    Ids order the even rounds, so that a star around its smallest member is
    done at once; a fresh hash orders the odd ones, so that long chains shrink
    by a constant share too. No round gathers a node's neighbours in one place.
    """
    edges = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct() \
        .withColumn("at", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        rank = (lambda c: F.struct(F.xxhash64(F.lit(turn), c), c)) if turn % 2 else (lambda c: F.struct(c))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("best"))
        moves = saved(first.select(
            F.col("a").alias("at"),
            F.when(F.col("best") < rank(F.col("a")), F.col("best")[_last(first)]).otherwise(F.col("a"))
            .alias("to")), "moves")
        labels = saved(labels.join(moves, "at", "left")
                       .select("node", F.coalesce("to", "at").alias("at")), "labels")
        edges = saved(
            edges.join(moves.select(F.col("at").alias("a"), F.col("to").alias("to_a")), "a")
            .join(moves.select(F.col("at").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(), "links")
        turn += 1
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")


def _last(df: DataFrame) -> str:
    return df.schema["best"].dataType.fieldNames()[-1]
