"""Near-duplicate embeddings by exact cosine, compared tile by tile.

Vectors are turned onto their principal axes, so that a few leading dimensions
carry most of each product. A pair is dropped as soon as the product so far,
plus the most that the remaining dimensions could add (the product of the two
remaining norms), stays below the threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.llm.components import components
from carestar.llm.tables import saved

MIN_COSINE = 0.93
TILE_ROWS = 2048
STEP_DIMENSIONS = 16
# Product sums in another order differ by rounding; a bound must be missed by more than that.
ROUNDING = 1e-9


def _points(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of one Arrow list column as unit rows, padded with zeros to a width."""
    lengths = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten(), np.float64)
    # Scaled first, so that squares neither overflow nor vanish.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes, as columns, by falling share of the vectors' squared length."""
    def moments(batches):
        total = np.zeros((width, width))
        for batch in batches:
            points = _points(batch.column("embedding"), width)
            total += points.T @ points
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "value"])
    rows = vectors.select("embedding").mapInArrow(moments, "i long, j long, value double") \
        .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    matrix = np.zeros((width, width))
    matrix[rows["i"], rows["j"]] = rows["value"]
    return np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with a product of at least the threshold."""
    rest = lambda x: np.sqrt(np.cumsum((x ** 2)[:, ::-1], axis=1)[:, ::-1])
    rest_a, rest_b = rest(a), rest(b)
    at, width = STEP_DIMENSIONS, a.shape[1]
    product = a[:, :at] @ b[:, :at].T
    bound = product + np.outer(rest_a[:, at], rest_b[:, at]) if at < width else product
    i, j = np.nonzero(bound >= threshold - ROUNDING)
    product = product[i, j]
    while at < width:
        step = slice(at, at + STEP_DIMENSIONS)
        product = product + np.einsum("ij,ij->i", a[i, step], b[j, step])
        at += STEP_DIMENSIONS
        bound = product + rest_a[i, at] * rest_b[j, at] if at < width else product
        keep = bound >= (threshold - ROUNDING if at < width else threshold)
        i, j, product = i[keep], j[keep], product[keep]
    keep = product >= threshold
    return i[keep], j[keep]


def _lowest_reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes the lowest number that the pairs reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(threshold: float):
    """Per tile pair: each vector's number of links, and links that connect what all pairs would."""
    def run(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        low, high = key[-2:]
        tile = tile.sort_values("first", ignore_index=True)
        points = np.frombuffer(b"".join(tile["point"]), np.float64).reshape(len(tile), -1)
        own = tile["own"].to_numpy()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        i, j = close_pairs(points[left], points[right], threshold)
        i, j = left[i], right[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        copies, first = tile["copies"].to_numpy(), tile["first"].to_numpy()
        links = np.bincount(i, copies[j], len(tile)) + np.bincount(j, copies[i], len(tile))
        lowest = _lowest_reached(len(tile), i, j)
        some = links > 0
        return pd.DataFrame({"a": first[some], "b": first[lowest][some], "links": links[some].astype(np.int64)})
    return run


def linked_vectors(vectors: DataFrame, threshold: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of vectors (vec_id, embedding, label).

    Vectors of one label and length are linked at a cosine of at least the
    threshold. n_links counts the other vectors linked directly, component_id
    is the smallest vec_id that links reach, and the vector with that id is
    kept. Null, empty and all-zero vectors, those with a null or non-finite
    component and those without a label link with nothing. Equal vectors are
    compared once and counted as often as they occur.

    Every tile of a label meets every other, so the work grows with the square
    of the largest label's different vectors; tasks stay at two tiles each.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"))
    distinct = saved(rows.where("embedding is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-width // STEP_DIMENSIONS) * STEP_DIMENSIONS
    axes = principal_axes(distinct, width)

    def turn(batches):
        for batch in batches:
            points = _points(batch.column("embedding"), width) @ axes
            yield batch.select(["label", "first", "copies", "size"]).append_column(
                "point", pa.array([p.tobytes() for p in points], pa.binary()))
    turned = distinct.select("label", "first", "copies", F.size("embedding").alias("size"), "embedding").mapInArrow(
        turn, f"label {dict(rows.dtypes)['label']}, first {dict(rows.dtypes)['vec_id']}, copies long, size int, "
              "point binary")
    tiles = distinct.groupBy("label", F.size("embedding").alias("size")).agg(
        F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    found = saved(
        turned.join(tiles, ["label", "size"])
        .withColumn("own", F.pmod(F.xxhash64("first"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy("label", "size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .applyInPandas(_compare(threshold), "a long, b long, links long"), "vector-links")

    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = distinct.join(links, distinct["first"] == links.a, "left").drop("a") \
        .join(components(found), F.col("first") == F.col("node"), "left") \
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component_id"))
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
