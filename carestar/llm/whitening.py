"""Whitening of embeddings: uncorrelated components of equal variance.

Equal vectors are grouped first, so each distinct one is read, multiplied and
turned once, with its number of copies as its weight in the covariance. The
results are then joined back to all rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.llm.tables import saved

COMPONENTS = 32
SCALE = 64
SHIFT = 1_000_000

# Beyond this a scaled entry counts as the bound.
LARGEST = 1 << 30
# A direction counts as flat below this share of the largest variance.
FLAT = 1e-12
# A vector with at least this share of all rows is joined by a broadcast: there are at most 1 / share of them.
COMMON = 1 / 1000


def _vectors(column: pa.Array, width: int, dtype=np.int64) -> np.ndarray:
    """A matrix from packed vectors of one width."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), width)


def scaled_entries(vectors: DataFrame, width: int) -> DataFrame:
    """(vec_id, x): each entry times SCALE, rounded down, plus SHIFT, as packed integers."""
    def run(batches):
        for batch in batches:
            entries = np.asarray(batch.column("embedding").flatten(), np.float64).reshape(-1, width)
            x = np.clip(np.floor(entries * SCALE), -LARGEST, LARGEST).astype(np.int64) + SHIFT
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([own.tobytes() for own in x], pa.binary())], ["vec_id", "x"])
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {dict(vectors.dtypes)['vec_id']}, x binary")


def weighted_products(rows: DataFrame, width: int, points: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum over all rows of copies * (p outer p), where points reads the rows' p from a batch."""
    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            p = points(batch)
            total += (p * np.asarray(batch.column("copies"))[:, None]).T @ p
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.table({"i": i, "j": j, "value": total.ravel()}).to_batches()[0]
    found = rows.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(
        F.sum("value").alias("value")).toPandas()
    matrix = np.zeros((width, width))
    matrix[found["i"], found["j"]] = found["value"]
    return (matrix + matrix.T) / 2


def entry_sums(distinct: DataFrame, width: int) -> np.ndarray:
    """The exact sum of each dimension over all rows, as Python integers."""
    def run(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.asarray(batch.column("copies")) @ _vectors(batch.column("x"), width)
        yield pa.table({"i": np.arange(width), "total": total}).to_batches()[0]
    rows = distinct.mapInArrow(run, "i long, total long").groupBy("i").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect()
    return np.array([int(row.total) for row in rows], object)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for each usable row of vectors.

    vectors has columns vec_id and embedding; other columns are left out, and so
    are vectors that are null or hold null or non-finite entries. Lengths can't
    be mixed: only vectors of the most common one are used (the longer of
    equals). The covariance is that of all n usable rows, repeated ones
    included. whitened holds each row's values along the components of largest
    variance, explained their shares of the total variance; directions in which
    nothing varies are left out, so equal vectors alone give empty arrays.
    deviation is the exact squared distance between n times the row and the sum
    of all rows. identity_error, the same for all rows, is the largest error of
    the whitened values' covariance against the identity.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where((F.size("embedding") > 0) & F.forall("embedding", finite))
    length = usable.groupBy(F.size("embedding").alias("width")).count() \
        .orderBy(F.desc("count"), F.desc("width")).first()
    if length is None:
        return spark.createDataFrame([], f"vec_id {dict(vectors.dtypes)['vec_id']}, n long, deviation decimal(38,0), "
                                         "whitened array<double>, explained array<double>, identity_error double")
    width, n = length["width"], length["count"]
    rows = saved(scaled_entries(usable.where(F.size("embedding") == width), width), "scaled-vectors")
    distinct = saved(rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")

    sums = entry_sums(distinct, width)
    whole, rest = (sums // n).astype(np.int64), (sums % n / n).astype(np.float64)
    # Whole parts are taken off as integers, so nothing of the small differences is lost.
    centred = lambda batch: _vectors(batch.column("x"), width) - whole - rest
    variances, axes = np.linalg.eigh(weighted_products(distinct, width, centred) / n)
    kept = np.flatnonzero(variances > FLAT * variances.max())[::-1][:components] if variances.max() > 0 else []
    explained = (variances[kept] / variances.sum()).tolist()
    turn = axes[:, kept] / np.sqrt(variances[kept])

    def run(batches):
        for batch in batches:
            differences = n * _vectors(batch.column("x"), width).astype(object) - sums
            values = centred(batch) @ turn
            yield batch.append_column("deviation", pa.array((differences ** 2).sum(axis=1).tolist(),
                                                            pa.decimal128(38, 0))) \
                .append_column("values", pa.array([own.tobytes() for own in values], pa.binary()))
    turned = saved(distinct.mapInArrow(run, "x binary, copies long, deviation decimal(38,0), values binary"), "whitened")
    error = 0.0
    if len(kept):
        read = lambda batch: _vectors(batch.column("values"), len(kept), np.float64)
        error = float(np.abs(weighted_products(turned, len(kept), read) / n - np.eye(len(kept))).max())

    def unpack(batches):
        for batch in batches:
            values = _vectors(batch.column("values"), len(kept), np.float64)
            bounds = np.arange(len(batch) + 1, dtype=np.int32) * len(kept)
            yield batch.select(["vec_id", "deviation"]).append_column(
                "whitened", pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel())))
    common = turned.where(F.col("copies") >= n * COMMON).drop("copies")
    others = turned.where(F.col("copies") < n * COMMON).drop("copies")
    found = rows.join(F.broadcast(common), "x", "left")
    joined = found.where("values is not null").unionByName(
        found.where("values is null").select("vec_id", "x").join(others, "x"))
    return joined.select("vec_id", "deviation", "values").mapInArrow(
        unpack, f"vec_id {dict(rows.dtypes)['vec_id']}, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A row for each embedding and component; a deviation beyond 64 bits is null."""
    found = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.select("vec_id", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained",
        "identity_error")
