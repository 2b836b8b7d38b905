"""Centroid clustering of vectors, with zone maps along a space-filling curve.

Vectors are ordered along a Hilbert curve and packed into zones of neighbours,
each with the smallest and largest value of every component. From that box
alone follow a least and a greatest distance to each centroid, so a centroid
whose least distance exceeds another's greatest one is nobody's nearest in the
zone. The remaining centroids are compared exactly.

All of it is integer arithmetic: components are scaled and rounded down first,
so the result depends neither on the order of additions nor on the partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.llm.tables import saved

WIDTH = 64
SCALE = 1024
CENTROIDS = 8
ROUNDS = 10
SEED = 3

# Beyond this an integer component counts as the bound, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
ZONE_ROWS = 128
# The curve runs through a grid over the components that vary most.
CURVE_COMPONENTS = 8
CURVE_BITS = 7


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Each grid cell's place on the Hilbert curve; cells has a row of coordinates below 2**bits per point.

    From the coarsest bit down, the curve inside a half of the grid is a mirrored
    or turned copy of the whole: undoing that leaves a Gray code of the place.
    """
    axes = [column.copy() for column in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & finer)
            axes[0] ^= np.where(upper, finer, swap)
            if axis:
                axes[axis] ^= swap
    place, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            place = place << 1 | parity
    return place


def box_candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest (ties included) to a point between low and high."""
    least = np.maximum(0, np.maximum(low - centroids, centroids - high))
    greatest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((least ** 2).sum(axis=1) <= (greatest ** 2).sum(axis=1).min())


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid (the smaller number of equals) and squared distance to it."""
    some = box_candidates(points.min(axis=0), points.max(axis=0), centroids)
    distances = np.stack([((points - centroids[c]) ** 2).sum(axis=1) for c in some])
    best = distances.argmin(axis=0)
    return some[best], distances[best, np.arange(len(points))]


def _integers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    values = np.asarray(column.flatten(), np.float64).reshape(-1, width)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)


def _matrix(binary: bytes, width: int) -> np.ndarray:
    return np.frombuffer(binary, np.int64).reshape(-1, width)


def _spread(vectors: DataFrame, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each integer component."""
    def run(batches):
        for batch in batches:
            points = _integers(batch.column("embedding"), width, scale).astype(np.float64)
            yield pa.table({"i": np.arange(width), "n": np.full(width, len(points)), "total": points.sum(axis=0),
                            "squares": (points ** 2).sum(axis=0)}).to_batches()[0]
    rows = vectors.select("embedding").mapInArrow(run, "i long, n long, total double, squares double") \
        .groupBy("i").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).orderBy("i").toPandas()
    mean = (rows["total"] / rows["n"]).to_numpy()
    return mean, np.sqrt(np.maximum((rows["squares"] / rows["n"]).to_numpy() - mean ** 2, 0))


def zones(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """Neighbouring vectors packed together: (ids, points), points being 64-bit integers row by row."""
    mean, deviation = _spread(vectors, width, scale)
    most = np.argsort(-deviation, kind="stable")[:CURVE_COMPONENTS]
    cell = np.maximum(deviation[most], 1) * 4 / (1 << CURVE_BITS)
    vec_id = dict(vectors.dtypes)["vec_id"]

    def place(batches):
        for batch in batches:
            points = _integers(batch.column("embedding"), width, scale)
            cells = np.clip((points[:, most] - mean[most]) / cell + (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([point.tobytes() for point in points], pa.binary()),
                 pa.array(curve_places(cells.astype(np.int64), CURVE_BITS))], ["vec_id", "point", "place"])

    def pack(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.append(np.arange(0, len(batch), ZONE_ROWS), len(batch)).astype(np.int32)
            points = batch.column("point").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(starts), batch.column("vec_id")),
                 pa.array([b"".join(points[a:b]) for a, b in zip(starts, starts[1:])], pa.binary())],
                ["ids", "points"])
    # The hash spreads copies of one vector, which share a place, over several partitions.
    return vectors.mapInArrow(place, f"vec_id {vec_id}, point binary, place long") \
        .withColumn("own", F.xxhash64("vec_id")).repartitionByRange("place", "own") \
        .sortWithinPartitions("place", "own").select("vec_id", "point") \
        .mapInArrow(pack, f"ids array<{vec_id}>, points binary")


def _moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors rounded down, or as before without any."""
    width = centroids.shape[1]

    def run(batches):
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for zone in batch.column("points").to_pylist():
                points = _matrix(zone, width)
                cluster, _ = nearest(points, centroids)
                for c in np.unique(cluster):
                    totals[c] += points[cluster == c].sum(axis=0)
                    counts[c] += (cluster == c).sum()
        cluster, component = np.indices(totals.shape).reshape(2, -1)
        yield pa.table({"cluster": cluster, "component": component, "total": totals.ravel(),
                        "n": np.repeat(counts, width)}).to_batches()[0]
    moved = centroids.copy()
    for row in table.select("points").mapInArrow(run, "cluster long, component long, total long, n long") \
            .groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                 F.sum("n").alias("n")).where("n > 0").collect():
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED,
                    width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for each usable row of vectors.

    vectors has columns vec_id and embedding; other columns are left out, as are
    vectors of another width and those that are null or hold a null or
    non-finite component. Components are multiplied by scale and rounded down.
    The seed picks the rows that the centroids start from, by a hash of their
    ids; with fewer rows there are fewer centroids, and an empty table gives an
    empty result. Repeated rows count as often as they occur. distance is
    squared, the inertias are its sums over the cluster and over all rows (null
    if beyond 64 bits), and centroid is the cluster's final centroid.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where((F.size("embedding") == width) & F.forall("embedding", finite)) \
        .select("vec_id", "embedding")
    vec_id = dict(usable.dtypes)["vec_id"]
    schema = f"vec_id {vec_id}, cluster int, distance long"
    first = usable.withColumn("draw", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)) \
        .where("draw is not null").orderBy("draw", "embedding").limit(centroids).toArrow().column("embedding")
    if not len(first):
        empty = f"{schema}, cluster_inertia long, inertia long, centroid array<long>"
        return vectors.sparkSession.createDataFrame([], empty)
    at = _integers(first.combine_chunks(), width, scale)
    table = saved(zones(usable, width, scale), "zones")
    for _ in range(rounds):
        at = _moved(table, at)

    def assign(batches):
        for batch in batches:
            found = [nearest(_matrix(zone, width), at) for zone in batch.column("points").to_pylist()]
            if found:
                cluster, distance = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").flatten(), pa.array(cluster, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])
    assigned = saved(table.mapInArrow(assign, schema), "clusters")
    sums = {row.cluster: int(row.total) for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    named = vectors.sparkSession.createDataFrame(
        [(c, fits(total), fits(sum(sums.values())), at[c].tolist()) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row for each centroid.
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    found = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
