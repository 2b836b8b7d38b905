"""Corpora packed for counting: many texts per row, and totals exchanged per pack.

Counting every distinct n-gram with a row of its own costs far more than the
counts are worth. Here a pack of texts sends each of its different keys once,
side by side with many others, and gets back the totals over all packs in the
same order, without the keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from carestar.llm.tables import saved
from carestar.llm.texts import blocks, different, utf8
from carestar.session import new_run_dir

PACK_BYTES = 2 << 20
# Text per bucket of keys: so many keys meet in one task at a time.
BUCKET_BYTES = 4 << 20
# Data that a Python task receives at once. Spark's own bound would let all packs of
# a partition come together.
BATCH_BYTES = 8 << 20


def squeezed(data: bytes | np.ndarray) -> bytes:
    """Compressed bytes: counts and texts take a fraction of their size on their way between tasks."""
    return zstandard.compress(data, 1)


def unsqueezed(data: bytes) -> bytes:
    """The bytes behind compressed ones; plain bytes are returned as they are."""
    return zstandard.decompress(data) if data.startswith(zstandard.FRAME_HEADER) else data


def pack(docs: DataFrame) -> DataFrame:
    """(pack, doc_ids, flags, lengths, data) from rows of (doc_id, flag, text); null texts are empty.

    The table is stored in buckets by pack, so that what packs receive joins
    them where they lie and texts never travel. Arrow batches of the session are
    held to BATCH_BYTES from here on.
    """
    def run(batches):
        for block in blocks(batches, size=PACK_BYTES):
            data, offsets = utf8(block.column("text"))
            one = pa.array([0, block.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(one, block.column("doc_id")),
                 pa.ListArray.from_arrays(one, block.column("flag")),
                 pa.ListArray.from_arrays(one, pa.array(np.diff(offsets))),
                 pa.array([data.tobytes()], pa.binary())], ["doc_ids", "flags", "lengths", "data"])
    spark = docs.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    packed = docs.select(F.col("doc_id").cast("long"), "flag", F.col("text").cast("string")).mapInArrow(
        run, "doc_ids array<long>, flags array<boolean>, lengths array<long>, data binary")
    name = f"packs_{uuid.uuid4().hex}"
    packed.select(F.monotonically_increasing_id().alias("pack"), "*").write \
        .option("compression", "zstd").option("path", new_run_dir(spark, "llm-packs")) \
        .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "pack").saveAsTable(name)
    return spark.table(name)


def bucket_count(packs: DataFrame) -> int:
    size = packs.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    return int(size // BUCKET_BYTES) + 1


def slices(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """(bucket, from, to) for sorted keys; buckets are ranges of keys."""
    bounds = np.searchsorted(keys, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64))
    bounds = [0, *bounds.tolist(), len(keys)]
    return [(i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]


def sent(rows: list[tuple[int, str, np.ndarray, np.ndarray]], buckets: int) -> pa.RecordBatch:
    """Rows (pack, kind, sorted keys, values) cut by bucket."""
    cut = [(bucket, kind, own, keys[a:b].tobytes(), squeezed(np.ascontiguousarray(values[a:b]).tobytes()))
           for own, kind, keys, values in rows for bucket, a, b in slices(keys, buckets)]
    columns = list(zip(*cut)) or [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(
            columns, (pa.int32(), pa.string(), pa.int64(), pa.binary(), pa.binary()))],
        ["bucket", "kind", "pack", "keys", "values"])


SENT = "bucket int, kind string, pack long, keys binary, values binary"


def totals(messages: DataFrame, combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> DataFrame:
    """What each pack gets back per kind and bucket: (kind, pack, bucket, totals, first).

    combine(values, key numbers, number of keys) gives one row per key. Of the
    packs that sent a key, exactly one has `first` set for it.
    """
    def run(rows: list[dict]) -> list[dict]:
        rows.sort(key=lambda row: row["pack"])
        keys = [np.frombuffer(row["keys"], np.uint64) for row in rows]
        values = np.frombuffer(b"".join(unsqueezed(row["values"]) for row in rows), np.float64)
        every = np.concatenate(keys)
        _, first, number = different(every)
        total = combine(values.reshape(len(every), -1), number, len(first))[number]
        lead = np.zeros(len(every), np.uint8)
        lead[first] = 1
        cuts = np.cumsum([len(own) for own in keys])[:-1]
        return [{"kind": row["kind"], "pack": row["pack"], "bucket": row["bucket"],
                 "totals": squeezed(own.tobytes()), "first": squeezed(flags.tobytes())}
                for row, own, flags in zip(rows, np.split(total, cuts), np.split(lead, cuts))]
    return saved(by_bucket(messages, run), "totals")


REPLY = pa.schema({"kind": pa.string(), "pack": pa.int64(), "bucket": pa.int32(),
                   "totals": pa.binary(), "first": pa.binary()})


def by_bucket(messages: DataFrame, run: Callable[[list[dict]], list[dict]]) -> DataFrame:
    """Apply run to the messages of each kind and bucket; a bucket's size doesn't grow with the corpus."""
    def groups(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, key=lambda row: (row["kind"], row["bucket"])):
            yield pa.RecordBatch.from_pylist(run(list(group)), REPLY)
    return messages.repartition("kind", "bucket").sortWithinPartitions("kind", "bucket").mapInArrow(
        groups, "kind string, pack long, bucket int, totals binary, first binary")


def add_up(values: np.ndarray, number: np.ndarray, keys: int) -> np.ndarray:
    """Sums per key, for `totals`."""
    return np.column_stack([np.bincount(number, column, keys) for column in values.T])


def with_totals(packs: DataFrame, received: DataFrame) -> DataFrame:
    """Packs with all they received, as an array of structs in bucket order."""
    own = received.groupBy("pack").agg(F.sort_array(F.collect_list(
        F.struct("kind", "bucket", "totals", "first"))).alias("received"))
    return packs.join(own.hint("shuffle_hash"), "pack", "left")


def unpack(received: list[dict] | None, kind: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """One kind's totals and first flags, in the order of the sorted keys that the pack sent."""
    mine = [message for message in received or [] if message["kind"] == kind]
    return (np.frombuffer(b"".join(unsqueezed(message["totals"]) for message in mine), np.float64).reshape(-1, width),
            np.frombuffer(b"".join(unsqueezed(message["first"]) for message in mine), np.uint8) > 0)
