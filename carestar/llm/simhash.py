"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit per majority vote of the hashed word shingles, so
texts that share most shingles differ in few bits. Fingerprints are cut into
blocks; two that differ in at most `distance` bits agree in all but that many
blocks, and so meet in a bucket of one of the block combinations.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carestar.llm.components import components
from carestar.llm.tables import saved
from carestar.llm.texts import LOWER, SPACE, blocks, utf8, words

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Buckets up to this size are compared by a join; larger ones in tiles, which
# return links enough to connect what belongs together, not every pair.
JOINED_BUCKET = 16
TILE_ROWS = 4096


def text_fingerprints(column: pa.Array, width: int) -> np.ndarray:
    """The 64-bit fingerprint of each text; 0 for a text without words."""
    data, offsets = utf8(column)
    out = np.zeros(len(column), np.uint64)
    starts, ends, row = words(data, offsets)
    if not len(starts):
        return out
    # All words again, in lower case and with one space after each.
    lengths = ends - starts
    new = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
    inside = np.flatnonzero(~SPACE[data])
    joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    joined[inside + np.repeat(new - starts, lengths)] = LOWER[data[inside]]
    # A shingle runs from one word to the end of another; short texts are one shingle.
    counts = np.bincount(row, minlength=len(column))
    last_word = np.cumsum(counts) - 1
    first = np.arange(len(row))
    last = np.minimum(first + width - 1, last_word[row])
    whole = (last - first == width - 1) | ((counts[row] < width) & (first == last_word[row] - counts[row] + 1))
    first, last, row = first[whole], last[whole], row[whole]
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in zip(
        new[first].tolist(), (new[last] + lengths[last]).tolist())), np.uint64, len(first))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    begin = np.flatnonzero(np.diff(row, prepend=-1))
    votes = np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
    major = votes * 2 > np.diff(np.append(begin, len(row)))[:, None]
    out[row[begin]] = np.packbits(major, axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for each row of docs; a null text has fingerprint 0."""
    def run(batches):
        for block in blocks(batches):
            prints = text_fingerprints(block.column("text"), width).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def block_masks(distance: int) -> list[int]:
    """Masks that keep all but `distance` of twice as many blocks, one for each choice of blocks."""
    n = max(2 * distance, 1)
    cuts = [round(64 * i / n) for i in range(n + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [signed(sum(chosen)) for chosen in combinations(parts, n - distance)]


def _connecting_links(distance: int):
    """Links that connect a tile's fingerprints as all pairs within the distance would."""
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        left = np.unique(tile["fingerprint"].to_numpy()).view(np.uint64)
        found = []
        while len(left):
            frontier, left = left[:1], left[1:]
            while len(frontier) and len(left):
                near = np.bitwise_count(left ^ frontier[0]) <= distance
                found.append(np.column_stack((np.full(near.sum(), frontier[0]), left[near])))
                frontier, left = np.concatenate((frontier[1:], left[near])), left[~near]
        pairs = np.concatenate(found).view(np.int64) if found else np.empty((0, 2), np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the distance of each other.

    prints holds each fingerprint once. Every link returned joins a pair within
    the distance, and any such pair is connected through the links.
    """
    masks = F.array(*(F.lit(mask) for mask in block_masks(distance)))
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")) \
        .select("fingerprint", F.col("choice").cast("byte").alias("choice"),
                F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    sizes = keyed.groupBy("choice", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(keyed.join(sizes, ["choice", "key"]), "buckets")

    small = shared.where(F.col("size") <= JOINED_BUCKET).select("choice", "key", "fingerprint")
    left, right = small.withColumnRenamed("fingerprint", "a"), small.withColumnRenamed("fingerprint", "b")
    joined = left.join(right, (left.choice == right.choice) & (left.key == right.key) & (left.a < right.b)
                       & (F.bit_count(left.a.bitwiseXOR(right.b)) <= distance)).select("a", "b")

    tiles = F.ceil(F.col("size") / TILE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = shared.where(F.col("size") > JOINED_BUCKET).withColumn("tiles", tiles).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .groupBy("choice", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")) \
        .applyInPandas(_connecting_links(distance), "a long, b long")
    return joined.unionByName(tiled)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of docs (doc_id, text).

    Documents are linked when their fingerprints differ in at most `distance`
    bits; component_id is the smallest doc_id that links reach, the document
    itself included. Null, empty and blank texts share fingerprint 0. Rows that
    repeat a doc_id come back each; a null doc_id never names a component that
    has another id.
    """
    prints = saved(fingerprints(docs, width), "fingerprints")
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "groups")
    reached = components(near_links(groups, distance))
    members = groups.join(reached, groups.fingerprint == reached.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.withColumn("fingerprint", fingerprint_text(F.col("fingerprint")))
