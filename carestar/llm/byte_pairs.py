"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each piece is encoded by itself: it starts as
single bytes, and its adjacent pair with the lowest rank (the leftmost one of
equals) becomes one token until no pair has a rank. Every task does this for
all its new pieces at once, in a recursive DuckDB query over (word, position,
token) rows joined with the table of merges. A second query turns ids back into
bytes by an ordered aggregation.

Ids are packed as little-endian unsigned 32-bit integers, the layout of the
token files that training jobs map into memory.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.llm.texts import blocks

RANK_FILE = "byte_bpe_50k.tiktoken"
# How texts are split for the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Between a letter and a single blank with a letter behind it, one piece always ends.
BORDER = regex.compile(r"(?<=\p{L})(?= \p{L})")

# Bounds of what a task holds at a time; results don't depend on them.
GROUP_SIZE = 1 << 20
KNOWN_WORDS = 1 << 20
DECODED_TOKENS = 1 << 20
LONG_WORD = 48

# One merge per word and step. A place is a merge's rank and position in one number.
MERGE_FIRST = """
WITH RECURSIVE step(word, pos, token, done) AS (
  SELECT word, pos, token, false FROM start
  UNION ALL
  (WITH places AS MATERIALIZED (
     SELECT word, pos, token, before, (merged::BIGINT << 32) | pos AS place
     FROM (SELECT word, pos, token, lag(pos) OVER own AS before,
                  CASE WHEN lead(word) OVER own = word THEN lead(token) OVER own END AS next
           FROM step WHERE NOT done WINDOW own AS (ORDER BY pos))
     LEFT JOIN merges ON a = token AND b = next),
   lowest AS (SELECT word, min(place) AS best FROM places GROUP BY word)
   SELECT word, pos, CASE WHEN pos = best & 4294967295 THEN best >> 32 ELSE token END, best IS NULL
   FROM places JOIN lowest USING (word)
   WHERE best IS NULL OR before IS NULL OR before <> best & 4294967295))
SELECT word, list(token ORDER BY pos) FROM step WHERE done GROUP BY word
"""

# The same for long words: every second pair of each run of the lowest rank is merged in
# one step, unless the new token could itself go on into a token of lower rank ("hasty").
# Ends after $steps steps, so that the rows of all steps fit into memory.
MERGE_ALL = """
WITH RECURSIVE step(word, pos, token, depth, done) AS (
  SELECT word, pos, token, 0, false FROM start
  UNION ALL
  SELECT word, pos, CASE WHEN taken THEN best ELSE token END, depth + 1, best IS NULL
  FROM (SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone
        FROM (SELECT *, coalesce(merged = best, false) AND CASE
                WHEN hasty THEN pos = min(CASE WHEN merged = best THEN pos END) OVER (PARTITION BY word)
                ELSE row_number() OVER (PARTITION BY word, merged = best, run ORDER BY pos) % 2 = 1 END AS taken
              FROM (SELECT *, nth - row_number() OVER (PARTITION BY word, merged = best ORDER BY pos) AS run
                    FROM (SELECT pairs.*, merged, hasty, min(merged) OVER (PARTITION BY word) AS best
                          FROM (SELECT *, lead(token) OVER own AS next, row_number() OVER own AS nth
                                FROM step WHERE NOT done AND depth < $steps
                                WINDOW own AS (PARTITION BY word ORDER BY pos)) pairs
                          LEFT JOIN merges ON a = token AND b = next))))
  WHERE NOT gone)
SELECT word, list(token ORDER BY pos), bool_and(done) FROM step WHERE done OR depth = $steps GROUP BY word
"""

DECODE = """
SELECT text, array_to_string(list(piece ORDER BY pos), '') FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


@dataclass(frozen=True)
class Ranks:
    """A vocabulary: the bytes of each token with its rank, which is also its id."""

    of: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Ranks:
        """Read a rank file: base64 of a token's bytes and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merges(self) -> pa.Table:
        """Every pair of tokens (a, b) that makes a third one, and whether that one is hasty."""
        rows = [(self.of[token[:i]], self.of[token[i:]], rank) for token, rank in self.of.items()
                for i in range(1, len(token)) if token[:i] in self.of and token[i:] in self.of]
        a, b, merged = np.array(rows, np.int32).reshape(-1, 3).T
        hasty = np.zeros(max(self.of.values()) + 1, bool)
        hasty[a[merged < a]] = hasty[b[merged < b]] = True
        return pa.table({"a": a, "b": b, "merged": merged, "hasty": hasty[merged]})


def _connect(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """A database in this task's memory, with these tables."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    for name, table in tables.items():
        connection.register("given", table)
        connection.execute(f"CREATE TABLE {name} AS FROM given")
        connection.unregister("given")
    return connection


class Encoder:
    """Encodes texts and remembers the words it has seen."""

    def __init__(self, ranks: Ranks, merges: pa.Table):
        self.ranks = ranks.of
        self.split = regex.compile(PATTERN)
        self.bytes = np.array([ranks.of[bytes([b])] for b in range(256)], np.int32)
        self.database = _connect(merges=merges)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        ids = [[] for _ in texts]
        for some in _groups((number, part) for number, text in enumerate(texts) for part in _parts(text)):
            words = [self.split.findall(part) for _, part in some]
            self._learn(set().union(*words))
            for (number, _), own in zip(some, words):
                ids[number].append(b"".join(map(self.known.__getitem__, own)))
        return [b"".join(own) for own in ids]

    def _learn(self, words: set[str]) -> None:
        """Make sure that all these words are known."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        short, long = [], []
        for word in words - self.known.keys():
            data = word.encode()
            if data in self.ranks:
                self.known[word] = _packed([self.ranks[data]])
            else:
                (long if len(data) > LONG_WORD else short).append((word, data))
        for some in _groups(short):
            self.database.register("start", self._rows([data for _, data in some]))
            for number, ids in self.database.execute(MERGE_FIRST).fetchall():
                self.known[some[number][0]] = _packed(ids)
        for some in _groups(long):
            self._learn_long(some)

    def _learn_long(self, words: list[tuple[str, bytes]]) -> None:
        rows = self._rows([data for _, data in words])
        while len(rows):
            self.database.register("start", rows)
            steps = max(1, min(64, 4 * GROUP_SIZE // len(rows)))
            left = []
            for number, ids, done in self.database.execute(MERGE_ALL, {"steps": steps}).fetchall():
                if done:
                    self.known[words[number][0]] = _packed(ids)
                else:
                    left.append((number, ids))
            numbers = [np.full(len(ids), number, np.int32) for number, ids in left]
            rows = _token_rows(np.concatenate(numbers or [[]]), np.concatenate([ids for _, ids in left] or [[]]))

    def _rows(self, words: list[bytes]) -> pa.Table:
        """A row for each byte of each word."""
        return _token_rows(np.repeat(np.arange(len(words)), [len(word) for word in words]),
                           self.bytes[np.frombuffer(b"".join(words), np.uint8)])


def _token_rows(word: np.ndarray, token: np.ndarray) -> pa.Table:
    return pa.table({"word": word.astype(np.int32), "pos": np.arange(len(word), dtype=np.int32),
                     "token": token.astype(np.int32)})


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _parts(text: str) -> Iterator[str]:
    """Cut a long text where pieces end anyway; a text without such places stays whole."""
    start = 0
    while len(text) - start > GROUP_SIZE:
        border = BORDER.search(text, start + GROUP_SIZE)
        if border is None:
            break
        yield text[start:border.start()]
        start = border.start()
    yield text[start:]


def _groups(pairs: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Runs of pairs whose second members have about GROUP_SIZE characters or bytes together."""
    some, size = [], 0
    for pair in pairs:
        if some and size + len(pair[1]) > GROUP_SIZE:
            yield some
            some, size = [], 0
        some.append(pair)
        size += len(pair[1])
    if some:
        yield some


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """(doc_id, ids) for each row of docs (doc_id, text): the packed ids of the whole text.

    Null and empty texts have no ids. Repeated rows give repeated results, other
    columns are left out, and bytes that aren't UTF-8 count as U+FFFD. A task's
    memory grows with its longest text, and more steeply with the longest piece
    of the pattern (a long run of one kind of character without a blank).
    """
    merges = ranks.merges()

    def run(batches):
        encoder = Encoder(ranks, merges)
        for block in blocks(batches):
            texts = [(text or b"").decode("utf-8", "replace") for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(encoder.encode(texts), pa.binary())], ["doc_id", "ids"])
    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")


def decode_tokens(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """The rows of encoded (ids, packed) with their bytes as a further column, decoded.

    Ids outside the vocabulary stand for nothing; null ids decode to null.
    """
    pieces = pa.table({"id": pa.array(ranks.of.values(), pa.int64()),
                       # One character for each byte: DuckDB joins strings, but not binary values.
                       "piece": [token.decode("latin-1") for token in ranks.of]})

    def run(batches):
        database = _connect(vocabulary=pieces)
        for block in blocks(batches, "ids"):
            column = block.column("ids").to_pylist()
            ids = np.frombuffer(b"".join(own or b"" for own in column), "<u4")
            text = np.repeat(np.arange(len(column)), [len(own or b"") // 4 for own in column])
            parts = [[] for _ in column]
            for start in range(0, len(ids), DECODED_TOKENS):
                some = slice(start, start + DECODED_TOKENS)
                database.register("tokens", pa.table({
                    "text": text[some], "pos": np.arange(len(ids[some])), "id": ids[some].astype(np.int64)}))
                for number, decoded in database.execute(DECODE).fetchall():
                    parts[number].append(decoded.encode("latin-1"))
            yield block.append_column("decoded", pa.array(
                [None if own is None else b"".join(part) for own, part in zip(column, parts)], pa.binary()))
    return encoded.drop("decoded").mapInArrow(run, encoded.drop("decoded").withColumn(
        "decoded", F.lit(None).cast("binary")).schema)


def default_ranks() -> Ranks:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return Ranks.load(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text they decode to."""
    ranks = default_ranks()
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
