"""Documents that hold benchmark items, word for word or with small edits.

A random walk (the CGK embedding) turns a string into another one, such that
few edits between two strings become few differing places between their
embeddings. Sampling some of these places gives a key that near copies often
share; repeated with fresh walks and samples, this finds nearly all of them.
Every pair found is then confirmed by its exact edit distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.llm.texts import LOWER, SPACE, SpanHashes, blocks, mix, span_hashes, utf8

# Edits allowed per character of an item.
MAX_EDITS = 0.05
REPEATS = 24
SAMPLES = 6
# Items within this factor of each other in length share their windows.
SIZE_STEP = 1.25
MAX_PIECE = 16
BLOCK_BYTES = 4 << 20
# Items travel to the tasks in parts of at most about this size; each part is one scan of the documents.
PART_BYTES = 8 << 20


_CODES = np.arange(256)
_WORD = (_CODES >= 128) | (_CODES >= 48) & (_CODES <= 57) | (LOWER >= 97) & (LOWER <= 122)


def plain(data: np.ndarray) -> np.ndarray:
    """Bytes in lower case with every white space as a blank."""
    return np.where(SPACE[data], np.uint8(32), LOWER[data])


def allowed_edits(length: int) -> int:
    return int(length * MAX_EDITS)


def _pieces(data: np.ndarray, size: int) -> np.ndarray:
    """A number for the `size` bytes from each place on, equal for equal bytes (size up to 16)."""
    n = max(len(data) - size + 1, 0)
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    out = np.zeros(n, np.uint64)
    for first in range(0, size, 8):
        words = np.lib.stride_tricks.sliding_window_view(padded[first:first + n + 7], 8)[:n]
        part = np.ascontiguousarray(words).view("<u8").ravel()
        keep = min(size - first, 8)
        out = mix(out + (part & np.uint64((1 << 8 * keep) - 1))) if first else part & np.uint64((1 << 8 * keep) - 1)
    return mix(out)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words and texts begin."""
    start = data != 32
    start[1:] &= ~start[:-1]
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(start)


class ShortIndex:
    """Items too short for any edit, by their length and the hash of their bytes."""

    def __init__(self, items: list[tuple[int, bytes]]):
        lengths = np.array([len(text) for _, text in items], np.int64)
        ends = np.cumsum(lengths)
        hashes = span_hashes(np.frombuffer(b"".join(text for _, text in items), np.uint8), ends - lengths, ends)
        order = np.lexsort((hashes, lengths))
        self.classes = [(size, hashes[own], own) for size in np.unique(lengths).tolist()
                        for own in [order[lengths[order] == size]]]

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pairs (start, item number) where an item's bytes stand as whole words."""
        starts, spans = _word_starts(data, offsets), SpanHashes(data)
        # A word may end before every byte that is no letter or digit, and at a text's end.
        ending = np.append(~_WORD[data], True)
        ending[offsets] = True
        found = [np.empty((0, 2), np.int64)]
        for size, hashes, members in self.classes:
            fit = starts[:np.searchsorted(starts, len(data) - size, "right")]
            fit = fit[ending[fit + size]]
            window, entry = _matches(hashes, spans(fit, fit + size))
            found.append(np.column_stack((fit[window], members[entry])))
        return np.concatenate(found)


class WalkIndex:
    """Items by the sampled places of their embeddings."""

    def __init__(self, items: list[tuple[int, bytes]], seed: int = 7):
        random = np.random.default_rng(seed)
        lengths = np.array([len(text) for _, text in items])
        # Up to k edits leave one of k + 1 pieces of an item whole; a window without such a piece can't match.
        edits = (lengths * MAX_EDITS).astype(int)
        self.piece = int(min(MAX_PIECE, (-(-(lengths - edits) // (edits + 1))).min()))
        sizes = np.unique(np.floor(np.log(lengths) / np.log(SIZE_STEP)).astype(int), return_inverse=True)[1]
        # Each piece with its place in the item, the item's size class, and how far edits may shift it.
        found = [(_pieces(np.frombuffer(text, np.uint8), self.piece)) for _, text in items]
        counts = [len(pieces) for pieces in found]
        pieces = np.concatenate(found)
        order = np.argsort(pieces, kind="stable")
        self.pieces = pieces[order]
        self.places = np.column_stack((np.concatenate([np.arange(n) for n in counts]),
                                       np.repeat(sizes, counts), np.repeat(edits, counts)))[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.pieces >> np.uint64(42)] = True
        self.classes = []
        for size in range(sizes.max() + 1):
            members = np.flatnonzero(sizes == size)
            width = int(lengths[members].min())
            walk = random.integers(0, 2, (2 * width, REPEATS, 256), dtype=np.uint8)
            places = np.stack([random.choice(2 * width, min(SAMPLES, 2 * width), replace=False)
                               for _ in range(REPEATS)])
            text = np.concatenate([np.frombuffer(items[m][1], np.uint8) for m in members])
            starts = np.concatenate(([0], np.cumsum(lengths[members])[:-1]))
            keys = self.embed(text, starts, width, walk, places)
            order = np.argsort(keys.ravel(), kind="stable")
            self.classes.append((width, walk, places, keys.ravel()[order], members[order // REPEATS]))

    @staticmethod
    def embed(data: np.ndarray, starts: np.ndarray, width: int, walk: np.ndarray, places: np.ndarray) -> np.ndarray:
        """One key per window and repeat: the bytes that its random walk shows at the sampled steps."""
        padded = np.concatenate((data, np.zeros(width, np.uint8)))
        text = np.zeros((len(starts), width + 1), np.int64)
        text[:, :-1] = padded[starts[:, None] + np.arange(width)]
        text = text.ravel()
        # Places in text of all windows' walks, and where each window ends.
        at = np.repeat(np.arange(len(starts)) * (width + 1), REPEATS)
        end = at + width
        repeat = np.tile(np.arange(REPEATS) * 256, len(starts))
        keys = np.tile(np.arange(REPEATS, dtype=np.uint64), (len(starts), 1))
        moves = walk.reshape(len(walk), -1)
        sampled = np.zeros((len(walk), REPEATS), bool)
        sampled[places, np.arange(REPEATS)[:, None]] = True
        for step, some in enumerate(sampled[:int(places.max()) + 1]):
            shown = text.take(at)
            if some.any():
                value = shown.reshape(-1, REPEATS)[:, some].astype(np.uint64)
                keys[:, some] = mix(keys[:, some] * np.uint64(257) + value)
            at += moves[step].take(repeat + shown)
            np.minimum(at, end, out=at)
        return keys

    def windows(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pairs (window start, size class) where a shared piece leaves room for an item.

        Windows start at words, where the item would begin if the piece stood
        in it as it does in the window, give or take the edits allowed.
        """
        numbers = _pieces(data, self.piece)
        hits = np.flatnonzero(self.seen[numbers >> np.uint64(42)])
        at, entry = _matches(self.pieces, numbers[hits])
        place, size, edits = self.places[entry].T
        lines = np.unique(np.column_stack((hits[at] - place, size, edits)), axis=0)
        words = _word_starts(data, offsets)
        low = np.searchsorted(words, lines[:, 0] - lines[:, 2], "left")
        n = np.searchsorted(words, lines[:, 0] + lines[:, 2], "right") - low
        return np.unique(np.column_stack((words[_ranges(low, n)], np.repeat(lines[:, 1], n))), axis=0)

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pairs (window start, item number) that share a key."""
        windows = self.windows(data, offsets)
        found = [np.empty((0, 2), np.int64)]
        for size, (width, walk, places, keys, members) in enumerate(self.classes):
            starts = windows[windows[:, 1] == size, 0]
            if len(starts):
                window, entry = _matches(keys, self.embed(data, starts, width, walk, places).ravel())
                found.append(np.column_stack((starts[window // REPEATS], members[entry])))
        return np.unique(np.concatenate(found), axis=0)


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The whole numbers first, first + 1, ... (n of them) of each pair, end to end."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in wanted and in the sorted keys of all equal pairs."""
    low = np.searchsorted(keys, wanted, "left")
    n = np.searchsorted(keys, wanted, "right") - low
    return np.repeat(np.arange(len(wanted)), n), _ranges(low, n)


def edit_distance(item: np.ndarray, text: np.ndarray, most: int) -> int:
    """Least edits that turn the item into some beginning of the text; most + 1 if over most."""
    steps = np.arange(len(text) + 1)
    row = steps.copy()
    for i, char in enumerate(item, 1):
        new = row + 1
        np.minimum(new[1:], row[:-1] + (text != char), out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
        if i % 16 == 0 and row.min() > most:
            return most + 1
    return min(int(row.min()), most + 1)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for each document and benchmark item that it holds.

    docs has doc_id and text, benchmark item_id and text. Case and the kind of
    white space don't count. An item is held if some part of the text that
    starts at a word is within 5 edits per 100 bytes of it. Items under 20 bytes
    thus allow no edit, and must stand as whole words. Null and blank texts and
    items match nothing. Rows that repeat a doc_id count as one.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string"))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, edits int"
    usable = benchmark.where("trim(text) <> ''").select("item_id", "text").distinct()
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // PART_BYTES)
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        items = sorted(((row["item_id"], plain(np.frombuffer(row["text"].strip().encode(), np.uint8)).tobytes())
                        for row in rows), key=lambda item: item[1])
        if items:
            found = found.unionByName(texts.mapInArrow(_search(spark.sparkContext.broadcast(items)), schema))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _search(items):
    def run(batches):
        edited = [item for item in items.value if allowed_edits(len(item[1]))]
        short = [item for item in items.value if not allowed_edits(len(item[1]))]
        walks, exact, known = WalkIndex(edited) if edited else None, ShortIndex(short), edited + short
        for block in blocks(batches, size=BLOCK_BYTES):
            data, offsets = utf8(block.column("text"))
            data = plain(data)
            best: dict[tuple[int, int], int] = {}
            pairs = exact.candidates(data, offsets) + [0, len(edited)]
            if walks:
                pairs = np.concatenate((walks.candidates(data, offsets), pairs))
            rows = np.searchsorted(offsets, pairs[:, 0], "right") - 1
            found = list(zip(rows.tolist(), *pairs.T.tolist()))
            # Word-for-word copies first, which spare their neighbours the long comparison.
            whole = data.tobytes()
            for row, start, number in found:
                if whole.startswith(known[number][1], start, int(offsets[row + 1])):
                    best[row, number] = 0
            for row, start, number in found:
                item = np.frombuffer(known[number][1], np.uint8)
                most = min(allowed_edits(len(item)), best.get((row, number), len(item)) - 1)
                if most < 0:
                    continue
                edits = edit_distance(item, data[start:min(start + len(item) + most, offsets[row + 1])], most)
                if edits <= most:
                    best[row, number] = edits
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array([row for row, _ in best], pa.int64())),
                 pa.array([known[number][0] for _, number in best], pa.int64()),
                 pa.array(list(best.values()), pa.int32())], ["doc_id", "item_id", "edits"])
    return run


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text"))
