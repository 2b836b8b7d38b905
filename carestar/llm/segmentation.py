"""Sampled SentencePiece segmentations, each distinct, and their decoding.

A text's segmentations form a lattice: every piece of the vocabulary that fits
at a place leads to the place after it. Summed backwards, the lattice gives the
exact probability of each next piece. Samples without replacement are the
segmentations with the largest Gumbel-perturbed log probabilities. They are
found best first: once a segmentation is known, all others fall into sets by
the place where they first leave it; each set's largest perturbed value is
drawn from the set's total probability, and the search goes on in the best set.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.llm.packs import BATCH_BYTES
from carestar.llm.texts import SpanHashes, blocks, different, mix, span_hashes, utf8

SAMPLES = 2
# Text whose lattice is in memory at a time; results don't depend on it.
BLOCK_BYTES = 1 << 20
# Power of the pieces' probabilities: towards 0, unlikely segmentations are drawn more often.
SMOOTHING = 0.3
MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁"


@dataclass
class Vocabulary:
    """Pieces as bytes, with a blank for the word mark, and their weights."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model with byte pieces. A merge vocabulary has ranks, not
        probabilities, so pieces get Zipf's: in inverse proportion to the rank."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids = [], np.zeros(256, np.int64)
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                byte_ids[int(piece[3:5], 16)] = number
                pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
                pieces.append(b"")
            else:
                pieces.append(piece.replace(_MARK, " ").encode())
        weights = 1 / (np.arange(len(pieces)) + 2.7)
        weights[byte_ids] = weights.min() / 10
        return cls(pieces, byte_ids, (weights / weights.sum()) ** SMOOTHING)

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The texts of which these are segmentations; null stays null."""
        bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
        data, offsets = utf8(pa.array(self.pieces, pa.large_binary()).take(column.flatten()))
        data, ends = memoryview(data), offsets[bounds].tolist()
        # The first byte is the blank that encoding puts before each text.
        texts = [str(data[a + 1:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]
        return pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))


class Lattice:
    """All segmentations of a block of texts, by its different words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        single = set(vocabulary.byte_ids.tolist())
        whole = [(piece, number) for number, piece in enumerate(vocabulary.pieces) if piece and number not in single]
        lengths = np.array([len(piece) for piece, _ in whole])
        ends = np.cumsum(lengths)
        hashes = span_hashes(np.frombuffer(b"".join(piece for piece, _ in whole), np.uint8), ends - lengths, ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([number for _, number in whole], np.int32)[order]
        # Where the hashes that start with each 22 bits begin, and how many there are at most.
        head, first, counts = np.unique(self.hashes >> np.uint64(42), return_index=True, return_counts=True)
        self.slot = np.full(1 << 22, -1, np.int32)
        self.slot[head] = first
        self.run = int(counts.max())
        self.longest = int(lengths.max())

    def build(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Cut the block into words and weigh every piece at every place of each different word.

        Pieces don't cross from one word to the next. Words are never cut, however long.
        """
        blank = data == 32
        start = blank & ~np.concatenate(([False], blank[:-1]))
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(data))
        _, first, self.word = different(span_hashes(data, starts, ends))
        self.starts, self.ends = starts, ends
        self.owner = np.searchsorted(offsets, starts, "right") - 1
        self.origin = offsets[self.owner]
        self.word_at = np.repeat(np.arange(len(starts), dtype=np.int32), ends - starts)
        size = (ends - starts)[first]
        self.node = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(self.node, size)
        text = data[np.repeat(starts[first], size) + place]
        left = np.repeat(size, size) - place

        places, found = [], []
        spans = SpanHashes(text)
        for n in range(1, min(self.longest, int(size.max())) + 1):
            at = np.flatnonzero(left >= n)
            hashes = spans(at, at + n)
            entry = self.slot[hashes >> np.uint64(42)]
            some = entry >= 0
            at, hashes, entry = at[some], hashes[some], entry[some]
            ids = np.full(len(at), -1, np.int32)
            for step in range(self.run):
                near = np.minimum(entry + step, len(self.hashes) - 1)
                np.copyto(ids, self.ids[near], where=self.hashes[near] == hashes)
            places.append(at[ids >= 0])
            found.append(ids[ids >= 0])
        width = max([1, *(n for n, at in enumerate(places, 1) if len(at))])
        self.piece = np.zeros((len(text), width), np.int32)
        self.piece[:, 0] = self.vocabulary.byte_ids[text]
        self.chance = np.zeros((len(text), width))
        self.chance[:, 0] = self.vocabulary.weights[self.piece[:, 0]]
        for n, (at, ids) in enumerate(zip(places[:width], found)):
            self.piece[at, n] = ids
            self.chance[at, n] = self.vocabulary.weights[ids]

        # Weight of all ways from each place to the word's end, from the end backwards.
        total = np.zeros(len(text) + width)
        # Short integers are sorted several times as fast.
        order = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, left.max() + 2))
        for n, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
            at, reach = order[a:b], min(n, width)
            ways = self.chance[at, :reach]
            ways[:, :n - 1] *= total[at[:, None] + np.arange(1, min(n - 1, reach) + 1)]
            total[at] = ways.sum(axis=1)
            self.chance[at, :reach] = ways / total[at, None]
            if n % 32 == 0 and n > width:
                # Only ratios count from here on, and the weights of long words would leave the range of doubles.
                total[at[:, None] + np.arange(width)] /= total[at, None]
        self.upto = np.cumsum(self.chance, axis=1, dtype=np.float32)
        self.upto[:, -1] = 2

    def walk(self, seeds: np.ndarray, turn: int, begin: np.ndarray, size: np.ndarray) -> None:
        """Draw pieces from place `begin` of each word on; size gets each drawn piece's length.

        Draws depend on the text's seed and the place in the text alone.
        """
        word = np.flatnonzero(begin < self.ends)
        at, node = begin[word], self.node[self.word[word]] + begin[word] - self.starts[word]
        end, seed, origin = self.ends[word], seeds[self.owner[word]], self.origin[word]
        while len(at):
            draw = uniform(seed, turn, at - origin)
            n = (self.upto[node] < draw[:, None].astype(np.float32)).sum(axis=1) + 1
            size[at] = n
            at, node = at + n, node + n
            on = at < end
            at, node, end, seed, origin = at[on], node[on], end[on], seed[on], origin[on]


def uniform(seed: np.ndarray, turn: int, place: np.ndarray) -> np.ndarray:
    """A number between 0 and 1 that depends on nothing but its arguments."""
    bits = mix(seed + mix(place.astype(np.uint64) * np.uint64(1024) + np.uint64(turn)))
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52


@dataclass(order=True)
class _Set:
    """Segmentations that follow a known one up to a place and leave it there."""

    loss: float
    parent: int
    place: int
    excluded: tuple[int, ...]


def sample_block(lattice: Lattice, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, samples: int):
    """Up to `samples` distinct segmentations per text: (text, sample, ids, log probability, inclusion)."""
    lattice.build(data, offsets)
    sizes = [np.zeros(len(data), np.int16)]
    node_of = lattice.node[lattice.word] - lattice.starts
    lattice.walk(seeds, 0, lattice.starts, sizes[0])
    texts = range(len(offsets) - 1)
    queues: list[list[_Set]] = [[] for _ in texts]
    best = -np.log(-np.log(uniform(seeds, 1023, np.zeros(len(seeds), np.int64))))
    chosen: list[_Set | None] = [None for _ in texts]
    results: list[list[tuple]] = [[] for _ in texts]
    for turn in range(samples):
        steps = np.flatnonzero(sizes[turn])
        word = lattice.word_at[steps]
        owner = lattice.owner[word]
        node, n = node_of[word] + steps, sizes[turn][steps].astype(np.int64)
        chance, ids = lattice.chance[node, n - 1], lattice.piece[node, n - 1]
        logs = np.log(chance)
        bounds = np.searchsorted(steps, offsets)
        sums = np.concatenate(([0.0], np.cumsum(logs)))
        before = sums[:-1] - sums[bounds[owner]]
        # What is left at each step for other pieces; nothing new leaves before
        # the place where a segmentation left its own parent.
        rest = 1 - chance
        for text, way in enumerate(chosen):
            if way is not None:
                at = np.searchsorted(steps[bounds[text]:bounds[text + 1]], way.place) + bounds[text]
                rest[bounds[text]:at] = 0
                rest[at] -= sum(lattice.chance[node[at], m - 1] for m in way.excluded)
        with np.errstate(divide="ignore"):
            mass = before + np.log(np.where(rest > 1e-12, rest, 0))
        noise = -np.log(-np.log(uniform(seeds[owner], 512 + turn, steps - lattice.origin[word])))
        top = -np.logaddexp(-best[owner], -(mass + noise))
        wanted = samples + 1 - turn
        for text in texts:
            a, b = int(bounds[text]), int(bounds[text + 1])
            way = chosen[text]
            if a == b or turn and way is None:
                continue
            results[text].append((ids[a:b], float(sums[b] - sums[a])))
            own = top[a:b]
            for i in (np.argpartition(own, -wanted)[-wanted:] if wanted < b - a else np.arange(b - a)).tolist():
                if own[i] > -np.inf:
                    place = int(steps[a + i])
                    excluded = way.excluded if way is not None and way.place == place else ()
                    heapq.heappush(queues[text], _Set(-float(own[i]), turn, place, (*excluded, int(n[a + i]))))
        if turn + 1 == samples:
            break
        # Follow the parent up to the place, take another piece there, then draw freely.
        new, begin = np.zeros(len(data), np.int16), lattice.ends.copy()
        words = np.searchsorted(lattice.starts, offsets).tolist()
        chosen = [heapq.heappop(queue) if queue else None for queue in queues]
        draws = uniform(seeds, 256 + turn, np.array([0 if way is None else way.place for way in chosen]) - offsets[:-1])
        for text, way in enumerate(chosen):
            if way is None:
                continue
            best[text] = -way.loss
            a, place = offsets[text], way.place
            new[a:place] = sizes[way.parent][a:place]
            at = int(lattice.word_at[place])
            chance = lattice.chance[node_of[at] + place].copy()
            for m in way.excluded:
                chance[m - 1] = 0
            upto = np.cumsum(chance)
            n = min(int(np.searchsorted(upto, draws[text] * upto[-1], "right")), int(np.flatnonzero(chance)[-1])) + 1
            new[place] = n
            begin[at] = place + n
            begin[at + 1:words[text + 1]] = lattice.starts[at + 1:words[text + 1]]
        lattice.walk(seeds, turn + 1, begin, new)
        sizes.append(new)
    for text in texts:
        # The best value left outside the sample decides how likely each one was to get in.
        bar = -queues[text][0].loss if queues[text] else -np.inf
        for number, (ids, log) in enumerate(results[text]):
            yield text, number, ids, log, float(-np.expm1(-np.exp(min(log - bar, 700.0))))


def _bound_batches(rows: DataFrame) -> None:
    """Hold the session's Arrow batches to BATCH_BYTES: ten thousand long texts would fill a task's memory."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = SAMPLES) -> DataFrame:
    """(doc_id, sample, ids, log_probability, inclusion), up to `samples` rows for each row of docs.

    The samples of one text are distinct segmentations, drawn without
    replacement; inclusion is the chance with which each one got into the
    sample, given the best value left outside, so log_probability and inclusion
    together weigh estimates. The doc_id seeds the draws: the same row gives
    the same result in any partitioning. A text with fewer segmentations gives
    fewer rows; null and empty texts give one row without ids.
    """
    vocabulary = Vocabulary.load(model_file)
    _bound_batches(docs)

    def run(batches):
        lattice = Lattice(vocabulary)
        for block in blocks(batches, size=BLOCK_BYTES):
            texts = [b" " + text if text else b"" for text in block.column("text").to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(text) for text in texts], dtype=np.int64)))
            data = np.frombuffer(b"".join(texts), np.uint8)
            found = [(text, 0, np.empty(0, np.int32), 0.0, 1.0) for text, n in enumerate(np.diff(offsets)) if not n]
            if len(data):
                seeds = mix(block.column("seed").to_numpy().view(np.uint64))
                found += sample_block(lattice, data, offsets, seeds, samples)
            text, number, ids, log, inclusion = zip(*found)
            lengths = np.concatenate(([0], np.cumsum([len(own) for own in ids]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(text)), pa.array(number, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(ids).astype(np.int32))),
                 pa.array(log, pa.float64()), pa.array(inclusion, pa.float64())],
                ["doc_id", "sample", "ids", "log_probability", "inclusion"])
    return docs.select("doc_id", F.encode(F.col("text").cast("string"), "UTF-8").alias("text"),
                       F.xxhash64("doc_id").alias("seed")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, sample int, ids array<int>, log_probability double, "
             "inclusion double")


def decode_segmentations(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of encoded with the text of their ids as a further column, decoded."""
    vocabulary = Vocabulary.load(model_file)
    _bound_batches(encoded)

    def run(batches):
        for batch in batches:
            yield batch.append_column("decoded", vocabulary.decode(batch.column("ids")))
    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document, each with the hash of the text that it decodes to."""
    model = default_model()
    encoded = sample_segmentations(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
    return decode_segmentations(encoded, model).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
