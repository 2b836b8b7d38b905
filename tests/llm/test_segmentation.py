"""Sampled segmentations: exact round trip, distinct samples, and the distribution they are drawn from."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carestar.llm import segmentation


@pytest.fixture(scope="module")
def model():
    return segmentation.default_model()


def test_round_trip(spark, model):
    texts = ["Hello  wörld ▁ 你好\n\n\tx", "a", " ", "", None, "word" * 400, "the river " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = segmentation.decode_segmentations(segmentation.sample_segmentations(docs, model, 3), model).collect()
    assert all(row.decoded == (texts[row.doc_id] or "") for row in rows)
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    assert len({(row.doc_id, tuple(row.ids)) for row in rows}) == len(rows)


@pytest.mark.parametrize("text", ["internationalisation" * 200, "https://example.com/a/b?c=d&e=f" * 3,
                                  "今天天气很好我们一起去公园散步" * 9, "short words and" + "onelongword" * 40])
def test_probabilities_are_those_of_whole_words(model, text):
    vocabulary = segmentation.Vocabulary.load(model)
    data = b" " + text.encode()
    found = list(segmentation.sample_block(segmentation.Lattice(vocabulary), np.frombuffer(data, np.uint8),
                                           np.array([0, len(data)]), np.array([5], np.uint64), 3))
    weights = {piece: weight for piece, weight in zip(vocabulary.pieces, vocabulary.weights) if piece}
    log_total = [0.0] * (len(data) + 1)
    for at in range(len(data) - 1, -1, -1):
        ways = [math.log(weights[data[at:end]]) + log_total[end] for end in range(at + 1, min(at + 40, len(data)) + 1)
                if data[at:end] in weights and b" " not in data[at + 1:end]]
        log_total[at] = float(np.logaddexp.reduce(ways))
    for _, _, ids, log, _ in found:
        assert log == pytest.approx(sum(math.log(vocabulary.weights[i]) for i in ids) - log_total[0], abs=1e-6)
    assert len({tuple(ids) for _, _, ids, _, _ in found}) == 3


def test_first_samples_follow_the_probabilities(model):
    lattice, n = segmentation.Lattice(segmentation.Vocabulary.load(model)), 5000
    text = np.frombuffer(b" abc" * n, np.uint8)
    found = list(segmentation.sample_block(lattice, text, np.arange(n + 1) * 4, segmentation.mix(np.arange(n, dtype=np.uint64)), 2))
    chance = {tuple(ids.tolist()): np.exp(log) for _, _, ids, log, _ in found}
    first = Counter(tuple(ids.tolist()) for _, sample, ids, _, _ in found if sample == 0)
    weighed = Counter()
    for _, _, ids, log, inclusion in found:
        weighed[tuple(ids.tolist())] += np.exp(log) / inclusion / n
    for ids, p in chance.items():
        assert first[ids] / n == pytest.approx(p, abs=0.03) and weighed[ids] == pytest.approx(p, abs=0.03)


def test_decoding_needs_little_memory_per_piece(model):
    vocabulary, n = segmentation.Vocabulary.load(model), 500_000
    piece = max(i for i, piece in enumerate(vocabulary.pieces) if piece == b"a")
    column = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.array(np.full(n, piece, np.int32)))
    tracemalloc.start()
    text, = vocabulary.decode(column).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text == "a" * (n - 1) and peak < 16 * n
