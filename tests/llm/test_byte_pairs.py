"""Byte-level BPE against the tiktoken library; all texts are made up for the tests."""

import random

import numpy as np
import pytest
import tiktoken

from carestar.llm import byte_pairs

ODD_TEXTS = [None, "", " ", "\n\n  x", "a" * 3000, " " * 2000 + "b", "ab" * 1500, "=-" * 40, "\x00\x01", "it's we'll 'tis",
             "naïve café 北京大学 Привет мир 👩‍👩‍👧 ١٢٣", "0123456789" * 30, "<|endoftext|>", "tail   \t \n"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.default_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks.of, special_tokens={})


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = "eeeetaoinshrdlu    ''\n.,ñüß0123456789ΩЖ中"
    return ["".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(n)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    texts = ODD_TEXTS + random_texts(60)
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts + texts[:3])],
                                 "doc_id long, text string, ids int")
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        text = (texts + texts[:3])[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_long_texts_are_cut_only_where_pieces_end(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "GROUP_SIZE", 50)
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 20)
    text = " ".join(random_texts(20)) + " plain words follow here" * 20 + "y" * 300
    encoder = byte_pairs.Encoder(ranks, ranks.merges())
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_unknown_and_missing_ids(spark, ranks):
    word = np.array([ranks.of[b"he"], 10 ** 6, ranks.of[b"y"]], "<u4").tobytes()
    rows = spark.createDataFrame([(1, bytearray(word)), (2, None), (3, bytearray())], "doc_id long, ids binary")
    assert {row.doc_id: row.decoded for row in byte_pairs.decode_tokens(rows, ranks).collect()} == {
        1: b"hey", 2: None, 3: b""}


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks).count() == 0
