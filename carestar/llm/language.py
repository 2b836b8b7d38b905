"""Language of texts by cross-parsing against labelled reference text.

A suffix automaton of each language's reference yields the longest piece of a
text that the reference also holds. Cut greedily into such pieces, a text needs
the fewest of them in its own language.
"""

from __future__ import annotations

from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carestar.llm.texts import blocks

UNKNOWN = "und"

# The references are a bounded sample: so many letters per language, from so many texts or
# more, with equal shares, each read at so many places spread over it. Nothing else is learned.
REFERENCE_SYMBOLS = 24_000
REFERENCE_TEXTS = 120
PLACES = 4

# Long texts are parsed as strips side by side. Each starts some letters early, without
# counting, so that it cuts its pieces as the strip before would have gone on.
STRIP, LEAD = 2048, 256


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, 0 for all that is no letter."""
    chars = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], np.uint32)


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, with 0 for what stands between words, and the texts' bounds."""
    codes = _letters()[np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)]
    bounds = np.concatenate(([0], np.cumsum([len(text) for text in texts], dtype=np.int64)))
    keep = (codes > 0) | (np.concatenate(([0], codes[:-1])) > 0)
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every piece of the text, by state and symbol; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return following


class Automata:
    """The automata of all references in one table, for alphabets of any size.

    States are numbered such that the transition of a state for a symbol stands
    at place state + symbol, which no other state uses.
    """

    def __init__(self, references: list[str]):
        codes, bounds = symbols(references)
        letters = np.unique(codes[codes > 0])
        self.columns = np.full(0x110000, len(letters) + 1, np.int32)
        self.columns[0] = 0
        self.columns[letters] = np.arange(1, len(letters) + 1)
        own = [suffix_automaton(self.columns[codes[a:b]].tolist()) for a, b in zip(bounds, bounds[1:])]
        shift = np.cumsum([0, *map(len, own)]).tolist()
        states = [(following, first) for automaton, first in zip(own, shift) for following in automaton]
        size = 1 << (4 * sum(len(following) for following, _ in states) + len(letters)).bit_length()
        self.mask = size - 1
        number, used, taken = [0] * len(states), bytearray(size), bytearray(size)
        random = Random(1)
        for state in sorted(range(len(states)), key=lambda state: -len(states[state][0])):
            place = random.getrandbits(32) & self.mask
            while used[place] or any(taken[place + symbol & self.mask] for symbol in states[state][0]):
                place = random.getrandbits(32) & self.mask
            number[state], used[place] = place, 1
            for symbol in states[state][0]:
                taken[place + symbol & self.mask] = 1
        self.owner, self.target = np.full(size, -1, np.int32), np.zeros(size, np.int32)
        for place, (following, first) in zip(number, states):
            for symbol, target in following.items():
                self.owner[place + symbol & self.mask] = place
                self.target[place + symbol & self.mask] = number[first + target]
        self.starts = np.array([number[first] for first in shift[:-1]], np.int32)[:, None]
        # Where a new piece that begins with a symbol leads; a letter that a reference lacks is a piece of its own.
        place = self.starts + np.arange(len(letters) + 2, dtype=np.int32) & self.mask
        self.anew = np.where(self.owner[place] == self.starts, self.target[place], self.starts)


def count_pieces(texts: list[str], automata: Automata) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that each text needs in each reference, and each text's number of letters."""
    codes, bounds = symbols(texts)
    column = automata.columns[codes]
    letters = np.diff(np.concatenate(([0], np.cumsum(codes > 0)))[bounds])
    # Strips of all texts, the longest first, so that those still running stand in front.
    strips = -(-np.diff(bounds) // STRIP)
    owner = np.repeat(np.arange(len(texts)), strips)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(strips) - strips, strips)
    begin = bounds[owner] + STRIP * number
    end = np.minimum(begin + STRIP, bounds[owner + 1])
    begin -= LEAD * (number > 0)
    order = np.argsort(begin - end, kind="stable")
    owner, begin, length, opening = owner[order], begin[order], (end - begin)[order], number[order] == 0
    running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    state = np.repeat(automata.starts, len(owner), axis=1)
    pieces = np.zeros(state.shape, np.int32)
    for step, n in enumerate(running.tolist()):
        symbol = column[begin[:n] + step]
        now = state[:, :n]
        place = now + symbol & automata.mask
        goes_on = automata.owner[place] == now
        fresh = ~goes_on | (now == automata.starts)
        pieces[:, :n] += fresh & opening[:n] if step < LEAD else fresh
        state[:, :n] = np.where(goes_on, automata.target[place], automata.anew[:, symbol])
    return np.stack([np.bincount(owner, row, len(texts)) for row in pieces]), letters


def references(labelled: DataFrame) -> dict[str, str]:
    """A reference text for each language of labelled (text, lang).

    Texts are drawn by their hash, copies once. All give equal shares, taken
    from places spread over the whole text, so one long text doesn't stand for
    its language, nor an opening for its text.
    """
    usable = labelled.where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    # Twice the letters needed, since not all characters are letters.
    width = F.ceil(2 * REFERENCE_SYMBOLS / (PLACES * F.least("n", F.lit(REFERENCE_TEXTS)))).cast("int")
    gap = F.greatest(F.length("text") / PLACES, F.col("width"))
    drawn = usable.join(F.broadcast(sizes), "lang") \
        .where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) * F.col("n") < 1_000_003 * 4 * REFERENCE_TEXTS) \
        .withColumn("width", width) \
        .select("lang", F.explode(F.transform(F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda i: F.substring(
            "text", (i * gap).cast("int") + 1, F.col("width")))).alias("part")) \
        .where("part <> ''").select("lang", F.xxhash64("part").alias("rank"), "part").distinct()
    found: dict[str, list[str]] = {}
    for row in sorted(drawn.collect()):
        found.setdefault(row["lang"], []).append(row["part"])
    out = {}
    for lang, parts in sorted(found.items()):
        letters = symbols([" ".join(parts)])[0][:REFERENCE_SYMBOLS]
        if (letters > 0).any():
            out[lang] = np.where(letters > 0, letters, 32).astype(np.uint32).tobytes().decode("utf-32-le")
    return out


def predict_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of docs (doc_id, text), by labelled (text, lang).

    The language that needs the fewest pieces wins, where a piece counts as the
    bits that name its place in the reference; the first name wins a tie. The
    score is the share by which the winner undercuts the second, 1 if only one
    language is known. Null texts, texts without a letter, and all texts if
    nothing is labelled, are 'und' with score 0. Repeated rows are judged each by
    its own text.
    """
    known = references(labelled)
    names, samples = list(known), list(known.values())
    bits = np.log2([max(len(sample), 2) for sample in samples])
    automata = docs.sparkSession.sparkContext.broadcast(Automata(samples) if names else None)

    def run(batches):
        for block in blocks(batches):
            texts = pc.fill_null(block.column("text"), "").to_pylist()
            best, score = np.full(len(texts), len(names)), np.zeros(len(texts))
            if names:
                pieces, letters = count_pieces(texts, automata.value)
                cost = pieces * bits[:, None]
                some = letters > 0
                best[some] = cost.argmin(axis=0)[some]
                if len(names) > 1:
                    low, second = np.sort(cost[:, some], axis=0)[:2]
                    score[some] = 1 - low / second
                else:
                    score[some] = 1.0
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([*names, UNKNOWN]).take(pa.array(best)), pa.array(score)],
                ["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    apart = held_out(F.col("doc_id"), 5, 0)
    found = predict_languages(docs.select("doc_id", "text"), docs.where(~apart).select("text", "lang"))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
