"""Text quality from heuristics that vote, without labelled examples.

Each heuristic calls a text good or poor, or abstains. Expectation-maximisation
over all texts' votes estimates how reliable each heuristic is, and so how
likely each pattern of votes means a good text. A linear scorer on hashed byte
triples then learns these probabilities and judges every text.

Abuse says nothing about form: a fluent text can insult. So a single abusive word
makes a text poor, whatever its form. Such words are listed here, and more are learned
from texts that people have labelled toxic. Words with harmless uses as well must pile up.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.llm.language import held_out
from carestar.llm.texts import SPACE, blocks, mix, span_hashes, utf8, words

POOR, ABSTAIN, GOOD = 0, 1, 2

# The scorer learns from about this many texts; the label model sees all.
TRAINING_TEXTS = 4_000
FEATURES = 2048
KEEP_SCORE = 0.5

# What each heuristic measures: a text is good up to the first value and poor from the
# second. Those without a first value only know poor texts, and abstain on all others.
HEURISTICS = {
    "symbols_per_word": (None, 0.5),
    "capital_share": (0.2, 0.5),
    "shouted_word_share": (None, 0.3),
    "wordless_token_share": (None, 0.2),
    "odd_ending_share": (None, 0.3),
    "stutter_share": (None, 0.2),
    "repeated_pair_share": (0.6, 0.8),
}

# Insults in English, German, French and Spanish. All are looked for in every text, so
# none may be an everyday word of another of these languages.
ABUSIVE_WORDS = tuple("""
    arsehole arseholes asshole assholes bastard bastards bitch bitches cretin cretins cunt cunts
    dickhead dickheads dumbass dumbasses fuck fucked fucker fuckers fucking halfwit halfwits idiot
    idiotic idiots imbecile imbeciles moron moronic morons motherfucker motherfuckers nitwit nitwits
    retarded scum scumbag scumbags shithead shitheads slut sluts stupid twat twats vermin wanker
    wankers whore
    abschaum arschloch arschlöcher bastarde blödmann blödmänner drecksack drecksau dreckskerl dummkopf dummköpfe
    fotze fotzen hurensohn hurensöhne hure huren idioten idiotin idiotisch missgeburt mistkerl mistkerle mistvieh
    scheißkerl schlampe schlampen schwachkopf schwachköpfe schwachsinnig trottel vollidiot vollidioten vollpfosten
    volltrottel wichser widerling
    abruti abrutie abrutis bâtard bâtards branleur branleurs connard connards connasse connasses conne crétin
    crétine crétins débile débiles enculé enculés enfoiré enfoirés idiote idiotes imbécile imbéciles
    pétasse pétasses pute putes raclure raclures salaud salauds salope salopes
    asqueroso asquerosa bastardo bastardos cabrón cabrona cabrones escoria estúpida estúpidas estúpido estúpidos
    gilipollas hijoputa idiotas imbécil malnacido malnacidos maricón pendeja pendejo pendejos puta putas
""".split())

# These have harmless uses too. They count as abuse only if a text holds so many of them, and
# one in so many bytes, so neither a single clown nor a long novel is rejected.
EVERYDAY_WORDS = tuple("""
    clown clowns disgusting loser losers pathetic trash worthless
    minable minables stupide stupides
""".split())
EVERYDAY_LEAST, EVERYDAY_BYTES = 3, 1500

# Abusive words are learned from about this many labelled texts. One must follow so many
# different words in toxic texts, and hardly any in others; copies of a text add none.
LABELLED_TEXTS = 20_000
TOXIC_CONTEXTS, TOXIC_SHARE = 5, 0.95

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_WORDLIKE = _UPPER | _LOWER | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_PLAIN = np.isin(_CODES, list(b".,;:?!'\"()-/"))
_SYMBOL = ~(_WORDLIKE | _DIGIT | _PLAIN | SPACE)
_ENDING = _WORDLIKE | _DIGIT | np.isin(_CODES, list(b".,;:?)'\""))


def _repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray,
             n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the share of words equal to the one before (one such word is let pass),
    and the share of word pairs seen before."""
    hashes = span_hashes(data, starts, ends)
    pair = np.flatnonzero(row[1:] == row[:-1])
    pairs = np.maximum(np.bincount(row[pair], minlength=n), 1)
    same = np.maximum(np.bincount(row[pair], hashes[pair] == hashes[pair + 1], n) - 1, 0) / pairs
    keys = mix(hashes[pair] + np.uint64(3) * hashes[pair + 1]) >> np.uint64(24)
    different = np.unique(keys | row[pair].astype(np.uint64) << np.uint64(40)) >> np.uint64(40)
    return same, 1 - np.maximum(np.bincount(different.astype(np.int64), minlength=n), pairs == 1) / pairs


def measure(column: pa.Array) -> np.ndarray:
    """One row per text with the value of each heuristic; no words give NaN."""
    data, offsets = utf8(column)
    starts, ends, row = words(data, offsets)
    total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    in_word = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags[data])))[np.stack((starts, ends))], axis=0)[0]
    per_text = lambda flags: np.bincount(row, flags, len(column))
    with np.errstate(divide="ignore", invalid="ignore"):
        n = np.bincount(row, minlength=len(column))
        upper, letters = in_word(_UPPER), in_word(_WORDLIKE)
        return np.column_stack((
            total(_SYMBOL[data]) / n,
            total(_UPPER[data]) / total((_UPPER | _LOWER)[data]),
            per_text((upper > 1) & (upper * 2 > letters)) / n,
            per_text(letters + in_word(_DIGIT) == 0) / n,
            per_text(~_ENDING[data[ends - 1]]) / n,
            *_repeats(data, starts, ends, row, len(column))))


def abusive(column: pa.Array, listed: Iterable[str] = ABUSIVE_WORDS) -> np.ndarray:
    """Whether each text holds one of the listed words, as a whole word in any case, or many everyday insults."""
    listed = "|".join(map(re.escape, listed))
    everyday = "|".join(EVERYDAY_WORDS)
    before, after = r"(?:^|[^\pL\pM\pN])", r"(?:$|[^\pL\pM\pN])"
    found = pc.fill_null(pc.match_substring_regex(
        column, rf"{before}(?:{listed + '|' if listed else ''}{everyday}){after}", ignore_case=True), False)
    found = found.to_numpy(zero_copy_only=False).copy()
    # Of these few texts, some hold everyday words alone. The end of a word is only looked
    # at, not taken, so that of two words in a row both count.
    some = column.filter(pa.array(found))
    piled = pc.count_substring_regex(some, rf"{before}(?:{everyday})\b", ignore_case=True).to_numpy().astype(np.int64)
    poor = (piled >= EVERYDAY_LEAST) & (piled * EVERYDAY_BYTES >= pc.binary_length(some).to_numpy())
    if listed:
        poor |= pc.match_substring_regex(
            some, rf"{before}(?:{listed}){after}", ignore_case=True).to_numpy(zero_copy_only=False)
    found[found] = poor
    return found


def learn_abusive_words(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Words that only toxic texts use, from docs (doc_id, text) and labels (doc_id, toxic 0 or 1).

    Everyday words aren't among them, however the labelled texts use them.
    """
    share = LABELLED_TEXTS / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * share).select("doc_id", "toxic")
    pairs = docs.select("doc_id", "text").join(drawn, "doc_id") \
        .select("toxic", F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+").alias("word")) \
        .withColumn("before", F.concat(F.array(F.lit("")), "word")) \
        .select("toxic", F.explode(F.arrays_zip("word", "before")).alias("pair")).select("toxic", "pair.*")
    used = pairs.where("length(word) > 2").groupBy("word", "before") \
        .agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean")) \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    found = used.where((F.col("toxic") >= TOXIC_CONTEXTS)
                       & (F.col("toxic") >= TOXIC_SHARE * (F.col("toxic") + F.col("clean"))))
    return sorted(row.word for row in found.select("word").collect() if row.word not in EVERYDAY_WORDS)


def cast_votes(values: np.ndarray) -> np.ndarray:
    """GOOD up to a heuristic's first value, POOR from its second, else ABSTAIN."""
    low, high = np.array(list(HEURISTICS.values()), float).T
    return np.where(values <= low, GOOD, np.where(values >= high, POOR, ABSTAIN)).astype(np.int64)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is good, by expectation-maximisation.

    Per heuristic and true class it estimates how often each vote is cast. The
    first guess is the share of good votes, which also fixes which class is which.
    """
    cast = np.stack([patterns == vote for vote in (POOR, ABSTAIN, GOOD)], axis=2).astype(float)
    good, poor = cast[:, :, GOOD].sum(axis=1), cast[:, :, POOR].sum(axis=1)
    chance = (good + 1) / (good + poor + 2)
    for _ in range(rounds):
        weights = np.stack((1 - chance, chance)) * counts
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        habits = np.einsum("cp,phv->chv", weights, cast) + 0.5
        habits /= habits.sum(axis=2, keepdims=True)
        log = np.log(prior)[:, None] + np.einsum("phv,chv->cp", cast, np.log(habits))
        chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return chance


def _triples(data: np.ndarray) -> np.ndarray:
    """A feature number for the bytes at each place and the two after it."""
    x = data.astype(np.uint32)
    return ((x[:-2] * 0x9E3779B1 + x[1:-1] * 0x85EBCA6B + x[2:] * 0xC2B2AE35) >> 15) % FEATURES


def features(column: pa.Array) -> np.ndarray:
    """One row per text: square roots of each hashed byte triple's share, and the share of repeated words."""
    data, offsets = utf8(column)
    out = np.zeros((len(column), FEATURES + 1), np.float32)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        if b - a > 2:
            out[i, :-1] = np.sqrt(np.bincount(_triples(data[a:b]), minlength=FEATURES) / (b - a - 2))
    out[:, -1] = _repeats(data, *words(data, offsets), len(column))[0]
    return out


def fit_scorer(x: np.ndarray, chance: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights (the last one constant) of a logistic model for probabilities as labels."""
    x = np.column_stack((x, np.ones(len(x), np.float32)))
    chance = chance.astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for turn in range(rounds):
        miss = 1 / (1 + np.exp(-x @ ahead)) - chance
        new = ahead - 2 * (x.T @ miss / max(len(x), 1) + 1e-5 * ahead)
        ahead = new + turn / (turn + 3) * (new - weights)
        weights = new
    return weights


def score_quality(docs: DataFrame, threshold: float = KEEP_SCORE,
                  listed: Iterable[str] = ABUSIVE_WORDS) -> DataFrame:
    """(doc_id, label_chance, score, keep) for each row of docs (doc_id, text).

    label_chance is what the heuristics' votes say, score what the scorer says;
    both run from 0 (poor) to 1 (good). A text is kept from the threshold on.
    Texts without a word (null, empty, blank) and abusive ones score 0 in both. Rows
    with a repeated doc_id are judged each by its own text.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    base = 3 ** np.arange(len(HEURISTICS))

    def pattern(column: pa.Array) -> np.ndarray:
        values = measure(column)
        return np.where(np.isnan(values[:, 0]), -1, cast_votes(values) @ base)

    def tally(batches):
        for block in blocks(batches):
            numbers, counts = np.unique(pattern(block.column("text")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts)], ["pattern", "n"])
    seen = texts.mapInArrow(tally, "pattern long, n long").where("pattern >= 0") \
        .groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").toPandas()
    total = max(int(seen["n"].sum()), 1)
    votes = seen["pattern"].to_numpy(np.int64)[:, None] // base % 3
    chances = np.zeros(3 ** len(HEURISTICS))
    chances[seen["pattern"].to_numpy(np.int64)] = fit_label_model(votes, seen["n"].to_numpy(float))

    def examples(batches):
        for block in blocks(batches):
            number = pattern(block.column("text"))
            rows = features(block.column("text"))[number >= 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(chances[number[number >= 0]]), pa.array([row.tobytes() for row in rows], pa.binary())],
                ["chance", "x"])
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * TRAINING_TEXTS / total) \
        .select("text").distinct().mapInArrow(examples, "chance double, x binary").toPandas()
    x = np.frombuffer(b"".join(drawn["x"]), np.float32).reshape(-1, FEATURES + 1)
    weights = fit_scorer(x, drawn["chance"].to_numpy(float))

    def judge(batches):
        for block in blocks(batches):
            column = block.column("text")
            number = pattern(column)
            fit = (number >= 0) & ~abusive(column, listed)
            logit = (features(column) @ weights[:-1] + weights[-1]).astype(float)
            score = np.where(fit, 1 / (1 + np.exp(-logit)), 0.0)
            chance = np.where(fit, chances[number], 0.0)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(chance), pa.array(score), pa.array(score >= threshold)],
                ["doc_id", "label_chance", "score", "keep"])
    return texts.mapInArrow(
        judge, f"doc_id {dict(docs.dtypes)['doc_id']}, label_chance double, score double, keep boolean")


def judge_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """score_quality for docs, with abusive words from six sevenths of the folder's labels as well."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 7, 2))
    return score_quality(docs, listed=[*ABUSIVE_WORDS, *learn_abusive_words(docs, labels)])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return judge_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), sf_dir)
