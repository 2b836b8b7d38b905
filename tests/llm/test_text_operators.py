"""Corpus operators against brute force on small texts; all texts and personal data are made up for the tests."""

import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from carestar.llm import (decontaminate, language, pseudonyms, quality,
                          simhash, url_filter, vector_dedup)

WORDS = "the of and stone river house green walk seven paper light under gentle morning Über".split()


def texts(n: int, seed: int = 1) -> list[tuple]:
    """Invented texts with copies, near copies, shared passages, nulls and blanks."""
    rng = random.Random(seed)
    make = lambda size: " ".join(rng.choice(WORDS) for _ in range(size))
    shared = make(20)
    rows = [(i, make(rng.randrange(1, 90)) + (shared if i % 5 == 0 else "")) for i in range(n)]
    rows += [(n + i, rows[i][1]) for i in range(0, n, 4)]
    rows += [(2 * n + i, rows[i][1] + " end") for i in range(0, n, 6)]
    return rows + [(3 * n, None), (3 * n + 1, ""), (3 * n + 2, " \n "), (3 * n + 3, "x" * 5000)]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(texts(40), "doc_id long, text string").withColumn("score", F.lit(1))


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, flag boolean")


def test_near_duplicates_match_brute_force(docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {row.doc_id: fingerprint(row.text) for row in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = {row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}


def test_large_buckets_are_connected_without_all_pairs(spark):
    prints = [(1 << a | 1 << b) for a in range(20) for b in range(a)]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    reached, front = {prints[0]}, [prints[0]]
    near = {p: set() for p in prints}
    for a, b in links:
        near[a].add(b), near[b].add(a)
    while front:
        front = [q for p in front for q in near[p] - reached if not reached.add(q)]
    assert reached == set(prints)


def test_benchmark_items_are_found_with_small_edits(spark):
    rng = random.Random(4)
    items = [(i, " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(30))) for i in range(30)]
    changed = lambda text: text[:40] + "#" + text[41:90] + text[91:]
    rows = [(i, f"before {changed(text) if i % 2 else text.upper()} after") for i, text in items] + [(99, "clean"), (98, None)]
    found = decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items + [(77, None)], "item_id long, text string")).collect()
    assert all(row.doc_id == row.item_id and row.edits == 2 * (row.doc_id % 2) for row in found)
    assert len(found) >= 29


def test_short_items_are_found_as_whole_words(spark):
    rng = random.Random(5)
    make = lambda n: " ".join("".join(rng.choices("abc", k=rng.randrange(1, 4))) for _ in range(n))
    items = [(i, text) for i, text in enumerate(["a", "B c", "ab", "cab  a", "a b c", "é", make(5), make(60), " "])]
    rows = [(i, make(rng.randrange(1, 40)) + rng.choice(["", ".", " é", "é"])) for i in range(200)]
    rows += [(300, f"c {items[7][1][:50]}c{items[7][1][51:]}"), (301, ""), (302, None)]
    found = decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    whole = {(i, n) for i, text in rows for n, item in items if n < 7
             and re.search(rf"(?:^| ){re.escape(item.lower())}(?![a-z0-9é])", text or "")}
    assert {(row.doc_id, row.item_id) for row in found} == whole | {(300, 7)}


def test_pseudonyms_keep_formats_and_links(spark):
    rows = [("card 4173893178530722 and 4173-8931-7853-0722.",), ("on 1987-02-28 from 10.1.255.3",),
            ("to jo.54@mail.example.com, +1 (743) 555-3824",), ("nothing here 1234567890123456",), (None,)]
    found = [row[0] for row in spark.createDataFrame(rows, "text string")
             .select(pseudonyms.pseudonymise(F.col("text"), "key")).collect()]
    card, again = re.fullmatch(r"card (\d{16}) and (\d{4}-\d{4}-\d{4}-\d{4})\.", found[0]).groups()
    assert card == again.replace("-", "") != "4173893178530722"
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d from \d+\.\d+\.\d+\.\d+", found[1]) and found[1] != rows[1][0]
    assert re.fullmatch(r"to [a-z]{2}\.\d\d@mail\.example\.com, \+1 \(\d{3}\) \d{3}-\d{4}", found[2])
    assert found[3:] == [rows[3][0], None]


def test_cards_beside_other_numbers(spark):
    # Invented card numbers with right check digits.
    cards = ["4173893178530722", "4173-8931-7853-0722", "4173 8931 7853 0722", "3782 822463 10005"]
    around = ["{} 123", "{} 12/25", "{} 10.1.2.3", "12 {}", "2024 {}", "{} 555-382-4417", "{} 1987-02-28"]
    rows = [(form.format(card), card) for form in around for card in cards]
    for text, card, new in spark.createDataFrame(rows, "text string, card string").select(
            "text", "card", pseudonyms.pseudonymise(F.col("text"), "key")).collect():
        assert card not in new and re.sub(r"\d", "0", card) in re.sub(r"\d", "0", new), text
        assert not re.search(r"10\.1\.2\.3|555-382-4417|1987-02-28", new), text


def test_pipeline_keeps_rows_without_or_with_shared_ids(spark):
    rng = random.Random(8)
    one, two, three, four = (" ".join(rng.choices(WORDS, k=60)) for _ in range(4))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (5, three), (5, four)]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string")
        kept = sorted(corpus_pipeline.keep_first_copies(spark, docs, "").collect(), key=lambda row: row.doc_id or 0)
        chosen = docs.where("doc_id = 5").orderBy(F.xxhash64("text")).first().text
        assert [tuple(row) for row in kept] == [(None, two), (1, one), (5, chosen)]


def test_pipeline_stages_keep_extra_columns(spark, tmp_path):
    rng = random.Random(9)
    good = [" ".join(rng.choices(WORDS, k=70)) + "." for _ in range(30)]
    item = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(30))
    rows = [(i, text) for i, text in enumerate(good)] + [
        (40, good[3]), (41, f"{good[5]} {item} {good[6]}"), (42, "$$$ ### " * 50), (43, None), (None, good[0] + " walk")]
    extra = ["low", "toxic", "no_id", "row", "keep", "component_id", "item_id", "shared_id", "text_hash"]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.select("*", *(F.col("doc_id").alias(name) for name in extra))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    gone = [{42, 43}, {40}, {41}, set()]
    for (name, stage), lost in zip(corpus_pipeline.STAGES, gone):
        for some in (docs, docs.limit(0)):
            found = stage(spark, some, str(tmp_path))
            assert found.schema.names == docs.schema.names, name
            kept = found.collect()
            assert all(row[column] == row.doc_id for row in kept for column in extra)
        kept = {row.doc_id for row in stage(spark, docs, str(tmp_path)).collect()}
        assert not kept & lost and set(range(30)) <= kept, name
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    encoded = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(30)) <= encoded and not encoded & {40, 41, 42, 43}


def test_number_permutation_is_one_to_one(spark):
    numbers = spark.range(21 * 487).select(pseudonyms.permute_number(F.col("id"), 21, 487, F.lit("k")).alias("n"))
    assert numbers.distinct().where("n between 0 and 10226").count() == 21 * 487


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x", "allow")],
                                  "host string, path string, verdict string")
    cases = {"http://A.com/xy?q": "a.com/x", "http://c.b.a.com/x": "b.a.com/x", "https://z.com/": "com/",
             "http://z.com": None, "a.com/x": None, "http://ba.com/x#f": "com/", None: None}
    rows = spark.createDataFrame([(i, url) for i, url in enumerate(cases)], "id long, url string")
    found = {row.id: row.rule for row in url_filter.judge_urls(rows, rules).collect()}
    assert found == dict(enumerate(cases.values()))


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 20))
    points = np.concatenate([base, base, base + rng.normal(size=base.shape) * 0.25]).astype(np.float32)
    labels = [i % 2 for i in range(12)] * 3
    rows = [(i, p.tolist(), label) for i, (p, label) in enumerate(zip(points, labels))]
    odd = [(50, None, 1), (51, [0.0] * 20, 1), (52, [float("nan")] * 20, 1), (53, points[0].tolist(), None)]
    found = {row.vec_id: row for row in vector_dedup.linked_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.equal.outer(labels, labels)) & ~np.eye(len(unit), dtype=bool)
    assert [found[i].n_links for i in range(36)] == linked.sum(axis=1).tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in (50, 51, 52, 53))


def test_language_and_quality(spark):
    rng = random.Random(5)
    words = {"xx": "lorem ipsum dolor amet sit".split(), "yy": "квант поле сила масса".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "dolor sit"), (2, "сила поле"), (3, "123"), (4, None)], "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in language.predict_languages(asked, labelled).collect()}
    assert found == {1: "xx", 2: "yy", 3: "und", 4: "und"}
    good = [(i, " ".join(rng.choices(WORDS, k=60)) + ".") for i in range(60)]
    poor = [(100 + i, " ".join(w.upper() + "$$$" for w in rng.choices(WORDS, k=60))) for i in range(15)]
    judged = quality.score_quality(spark.createDataFrame(good + poor + [(200, None)], "doc_id long, text string"))
    assert {row.doc_id for row in judged.where("keep").collect()} == set(range(60))


def test_languages_of_large_and_small_alphabets(spark):
    # Invented texts: words of each language in random order.
    words = {"zh": "今天 天气 很好 我们 一起 去 公园 散步 学习 新的 语言 需要 时间 图书馆 里面 安静",
             "ko": "오늘 날씨가 좋아서 우리는 공원에 갔다 새로운 언어를 배우는 시간이 필요하다 도서관은 조용하다",
             "el": "σήμερα ο καιρός είναι καλός και πάμε στο πάρκο μαζί για να μάθουμε μια νέα γλώσσα",
             "ru": "сегодня хорошая погода и мы идём гулять в парк чтобы учить новый язык нужно время",
             "en": "today the weather is good and we walk in the park learning a new language takes time"}
    rng = random.Random(3)
    make = lambda lang, n: ("" if lang == "zh" else " ").join(rng.choices(words[lang].split(), k=n))
    labelled = spark.createDataFrame([(make(lang, 40), lang) for lang in words for _ in range(9)], "text string, lang string")
    asked = [(i, make(lang, n), lang) for i, (lang, n) in enumerate((lang, n) for lang in words for n in (4, 9, 3000))]
    found = language.predict_languages(spark.createDataFrame(asked, "doc_id long, text string, own string"), labelled)
    assert {row.doc_id: row.lang_pred for row in found.collect()} == {i: lang for i, _, lang in asked}


def test_pieces_match_a_greedy_parse(monkeypatch):
    monkeypatch.setattr(language, "STRIP", 700)
    rng = random.Random(4)
    references = [" ".join(rng.choices(own, k=150)) for own in (WORDS[:9], WORDS[5:], ["река", "дом", "ночь"])]
    asked = ["", "12", "house", " ".join(rng.choices(WORDS + ["ночь", "猫"], k=900)), "green river " * 3]
    pieces, letters = language.count_pieces(asked, language.Automata(references))
    plain = lambda text: re.sub(r"[\W\d_]+", " ", text.lower())
    for reference, row in zip(references, pieces):
        for text, found in zip(asked, row):
            text, at, n = plain(text).lstrip(), 0, 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at:at + size + 1] in plain(reference):
                    size += 1
                at, n = at + size, n + 1
            assert found == n
    assert letters.tolist() == [sum(map(str.isalpha, text)) for text in asked]


def test_references_come_from_whole_texts(spark):
    text = "alpha " * 20_000 + "omega " * 20_000
    found = language.references(spark.createDataFrame([(text, "xx")] * 3, "text string, lang string"))["xx"]
    assert "alpha" in found and "omega" in found and len(found) == language.REFERENCE_SYMBOLS


def test_abusive_texts_are_poor(spark):
    rng = random.Random(6)
    fluent = lambda word: " ".join(rng.choices(WORDS, k=60) + [word] + rng.choices(WORDS, k=60)) + "."
    # Invented texts: one insult, or a harmless word that holds one, in fluent text.
    insults = ["idiot", "“Morons”", "STUPID,", "Dummköpfe", "ABRUTI", "Enculé!", "estúpido", "CABRÓN"]
    harmless = ["idiotproof", "scumble", "deputes", "Hurenberg", "computa"]
    rows = [(i, fluent(word)) for i, word in enumerate(insults + harmless + ["walk"] * 60)]
    judged = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id for row in judged.where("not keep").collect()} == set(range(len(insults)))


def test_everyday_words_are_abuse_only_in_numbers(spark):
    rng = random.Random(6)
    filler = [" ".join(rng.choices(WORDS, k=60)) + "." for _ in range(60)]
    novel = " ".join(rng.choices(WORDS, k=4000)) + " trash. " + " ".join(rng.choices(WORDS, k=99)) + " a clown, a loser."
    # Invented sentences, harmless and insulting.
    kept = ["Please put the trash out before the clown show.", "The house of the loser stood under the river.", novel]
    poor = ["You pathetic, worthless clown, walk under the river.", "Trash trash TRASH."]
    docs = spark.createDataFrame(list(enumerate(kept + poor + filler)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 5).cast("int").alias("toxic"))
    listed = [*quality.ABUSIVE_WORDS, *quality.learn_abusive_words(docs.withColumn("toxic", F.lit("x")), labels)]
    judged = quality.score_quality(docs, listed=listed)
    assert {row.doc_id for row in judged.where("not keep").collect()} == {3, 4}


def test_abusive_words_are_learned(spark):
    rng = random.Random(7)
    # Invented insult "zorgel" between different words; the copies hold "merlan" after the same word only.
    toxic = [" ".join(rng.choices(WORDS, k=20) + ["Zorgel!"]) for _ in range(40)] + ["such merlan"] * 20
    clean = [" ".join(rng.choices(WORDS, k=20)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < len(toxic)).cast("int").alias("toxic"))
    assert quality.learn_abusive_words(docs, labels) == ["zorgel"]


def test_held_out_abuse_is_found(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality = 1") \
        .where(language.held_out(F.col("doc_id"), 7, 2))
    judged = quality.document_quality(spark, sf01).join(labels, "doc_id").groupBy("toxic").agg(
        F.avg(F.col("keep").cast("int")).alias("kept")).collect()
    kept = {row.toxic: row.kept for row in judged}
    assert kept[1] < 0.2 and kept[0] > 0.9
