"""Learned operators: held-out accuracy on small made-up texts, and sums of probabilities."""

import itertools
import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pytest

from pedalcast.llm import language, pitman_yor, quality
from pyspark.sql import functions as F

WORDS = {"en": "the of and water house night through".split(), "de": "der und nicht wasser haus nacht durch".split(), "el": "και το νερό σπίτι νύχτα".split()}


def sentence(pick, lang, n):
    return " ".join(pick.choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def model(spark):
    pick = random.Random(1)
    data = [(sentence(pick, lang, 30), lang) for lang in WORDS for _ in range(20)] + [(None, "en"), ("text", None)]
    return language.fit(spark.createDataFrame(data, "text string, lang string"))


def test_languages_and_spans(rows, model):
    pick = random.Random(2)
    mixed = sentence(pick, "en", 30) + ". " + sentence(pick, "de", 12)
    texts = [None, "", "12 !?", sentence(pick, "de", 20), sentence(pick, "el", 3), mixed, sentence(pick, "en", 30_000)]
    found = [r.found for r in rows(texts).select("doc_id", language.identify(F.col("text"), model).alias("found")).orderBy("doc_id").collect()]
    assert [f.lang for f in found] == ["und", "und", "und", "de", "el", "en", "en"]
    assert found[5].span_lang == ["en", "de"] and mixed[found[5].span_start[1] :] == mixed.split(". ")[1]
    assert found[0].score == 0 and 0.5 < found[5].score < 1


def test_viterbi_finds_the_best_path():
    pick = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1])
    scores, at = pick.normal(0, 15, (9, 3)).astype(np.float32), 0
    path = language.viterbi(scores, lengths)
    for n in lengths:
        def value(labels, own=scores[at : at + n]):
            return sum(own[i, x] for i, x in enumerate(labels)) - language.SWITCH * sum(a != b for a, b in zip(labels, labels[1:]))

        assert value(path[at : at + n]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=int(n)))), abs=1e-3)
        at += n


def test_quality_separates_held_out_junk(spark, rows):
    pick = random.Random(4)
    # Made-up junk: symbols after each word.
    texts = [sentence(pick, "en", 40) if i % 5 else sentence(pick, "en", 40).replace(" ", "$$$ ### ") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    docs = rows([*texts, None, ""])
    found = {r.doc_id: r.score for r in docs.select("doc_id", quality.score(F.col("text"), quality.fit(docs, labels)).alias("score")).collect()}
    assert all((found[i] >= 0.3) == (i % 5 > 0) for i in range(600))
    assert all(0 <= x <= 1 for x in found.values())
    nothing = quality.fit(docs, labels.where("false"))
    assert docs.select(quality.score(F.col("text"), nothing).alias("s")).distinct().count() == 1


def test_quality_learns_where_every_text_has_a_label(spark, rows):
    pick = random.Random(7)
    # Made-up junk: symbols after each word.
    texts = [sentence(pick, "en", 40) if i % 5 else sentence(pick, "en", 40).replace(" ", "$$$ ### ") for i in range(200)]
    docs = rows(texts)
    model = quality.fit(docs, spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int"), max_unlabelled=150)
    found = {r.doc_id: r.score for r in docs.select("doc_id", quality.score(F.col("text"), model).alias("score")).collect()}
    assert min(found[i] for i in range(200) if i % 5) > max(found[i] for i in range(0, 200, 5))
    shapes = np.stack([quality.features(x) for x in texts])
    assert model.mean == pytest.approx(shapes.mean(0), abs=1e-4) and model.scale == pytest.approx(shapes.std(0) + 1e-3, abs=1e-3)


def test_language_model_is_a_distribution(spark, rows):
    pick = random.Random(5)
    texts = [None, "", *(sentence(pick, "en", pick.randrange(1, 60)) for _ in range(300))]
    model = pitman_yor.fit(rows(texts))
    # One text per known word and one with a new word, all after the same first word.
    tries = ["the", *(f"the {w}" for w in WORDS["en"]), "the zebra"]
    found = {r.doc_id: r for r in pitman_yor.score(rows([*tries, None]), model).collect()}
    end = {r.doc_id: r.score for r in pitman_yor.score(rows(WORDS["en"] + ["zebra"]), model).collect()}
    assert model.tokens == sum(len((t or "").split()) + 1 for t in texts) and model.words == 8
    assert [found[i].n_known for i in (0, 1, 8, 9)] == [2, 3, 2, 1]
    assert all(r.score < 0 for r in found.values()) and len(end) == 8
    pairs = np.array([10 ** found[i].score for i in range(9)])
    assert found[8].score < min(found[i].score for i in range(1, 8)) and pairs.sum() < 1


def test_contexts_are_packed_in_less_space():
    draw = np.random.default_rng(7)
    names = draw.integers(0, 1 << 63, 3000, np.uint64)
    for contexts in (names[draw.integers(0, 3000, 100_000)], names, names[:1], names[:0]):
        assert np.array_equal(pitman_yor._unpacked(pitman_yor._packed(contexts)), contexts)
    cell = pitman_yor._packed(names[draw.integers(0, 3000, 100_000)])
    assert len(zlib.compress(cell)) < 100_000 * 8 / 3


def test_counting_words_takes_little_memory():
    # 1.5 million made-up words; the tokens alone take 12 MB.
    draw = np.random.default_rng(8)
    texts = [" ".join(f"w{i}" for i in draw.zipf(1.3, 1000) % 100_000) for _ in range(1500)]
    pitman_yor.token_pairs(texts)  # what stays in memory for later calls is not counted
    tracemalloc.start()
    try:
        _, names, word, before = pitman_yor.token_pairs(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(word) == len(before) == 1500 * 1001 and np.array_equal(np.unique(word), np.arange(len(names)))
    assert peak < 75e6


def test_language_model_follows_the_previous_word(rows):
    # 300 made-up words, each always followed by the same other one.
    texts = [f"a{i} b{i}" for i in range(300) for _ in range(20)]
    model = pitman_yor.fit(rows(texts))
    found = {r.doc_id: r.score for r in pitman_yor.score(rows([x for i in range(300) for x in (f"a{i} b{i}", f"a{i} b{(i + 1) % 300}")]), model).collect()}
    # All that is open is which pair a text has: one in 300.
    assert all(-2.8 < found[i] < -2.3 for i in range(0, 600, 2))
    assert all(found[i] < found[i - 1] - 2 for i in range(1, 600, 2))


def test_language_model_scores_the_same_in_many_parts(rows, monkeypatch):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    docs = rows([" ".join(pick.choices(words, weights=range(1, 41), k=20)) for _ in range(200)])
    monkeypatch.setattr(pitman_yor, "SAMPLES", 200)  # so that chance hardly shows
    tries, found = rows(["", "w9 new", "new w9", *(f"w39 {w}" for w in words)]), []
    for size in (pitman_yor.PART_PAIRS, 100):
        monkeypatch.setattr(pitman_yor, "PART_PAIRS", size)
        model = pitman_yor.fit(docs)
        found.append((model.parts, [r.score for r in pitman_yor.score(tries, model).orderBy("doc_id").collect()]))
    assert found[0][0] == 1 < found[1][0]
    assert found[0][1] == pytest.approx(found[1][1], abs=0.1)


def test_language_model_leaves_no_shuffle_files(spark, rows):
    draw = np.random.default_rng(9)
    docs = rows([" ".join(f"w{i}" for i in draw.integers(0, 5000, 100)) for _ in range(500)])
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffles():
        return {x for x in disk.getAllFiles().mkString("\n").split("\n") if x.endswith(".data")}

    before = shuffles()
    assert pitman_yor.score(docs, pitman_yor.fit(docs)).count() == 500
    for _ in range(50):  # Spark deletes them in the background
        left = sum(os.path.getsize(x) for x in shuffles() - before if os.path.exists(x))
        if left < 20_000:
            break
        time.sleep(0.2)
    assert left < 20_000  # single rows of sums; the counts alone take 300 KB


def test_language_model_scores_the_same_in_turns(rows, monkeypatch):
    pick = random.Random(10)
    docs = rows([sentence(pick, "en", 20) for _ in range(60)] + [None, ""])
    model, found = pitman_yor.fit(docs), []
    for size in (pitman_yor.BLOCK_BYTES, 200):
        monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", size)
        found.append([tuple(r) for r in pitman_yor.score(docs, model).orderBy("doc_id").collect()])
    assert len(found[0]) == 62 and found[0] == [pytest.approx(x) for x in found[1]]


def test_empty_tables(rows):
    empty = rows(["x"]).where("false")
    assert pitman_yor.score(empty, pitman_yor.fit(empty)).count() == 0
    unseen = pitman_yor.score(rows(["a b"]), pitman_yor.fit(empty)).collect()
    assert [(r.n_tokens, r.n_known) for r in unseen] == [(3, 0)]
    assert empty.select(language.identify(F.col("text"), language.fit(empty, lang="block"))).count() == 0
