"""Counts against counting by hand, and rules that must find what made texts bad."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pedalcast.llm import quality_rules as rules


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        len(lines), sum(a == b for a, b in zip(words, words[1:])), len(re.findall("[A-Z]", text)),
        len(re.findall("[0-9]", text)), len(re.findall("[.,;:!?]", text)),
    )


def test_counts_of_odd_texts(spark, rows):
    rng = random.Random(2)
    texts = ["", None, " \n\n \x0b", "a", "a b c d e " * 3, "x\x85y z é€😀", "one\n\none\n \none ", "A#1, <b> **\r\nA#1, <b> **\r\n"]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) + rng.choice(["\n", ""]) for _ in range(60)]
    texts += ["line of some words\n" * 20_000, "w" * 100_000, "a b c d", "e a b c d e"]
    found = rows(texts).select("doc_id", rules.counts_of(F.col("text")).alias("c")).orderBy("doc_id").select("c.*").collect()
    assert [tuple(r) for r in found] == [by_hand(t) for t in texts]


def made_up_texts(n):
    """Plain sentences; a third of them bad: with a symbol behind each word, or in capitals only."""
    rng, texts, good = random.Random(7), [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(30, 90))]
        good.append(int(i % 3 > 0))
        texts.append(" ".join(w + "#" for w in words) if i % 6 == 0 else " ".join(words).upper() if i % 3 == 0 else " ".join(words))
    return texts, good


def test_rules_hold_for_unseen_texts(spark, rows):
    texts, good = made_up_texts(900)
    docs = rows(texts)
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(good) if i < 600] + [(None, 0), (5, None), (10_000, 0)], "doc_id long, quality int")
    learned = rules.fit(docs, labels)
    assert 1 < len(learned) < 6
    counted = docs.select("doc_id", rules.counts_of(F.col("text")).alias("c"))
    found = counted.select("doc_id", rules.verdict(learned, F.col("c")).alias("kept"), *(rules.ratio(x, F.col("c")).alias(x) for x in rules.RATIOS)).orderBy("doc_id").toPandas()
    assert (found["kept"].to_numpy()[600:] == np.array(good[600:], bool)).mean() > 0.98
    table = found[list(rules.RATIOS)].to_numpy(float)
    assert (found["kept"].to_numpy() == ~np.any([rules.covered(r, table) for r in learned], axis=0)).all()


def test_nothing_to_learn(spark, rows):
    docs = rows(["one two", None, ""])
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")
    assert rules.fit(docs, labels) == [] == rules.fit(docs.limit(0), labels) == rules.fit(docs, labels.limit(0))
    counted = docs.select(rules.verdict([], rules.counts_of(F.col("text"))).alias("kept"))
    assert [r.kept for r in counted.collect()] == [True] * 3
