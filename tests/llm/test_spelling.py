"""Near words and forms against comparing every pair."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pedalcast.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_force(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[word] = [form, word, n, len(near), form and counts[form]]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


@pytest.mark.parametrize("index_words", [8192, 7])
def test_equals_comparing_every_pair(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rng = random.Random(5)
    counts = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.randint(3, 60) for _ in range(900)}
    counts |= {"a" * 5: 9, "a" * 6: 20, "a" * 7: 9, "ÿ" * 5: 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r[0]: tuple(r[1:]) for r in spelling.group_variants(words).collect()}
    assert found == brute_force(counts)


def test_words_of_odd_texts(rows):
    texts = ["Thing THING thing", None, "", "ÄÖÜäöü-ÄÖÜäöü ÄÖÜäöü", "short abcd x÷y×z things", "thing" * 3000, "đthings things"]
    docs = rows(texts)
    words = docs.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter(r.word for r in words.collect()) == expected
    kept = {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert {r.word: r.n for r in spelling.vocabulary(words).collect()} == kept and kept


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
