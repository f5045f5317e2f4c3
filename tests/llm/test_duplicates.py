"""Duplicate search and sharding against brute force over small made-up texts."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from pedalcast.llm import decontamination, sharding, simhash_dedup, substring_dedup, syncmers
from pyspark.sql import functions as F


def words(seed, n, vocabulary=4000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    shared, base = words(0, 45), words(1, 200)
    near = [" ".join(base[:i] + ["edit"] + base[i + 1 :]) for i in (3, 60, 110, 199)]
    return [
        None, "", " \n", "one", "two words", " ".join(base), " ".join(base), *near,
        " ".join(words(2, 30) + shared) + "\nEnd", " ".join(shared[:25] + words(3, 50) + shared), "again " * 60, " ".join(words(4, 30_000)),
    ]


@pytest.mark.parametrize("block_bytes", [substring_dedup.BLOCK_BYTES, 2_000])
def test_cuts_exactly_the_repeated_passages(rows, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substring_dedup, "PART_PASSAGES", block_bytes)
    found = {row.doc_id: row for row in substring_dedup.remove_repeats(rows(texts), window=20).collect()}
    seen = set()
    for i, text in enumerate(texts):
        own = (text or "").split()
        gone = set()
        for at in range(len(own) - 19):
            passage = tuple(own[at : at + 20])
            gone.update(range(at, at + 20) if passage in seen else ())
            seen.add(passage)
        assert (found[i].text or "").split() == [w for k, w in enumerate(own) if k not in gone]
        assert (found[i].n_words, found[i].n_removed, found[i].block) == (len(own), len(gone), "x")
        assert gone or found[i].text == text
        assert gone == {k for a, n in zip(found[i].factor_start, found[i].factor_words) for k in range(a, a + n)}


def test_search_for_repeated_passages_takes_little_memory():
    # 1.5 million made-up words in 1500 texts, of which the last repeats the first; the hashes of all passages take 12 MB.
    draw = np.random.default_rng(9)
    texts = [" ".join(f"w{i}" for i in draw.integers(0, 100_000, 1000)) for _ in range(1499)]
    texts = pd.Series([*texts, texts[0]])
    nothing_earlier = pd.DataFrame({"n": [], "repeated": [], "sources": []})

    def peak(step, *args):
        step(*args)  # what stays in memory for later calls is not counted
        tracemalloc.start()
        try:
            return step(*args), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    hashes, most = peak(substring_dedup.passage_hashes, texts, 20)
    assert len(hashes) == 1499 * 981 and (np.diff(hashes) > 0).all() and most < 60e6
    found, most = peak(substring_dedup.factors, texts, 20, nothing_earlier, 3)
    assert [x.tolist() for x in found[2:]] == [[1_499_000], [1_500_000], [3]] and most < 85e6
    (repeated, blocks), most = peak(substring_dedup.first_blocks, np.r_[hashes, hashes[:2]], np.r_[np.full(len(hashes), 4, np.int32), np.int32([5, 5])])
    assert np.flatnonzero(repeated).tolist() == [len(hashes), len(hashes) + 1] and blocks.tolist() == [4, 4] and most < 50e6


def test_near_duplicate_groups(rows, texts):
    found = simhash_dedup.near_duplicates(rows(texts), shingle=3, radius=3).collect()
    prints = {row.doc_id: row.fingerprint for row in found}
    assert prints == {i: simhash_dedup.simhash(text, 3) for i, text in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {row.doc_id: row.component_id for row in found} == group
    assert group[6] == 5 and group[1] == 0


def test_links_find_all_pairs_within_the_radius(spark):
    pick = random.Random(3)
    prints = [pick.getrandbits(63) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in pick.sample(range(63), k)) for p in prints for k in (1, 2, 3, 4)]
    found = simhash_dedup.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3).collect()
    expected = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(row) for row in found} == expected


def test_search_for_links_broadcasts_no_index(spark):
    # A small set of fingerprints: Spark would broadcast their index, which is 64 times as large.
    found = simhash_dedup.links(spark.range(500).select(F.xxhash64("id").alias("fingerprint")).distinct(), 3)
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_finds_whole_and_edited_benchmark_items(spark, rows):
    item, other = words(7, 40), words(8, 30)
    edited = item[:20] + ["changed"] + item[21:]
    texts = [None, "", " ".join(words(9, 50) + item), "Start. " + " ".join(edited).upper(), " ".join(item[:20]), " ".join(words(10, 20_000) + other), "a b c"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, "a b c"), (4, None)], "item_id int, text string")
    found = decontamination.find_leaks(rows(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, round(r.similarity, 3)) for r in found} == {(2, 1, 50, 1.0), (3, 1, 1, 0.861), (5, 2, 20_000, 1.0)}
    assert decontamination.find_leaks(rows(texts), benchmark.where("false")).count() == 0


def test_finds_every_item_whose_end_was_rewritten(spark, rows):
    item = words(30, 40)
    # 29 of the 36 runs of five words are left.
    texts = [" ".join(words(100 + i, 10) + item[:33] + words(500 + i, 20)) for i in range(300)]
    found = decontamination.find_leaks(rows(texts), spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")).collect()
    assert {(r.doc_id, r.first_word, round(r.similarity, 3)) for r in found} == {(i, 10, 0.806) for i in range(300)}


def test_finds_all_items_that_a_search_of_all_windows_finds(spark, rows):
    def bag(some):
        return Counter(zip(*(some[i:] for i in range(5))))

    pick = random.Random(40)
    items = [words(41 + i, n) for i, n in enumerate((12, 30, 60, 60))] + [["again"] * 9 + words(50, 20)]
    texts = []
    for item in items:
        half, n = len(item) // 2, len(item)
        texts += [item[half:] + item[:half], words(51, 30) + item[half:] + item[:half] + words(52, 30), item[n // 10 :], item[: -n // 10]]
        for _ in range(40):
            edited = list(item)
            for _ in range(pick.randint(1, 2)):
                edited[pick.randrange(n)] = "changed"
            texts.append(words(pick.randrange(1000), pick.randrange(9)) + edited + ["again"] * pick.randrange(9))
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            own = bag(item)
            windows = [bag(text[s : s + len(item)]) for s in range(len(text) - 4)]
            best = max((own & w).total() / max(own.total(), w.total()) for w in windows)
            if best >= 0.8:
                expected[i, j] = round(best, 6)
    benchmark = spark.createDataFrame([(j, " ".join(item)) for j, item in enumerate(items)], "item_id int, text string")
    found = decontamination.find_leaks(rows([" ".join(text) for text in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found} == expected
    # Both orders of the halves of a 60-word item count as the item.
    assert (2 * 44, 2) in expected and (2 * 44 + 1, 2) in expected


def test_fingerprints_follow_shared_text(rows, texts):
    half = " ".join(words(1, 200)[:100] + words(11, 100))
    prints = rows([*texts, half]).select("doc_id", syncmers.anchors(F.col("text")).alias("p"))
    pairs = prints.alias("a").join(prints.alias("b")).select("a.doc_id", F.col("b.doc_id").alias("other"), syncmers.likeness(F.col("a.p"), F.col("b.p")).alias("like"))
    like = {(r.doc_id, r.other): r["like"] for r in pairs.collect()}
    assert like[5, 6] == 1 and like[0, 1] == 1 and like[3, 4] == 0 and 0.3 < like[5, len(texts)] < 0.7


def test_fingerprints_of_long_texts_show_a_shared_passage(rows):
    shared = words(20, 200)
    long = [" ".join(words(seed, 4000) + shared + words(seed + 1, 4000)) for seed in (21, 23)]
    # The same anchors in another order: every run of seven words stands elsewhere.
    mixed = [" ".join(" ".join(shared[i : i + 7]) for i in order) for order in (range(0, 196, 7), range(189, -1, -7))]
    a, b, c, d = (F.lit(x) for x in [*long, *mixed])
    pairs = rows(["x"]).select(
        syncmers.likeness(syncmers.anchors(a), syncmers.anchors(b)).alias("passage"), F.size(syncmers.anchors(a)).alias("n"),
        syncmers.likeness(syncmers.anchors(c), syncmers.anchors(d)).alias("mixed"), syncmers.as_text(syncmers.anchors(c)).alias("text"),
    ).first()
    assert 0.015 < pairs.passage < 0.03 and pairs.n > 3000
    assert 0 < pairs.mixed < 0.6 and len(pairs.text) % 16 == 0


@pytest.mark.parametrize("blocks", [1, 4])
def test_next_document_wraps_round(rows, texts, blocks):
    docs = rows(texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = {r.doc_id: r.next_text for r in syncmers.with_next(docs, ["text"], {}, blocks=blocks).collect()}
    assert found == {i: texts[i - 1] or "" for i in range(len(texts))}


def test_shards(rows, texts):
    docs = rows([*texts, *(f"text {i}" for i in range(3000))])
    docs = docs.union(docs.where("doc_id = 7")).union(docs.where("doc_id = 7"))
    weights = [1.0, 1.0, 2.0]
    found = sharding.shard_manifest(docs, weights).withColumn("grown", sharding.shard_of(F.col("doc_id"), [*weights, 1.0])).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(3)}
    assert len(found) == docs.count() and all(own == list(range(len(own))) for own in slots.values())
    assert 0.45 < len(slots[2]) / len(found) < 0.55
    assert all(r.grown in (r.shard, 3) for r in found)
    assert len({r.shard for r in found if r.doc_id == 7}) == 1
