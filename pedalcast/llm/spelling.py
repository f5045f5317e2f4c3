"""Words that are spelling variants of more frequent ones.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Near words
share their first or their last half, so each word is filed under both halves, once as the shorter
and once as the longer word of a pair, and pairs are looked for among words in one file. There a
bit-sliced index holds, for each position and letter, the set of words with that letter at that
position, as the bits of one integer. A word is then compared with all others at once: letter by
letter, four sets are carried along, of the words that agree so far, and of those that agree but
for one replaced, missing or additional letter; after such a letter, positions are shifted by one.

Words are compared by code points, ties are settled in code-point order. Null texts and words have
no letters and are left out. Repeated rows count each time. An empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.session import ensure_checkpoint_dir

#: Letters that words are made of.
LETTERS = "A-Za-zÀ-ÿ"
#: Words that share one index at most; more of them are compared index by index.
INDEX_WORDS = 8192


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """All unbroken runs of at least so many letters, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), 0)
    upper = "".join(map(chr, range(65, 91)))
    return F.transform(runs, lambda run: F.when(run.rlike("[A-Z]"), F.translate(run, upper, upper.lower())).otherwise(run))


def vocabulary(words: DataFrame, word: str = "word", shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word, n``: how often each word of enough letters occurs, if it does so often enough."""
    long_enough = words.where(F.char_length(word) >= shortest)
    return long_enough.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= rarest)


class PositionIndex:
    """Sets of words, as bits, by the letter at each position."""

    def __init__(self, words: list[str]):
        self.words, self.all = words, (1 << len(words)) - 1
        places, sizes = (defaultdict(lambda: bytearray(len(words) + 7 >> 3)) for _ in range(2))
        for i, word in enumerate(words):
            byte, bit = i >> 3, 1 << (i & 7)
            sizes[len(word)][byte] |= bit
            for place in enumerate(word):
                places[place][byte] |= bit
        self.at, self.sized = ({key: int.from_bytes(bits, "little") for key, bits in sets.items()} for sets in (places, sizes))

    def near(self, word: str) -> Iterator[int]:
        """Places of the words that one inserted, deleted or replaced letter makes of ``word``."""
        at, agree = self.at.get, self.all
        replaced = shorter = longer = 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            replaced = (replaced & here) | (agree & ~here)
            shorter = (shorter & at((i - 1, letter), 0)) | agree
            longer = (longer | agree) & at((i + 1, letter), 0)
            agree &= here
        size = self.sized.get
        found = replaced & size(len(word), 0) | shorter & size(len(word) - 1, 0) | (longer | agree) & size(len(word) + 1, 0)
        while found:
            last = found & -found
            yield last.bit_length() - 1
            found ^= last


def _entries(words: DataFrame, shortest: int) -> DataFrame:
    """Each word under its first and last half, as one of the shorter and as one of the longer words of a pair."""
    length = F.char_length("word")
    sides = [
        F.struct(size.alias("size"), F.lit(side).alias("side"), half("word", F.floor(size / 2).cast("int")).alias("half"))
        for size in (length, length - 1) for side, half in enumerate((F.left, F.right))
    ]
    return words.select("word", "n", F.inline(F.array(*sides))).where(F.col("size") >= shortest)


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Near words of all entries that lie in one cell: their number, and the most frequent one."""
    found = []
    for (size, side), entries in cell.groupby(["size", "side"]):
        # Words that share a half stand together, so most of them meet in one index.
        entries = entries.sort_values(["half", "word"])
        words, ns, halves = (entries[c].to_list() for c in ("word", "n", "half"))
        half = size // 2
        best: list[tuple[int, str] | None] = [None] * len(words)
        counts = [0] * len(words)
        for start in range(0, len(words), INDEX_WORDS):
            block = words[start : start + INDEX_WORDS]
            index = PositionIndex(block)
            for i, word in enumerate(words):
                if not halves[start] <= halves[i] <= halves[start + len(block) - 1]:
                    continue
                for j in index.near(word):
                    j += start
                    other = words[j]
                    # Pairs of two longer words belong to the next size; those that share both halves count as first halves.
                    if halves[i] != halves[j] or len(word) + len(other) > 2 * size + 1 or side and word[:half] == other[:half]:
                        continue
                    counts[i] += 1
                    rank = (-ns[j], other)
                    if best[i] is None or rank < best[i]:
                        best[i] = rank
        found += [(word, n, near, b and -b[0], b and b[1]) for word, n, near, b in zip(words, ns, counts, best)]
    columns = ["word", "n", "n_near", "near_n", "near"]
    return pd.DataFrame(found, columns=columns).astype({"near_n": "Int64"})


def near_words(words: DataFrame, shortest: int = 5, cell_entries: int = 4 * INDEX_WORDS) -> DataFrame:
    """``word, n, n_near, near, near_n``: how many words are near each word, and the most frequent of them."""
    total = words.count()
    cells = 1 + 4 * total // cell_entries
    entries = _entries(words, shortest).withColumn("cell", F.pmod(F.xxhash64("size", "side", "half"), F.lit(cells)))
    found = entries.groupBy("cell").applyInPandas(_compare, "word string, n long, n_near long, near_n long, near string")
    first = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))).alias("first")
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), first).select(
        "word", "n", "n_near", F.col("first.near").alias("near"), (-F.col("first.less")).alias("near_n")
    )


def group_variants(words: DataFrame, shortest: int = 5, times: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of a vocabulary (``word, n``).

    A word's form is its most frequent near word, if that occurs at least ``times`` (over 1) as often
    as the word. Its root is found by following forms to the last one, or is the word itself.
    """
    ensure_checkpoint_dir(words.sparkSession)
    often = F.col("near_n") >= times * F.col("n")
    near = near_words(words.checkpoint(), shortest).select(
        "word", F.when(often, F.col("near")).alias("form"), "n", "n_near", F.when(often, F.col("near_n")).alias("form_n")
    ).checkpoint()
    # Each round doubles the steps taken; counts grow with every step, so there are few rounds.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
