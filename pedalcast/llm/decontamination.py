"""Finds benchmark passages in a corpus by SimHash fingerprints of item-sized windows.

A window as long as an item is tried wherever a document shares five words in a row with an item
of that length. The most alike window is among them: moving a window on to the next shared run
drops nothing that it shares. Each window's fingerprint is looked up among those of the items,
and the similarity of their bags of five-word shingles decides.

Fingerprints have 120 bits in 16 blocks. If two differ in at most 47 bits, some block differs in at
most two, so items are listed under all such values of their blocks and an equality join finds
every item within that radius. At a similarity of 0.8 about 25 bits differ.

Everything is built from Spark expressions. Words are runs of letters and digits in any case.
Null texts have no words; items of fewer than five words are too short to tell and match nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: Benchmark words and items that are broadcast at a time; a larger benchmark takes more rounds.
BROADCAST_WORDS, BROADCAST_ITEMS = 50_000, 2_000

#: Bits in each half of a fingerprint, and the first bits of its blocks.
HALF_BITS = 60
BLOCK_EDGES = [HALF_BITS * i // 8 for i in range(9)]
NEAR_BITS = 2
RADIUS = 2 * 8 * (NEAR_BITS + 1) - 1
#: Counts of three bits are kept in one long, 20 bits apart.
COUNTERS = 1 | 1 << 20 | 1 << 40


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words, repeats included."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))


def bag_of(words: Column) -> Column:
    """The five-word runs as hashes that all differ: a repeated run is hashed with its number."""

    def number(runs: Column) -> Column:
        def one(run: Column, i: Column) -> Column:
            return let(F.size(F.filter(F.slice(runs, 1, i), lambda x: x == run)), lambda n: F.when(n == 0, run).otherwise(F.xxhash64(run, n)))

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), runs).otherwise(F.transform(runs, one))

    return let(shingles_of(words), number)


def similarity(a: Column, b: Column) -> Column:
    """Shared weight of two bags of shingles over the weight of the heavier; a shingle weighs its count."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def simhash(bag: Column) -> Column:
    """Two longs of HALF_BITS bits; a bit is 1 if over half of the hashes have it."""

    def half(hashes: Column) -> Column:
        # Lifts a count's 20th bit exactly if it is over half.
        lift = (F.lit((1 << 19) - 1) - F.floor(F.size(hashes) / 2)) * F.lit(COUNTERS)

        def bits(shift: Column) -> Column:
            counts = F.aggregate(
                hashes, F.lit(0).cast("long"),
                lambda total, h: total + F.call_function("shiftrightunsigned", h, shift).bitwiseAND(F.lit(COUNTERS)),
            )
            return F.call_function("shiftrightunsigned", (counts + lift).bitwiseAND(F.lit(COUNTERS << 19)), 19 - shift)

        return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(19)), bits), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

    return F.array(half(bag), let(F.transform(bag, lambda h: F.xxhash64(h)), half))


def _blocks(print_: Column) -> list[tuple[Column, int]]:
    """The values of a fingerprint's blocks, and how many bits each has."""
    return [
        (F.shiftrightunsigned(F.get(print_, F.lit(half)), start).bitwiseAND(F.lit((1 << (end - start)) - 1)).cast("int"), end - start)
        for half in (0, 1) for start, end in zip(BLOCK_EDGES, BLOCK_EDGES[1:])
    ]


def _near(value: Column, bits: int) -> Column:
    """All values that differ from ``value`` in at most NEAR_BITS bits."""
    changes = [sum(1 << b for b in some) for n in range(NEAR_BITS + 1) for some in combinations(range(bits), n)]
    return F.transform(F.array(*map(F.lit, changes)), lambda change: value.bitwiseXOR(change))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
    key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``key, item, similarity, first_word, n_words``: each document's best window for each item it leaks.

    ``first_word`` counts the document's words from 0. Rows that repeat a key count as one document.
    """
    items = benchmark.select(F.col(item).alias("item"), words_of(F.col(item_text)).alias("item_words")).where(F.size("item_words") >= SHINGLE)
    total, count = items.agg(F.sum(F.size("item_words")), F.count("*")).first()
    rounds = max((total or 0) // BROADCAST_WORDS, count // BROADCAST_ITEMS) + 1
    parts = [items.where(F.pmod(F.xxhash64("item"), F.lit(rounds)) == i) for i in range(rounds)]
    found = reduce(DataFrame.union, (_search(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), part, threshold) for part in parts))
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "similarity", "first_word", "n_words")


def _membership(shingles: DataFrame) -> Callable[[Column], Column]:
    """A quick test that holds for every hash in ``shingles`` and for about one in thirty others.

    It looks up a bit in a table of 64-bit words, so that only likely hits become rows.
    """
    words = 1 << max(0, shingles.count() // 2).bit_length()
    slot, bit = F.col("shingle").bitwiseAND(F.lit(words - 1)), F.shiftrightunsigned("shingle", 58).cast("int")
    rows = shingles.groupBy(slot.alias("slot")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).collect()
    filled = {row["slot"]: row["bits"] for row in rows}
    table = F.array(*(F.lit(filled.get(i, 0)) for i in range(words))).cast("array<long>")

    def test(h: Column) -> Column:
        bits = F.get(table, h.bitwiseAND(F.lit(words - 1)).cast("int"))
        return F.call_function("shiftrightunsigned", bits, F.shiftrightunsigned(h, 58).cast("int")).bitwiseAND(F.lit(1).cast("long")) == 1

    return test


def _search(docs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    items = items.select(F.xxhash64("item", "item_words").alias("number"), "item", F.size("item_words").alias("n"), bag_of(F.col("item_words")).alias("item_bag"), "item_words")
    shingles = items.select("n", F.explode(shingles_of(F.col("item_words"))).alias("shingle")).groupBy("shingle").agg(F.collect_set("n").alias("lengths"))
    words = docs.select("key", words_of(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    maybe = _membership(shingles)
    known = F.transform(shingles_of(F.col("words")), lambda h, i: F.when(maybe(h), F.struct(i.alias("first_word"), h.alias("shingle"))))
    shared = words.select("key", "words", F.inline(F.array_compact(known))).join(F.broadcast(shingles), "shingle")
    windows = shared.select("key", "words", "first_word", F.explode("lengths").alias("n")).select(
        "key", "first_word", "n", let(F.slice("words", F.col("first_word") + 1, F.col("n")), bag_of).alias("bag")
    )

    def listed(print_: Column) -> Column:
        return F.array(*(F.struct(F.lit(i).alias("block"), value.alias("value"), print_.alias("print")) for i, (value, _) in enumerate(_blocks(print_))))

    prints = items.select("number", "n", simhash(F.col("item_bag")).alias("item_print"))
    index = prints.select("*", F.posexplode(F.array(*(_near(value, bits) for value, bits in _blocks(F.col("item_print"))))).alias("block", "values"))
    index = index.select("number", "n", "item_print", "block", F.explode("values").alias("value"))
    differ = F.array(*(F.get("print", F.lit(i)).bitwiseXOR(F.get("item_print", F.lit(i))) for i in (0, 1)))
    distance = sum(F.bit_count(F.get(differ, F.lit(i))) for i in (0, 1))
    # A pair that several blocks find counts at the first of them.
    first = F.array_min(F.array(*(F.when(F.bit_count(value) <= NEAR_BITS, F.lit(i)) for i, (value, _) in enumerate(_blocks(differ)))))
    found = (
        windows.select("*", F.inline(let(simhash(F.col("bag")), listed)))
        .join(F.broadcast(index), ["n", "block", "value"]).where((distance <= RADIUS) & (F.col("block") == first))
    )
    scored = found.join(F.broadcast(items.select("number", "item", "item_bag")), "number").select(
        "key", "item", "first_word", (F.size("bag") + SHINGLE - 1).alias("n_words"), similarity(F.col("bag"), F.col("item_bag")).alias("similarity")
    ).where(F.col("similarity") >= threshold)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), "n_words"))
    return scored.groupBy("key", "item").agg(best.alias("best")).select(
        "key", "item", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.n_words"
    )
