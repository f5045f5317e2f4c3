"""Document fingerprints from closed syncmers.

A run of five words is an anchor if the smallest hash among its inner word pairs is that of its
first or last pair. Whether a run is an anchor depends on its own words alone, so texts that share
a passage share its anchors, wherever it stands. A fingerprint is all anchors with their places, so
it grows with the text. Two texts match where an anchor follows the one before it at the same
distance in both: the anchors of a shared passage do so, chance meetings of a single anchor don't.

Everything is built from Spark expressions. Null texts are empty texts, with an empty fingerprint.
A text without any anchor has one, the hash of all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.llm.decontamination import let

RUN = 5


def anchors(text: Column) -> Column:
    """The anchors of a text in order: structs of ``place`` (the first word's number) and ``hash``."""
    def of_pairs(pairs: Column) -> Column:
        def anchor(i: Column) -> Column:
            first, second, third, last = (F.get(pairs, i + k) for k in range(RUN - 1))
            at_edge = F.least(first, last) <= F.least(second, third)
            return F.when(at_edge, F.struct(i.alias("place"), F.hash(first, third, last).alias("hash")))

        starts = F.when(F.size(pairs) >= RUN - 1, F.sequence(F.lit(0), F.size(pairs) - RUN + 1)).otherwise(F.array().cast("array<int>"))
        return F.array_compact(F.transform(starts, anchor))

    def of_words(words: Column) -> Column:
        starts = F.when(F.size(words) > 1, F.sequence(F.lit(0), F.size(words) - 2)).otherwise(F.array().cast("array<int>"))
        pairs = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))
        whole = F.array(F.struct(F.lit(0).alias("place"), F.hash(words).alias("hash")))
        return let(let(pairs, of_pairs), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))

    body = F.coalesce(text, F.lit(""))
    return F.when(body == "", F.array().cast("array<struct<place:int,hash:int>>")).otherwise(let(F.split(body, r"\s+"), of_words))


def as_text(print_: Column) -> Column:
    """Sixteen hexadecimal digits per anchor: eight of its place and eight of its hash."""
    def digits(anchor: Column) -> Column:
        packed = F.shiftleft(anchor["place"].cast("long"), 32).bitwiseOR(anchor["hash"].cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
        return F.lpad(F.hex(packed), 16, "0")

    return F.lower(F.array_join(F.transform(print_, digits), ""))


def steps(print_: Column) -> Column:
    """The distinct steps from anchor to anchor: a hash of both and of their distance. The first has none before it."""
    def of_anchors(anchors: Column) -> Column:
        def step(anchor: Column, i: Column) -> Column:
            before = F.get(anchors, i - 1)
            return F.xxhash64(before["hash"], anchor["place"] - before["place"], anchor["hash"])

        return F.array_distinct(F.transform(anchors, step))

    return let(print_, of_anchors)


def likeness(a: Column, b: Column) -> Column:
    """The share of steps that two fingerprints have in common; 1 for two empty ones."""
    def share(a: Column, b: Column) -> Column:
        most = F.greatest(F.size(a), F.size(b))
        return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)

    return let(steps(a), lambda x: let(steps(b), lambda y: share(x, y)))


def with_next(
    docs: DataFrame, columns: list[str], derived: dict[str, Column], key: str = "doc_id", blocks: int | None = None
) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row of the next smaller key; after the last comes the first.

    ``derived`` columns are worked out once per row and get their ``next_`` column too.

    Keys are numbers; null keys come last, and rows that repeat a key are ordered by the hash of
    their columns. The rows are cut into ``blocks`` ranges of keys (by default as many as the
    session's shuffle partitions) that are ordered side by side; each range also gets a copy of
    the row after its last.
    """
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / blocks for i in range(1, blocks)]
    borders = sorted(set(docs.approxQuantile(key, probabilities, 0.2 / blocks))) if blocks > 1 else []
    # Borders are searched in two steps, so that thousands of them cost little per row.
    step = max(1, round(len(borders) ** 0.5))
    groups = [borders[i : i + step] for i in range(0, len(borders), step)] or [[]]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda border: border <= F.col(key)))

    def doubles(values: list[float]) -> Column:
        return F.array(*map(F.lit, values)).cast("array<double>")

    coarse = F.greatest(below(doubles([g[0] for g in groups if g])), F.lit(1))
    block = let(coarse, lambda c: (c - 1) * step + below(F.get(F.array(*map(doubles, groups)), c - 1)))
    ranged = docs.select("*", block.alias("_block"), F.xxhash64(*columns).alias("_tie"), F.lit(False).alias("_copy"))
    order = [F.col(key).desc(), F.col("_tie").desc()]
    firsts = docs.select(F.col(key).alias("_key"), block.alias("_block"), F.xxhash64(*columns).alias("_tie")).groupBy("_block").agg(
        F.max(F.struct("_key", "_tie")).alias("first")
    )
    everything = Window.orderBy("_block")  # one row per range
    above = F.coalesce(F.lead("_block").over(everything), F.min("_block").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    copies = firsts.select("first.*", above.alias("_above")).withColumnRenamed("_tie", "_first_tie")
    copied = ranged.join(F.broadcast(copies), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_tie") == F.col("_first_tie")))
    copied = copied.select(*docs.columns, F.col("_above").alias("_block"), "_tie", F.lit(True).alias("_copy"))
    window = Window.partitionBy("_block").orderBy("_copy", *order)
    # Only the given columns move; what is derived from them is worked out where the rows arrive.
    rows = ranged.union(copied).repartition("_block").withColumns(derived)
    following = rows.select("*", *(F.lead(c).over(window).alias(f"next_{c}") for c in [*columns, *derived]))
    return following.where(~F.col("_copy")).drop("_block", "_tie", "_copy")
