"""Weighted rendezvous sharding: a record's key and the shard weights alone decide its shard.

Every shard draws a pseudo-random score from the record's key, scaled by the shard's weight;
the best score wins. Adding a shard adds one more score, so a record either stays where it
was or moves into the new shard, and shards receive records in proportion to their weights.

Everything here is built from Spark expressions. Null keys are one ordinary key, null texts
are empty texts, and rows that repeat a key follow it into its shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots are numbered in this many parts of a shard at once. It only sets the parallelism:
#: at a hundred billion records in 24 shards, a part holds about a million short rows.
SLOT_PARTS = 4096


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 .. len(weights) - 1) that wins ``key``.

    A uniform draw u of (key, shard) scores ``-ln(u) / weight``, the waiting time of an
    exponential clock with that rate; the first clock to ring takes the record.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def score(weight: Column, shard: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double")
        return F.struct((-F.log((draw + 0.5) / float(1 << 53)) / weight).alias("rings"), shard.alias("shard"))

    clocks = F.transform(F.array(*(F.lit(float(w)) for w in weights)), score)
    return F.array_min(clocks)["shard"]


def with_shard(records: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """``records`` with a ``shard`` column, which replaces a column of that name."""
    return records.withColumn("shard", shard_of(F.col(key), weights))


def shard_manifest(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per record: ``key, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 8; ``slot`` numbers the records of a shard
    from 0 without gaps. Records with equal key, size and checksum are counted first and
    given a run of slots, so a key that repeats without end never gathers in one task.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    groups = (
        records.select(F.col(key), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
        .groupBy(key, "size", "text_crc32")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("shard", shard_of(F.col(key), weights))
        .withColumn("_part", F.pmod(F.xxhash64(key, "size", "text_crc32"), F.lit(SLOT_PARTS)).cast("int"))
    )
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        groups.groupBy("shard", "_part")
        .agg(F.sum("_copies").alias("_rows"))
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    within = Window.partitionBy("shard", "_part").orderBy(key, "size", "text_crc32")
    end = F.col("_first") + F.sum("_copies").over(within.rowsBetween(Window.unboundedPreceding, 0))
    return (
        groups.join(parts, ["shard", "_part"])
        .withColumn("_end", end)
        .select(
            key, "size", "text_crc32", "shard",
            F.explode(F.sequence(F.col("_end") - F.col("_copies"), F.col("_end") - 1)).alias("slot"),
        )
    )
