"""Data-quality reports over the message log, the raw trips and the change feed.

All are aggregations with map-side partial steps: a message or change that is
repeated many times folds into one row per partition before the shuffle.  Messages
are compared by a digest.  The hits are written before their texts are looked up, so
Spark knows how few they are and doesn't shuffle the texts of the whole log for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import not_blank
from pedalcast.schema import INGEST_TOPICS
from pedalcast.session import staged


def _digest(*columns: str) -> Column:
    """A short stand-in for text columns; null and empty text differ."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def topic_copy_mismatch(messages: DataFrame, topics=INGEST_TOPICS) -> DataFrame:
    """``msg_key, msg_value, topic1_copies, topic2_copies`` for every (key, value)
    pair the two topics hold a different number of times; null equals null."""
    first, second = topics
    counts = (
        messages.where(F.col("topic").isin(first, second))
        .groupBy(_digest("msg_key", "msg_value").alias("_digest"))
        .agg(
            F.count_if(F.col("topic") == first).alias("topic1_copies"),
            F.count_if(F.col("topic") == second).alias("topic2_copies"),
            F.min("msg_id").alias("msg_id"),
        )
        .where(F.col("topic1_copies") != F.col("topic2_copies"))
    )
    texts = messages.select("msg_id", "msg_key", "msg_value")
    return staged(counts, "copy_mismatch").join(texts, "msg_id").select("msg_key", "msg_value", "topic1_copies", "topic2_copies")


def replayed_messages(messages: DataFrame) -> DataFrame:
    """``topic, msg_key, msg_value, copies, first_append_ts, last_append_ts`` for each
    non-tombstone message published more than once to the same topic."""
    counts = (
        messages.where(F.col("msg_value").isNotNull())
        .groupBy(_digest("topic", "msg_key", "msg_value").alias("_digest"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("append_ts").alias("first_append_ts"),
            F.max("append_ts").alias("last_append_ts"),
            F.min("msg_id").alias("msg_id"),
        )
        .where(F.col("copies") > 1)
    )
    texts = messages.select("msg_id", "topic", "msg_key", "msg_value")
    return staged(counts, "replayed").join(texts, "msg_id").select(
        "topic", "msg_key", "msg_value", "copies", "first_append_ts", "last_append_ts"
    )


def normal_station_name(name) -> Column:
    """Trimmed, inner white-space runs collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(name, r"[\p{javaWhitespace}]+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def station_name_variants(rows: DataFrame) -> DataFrame:
    """``normal, variants, uses``: station spellings that differ only in case or
    white space.  ``variants`` holds the distinct raw spellings in code-point
    order; ``uses`` counts the station fields, both ends, holding any of them.

    The first aggregation is by raw spelling, so a popular station folds to one
    row per spelling before the second groups spellings by their normal form."""
    names = rows.select(F.explode(F.array("from_station_name", "to_station_name")).alias("name")).where(
        not_blank("name")
    )
    spellings = names.groupBy("name").agg(F.count(F.lit(1)).alias("uses"))
    return (
        spellings.groupBy(normal_station_name(F.col("name")).alias("normal"))
        .agg(F.array_sort(F.collect_list("name")).alias("variants"), F.sum("uses").alias("uses"))
        .where(F.size("variants") >= 2)
    )


def customer_change_redeliveries(changes: DataFrame) -> DataFrame:
    """``customer_id, redelivered_rows, tied_changes`` for customers whose feed has a
    change delivered more than once or two distinct changes with equal time."""
    per_change = changes.groupBy("customer_id", "change_id").agg(
        F.first("changed_at").alias("changed_at"), (F.count(F.lit(1)) - 1).alias("extra")
    )
    same_time = Window.partitionBy("customer_id", "changed_at")
    flagged = per_change.withColumn("tied", (F.count(F.lit(1)).over(same_time) > 1).cast("bigint"))
    return (
        flagged.groupBy("customer_id")
        .agg(F.sum("extra").alias("redelivered_rows"), F.sum("tied").alias("tied_changes"))
        .where((F.col("redelivered_rows") > 0) | (F.col("tied_changes") > 0))
    )
