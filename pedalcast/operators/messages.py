"""Encoding trips and daily results as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import not_blank, or_empty
from pedalcast.schema import (
    AVG_TOPIC,
    COUNT_TOPIC,
    INGEST_TOPICS,
    RAW_FIELDS,
    TOP3_TOPIC,
    TOP_START_TOPIC,
)


def trip_key(trip_id: str = "trip_id", position: str = "line_no"):
    """Message key: the trip id as given when it is not blank, else ``row-<position>``."""
    return F.when(not_blank(trip_id), F.col(trip_id)).otherwise(
        F.concat(F.lit("row-"), F.col(position).cast("string"))
    )


def trip_value():
    """Message value: a JSON object of the 12 raw fields as strings, in fixed order,
    null fields written as ''."""
    return F.to_json(F.struct(*[or_empty(f).alias(f) for f in RAW_FIELDS]))


def encode_trips(rows: DataFrame, position: str = "line_no", keep=("row_no",)) -> DataFrame:
    """``*keep, key, value`` for each raw trip record."""
    return rows.select(*keep, trip_key("trip_id", position).alias("key"), trip_value().alias("value"))


def fan_out(messages: DataFrame, topics=INGEST_TOPICS) -> DataFrame:
    """Every message once per topic, with a leading ``topic`` column."""
    topic = F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic")
    return messages.select(topic, *messages.columns)


def encode_results(summary: DataFrame) -> DataFrame:
    """``topic, key, value`` messages for the four daily results, keyed by day, with
    the wire field names, from a :func:`~pedalcast.operators.daily.daily_summary`.

    Each summary row yields its average and count messages, a busiest-start-station
    message when the day has one and a top-stations message when it has visits;
    a generator emits them, so the summary is computed once."""
    day = F.col("day")
    msgs = F.array(
        F.struct(
            F.lit(AVG_TOPIC).alias("topic"),
            F.to_json(F.struct(day, F.col("avg_duration_sec").alias("avgTripDurationSec"))).alias("value"),
        ),
        F.struct(
            F.lit(COUNT_TOPIC).alias("topic"),
            F.to_json(F.struct(day, F.col("trip_count").alias("tripCount"))).alias("value"),
        ),
        F.when(
            F.col("top_start_station").isNotNull(),
            F.struct(
                F.lit(TOP_START_TOPIC).alias("topic"),
                F.to_json(
                    F.struct(
                        day,
                        F.col("top_start_station").alias("topStartStation"),
                        F.col("top_start_count").alias("tripCount"),
                    )
                ).alias("value"),
            ),
        ),
        F.when(
            F.size("top_stations") > 0,
            F.struct(
                F.lit(TOP3_TOPIC).alias("topic"),
                F.to_json(F.struct(day, F.col("top_stations").alias("topStations"))).alias("value"),
            ),
        ),
    )
    return summary.select(day.alias("key"), F.inline(F.filter(msgs, lambda m: m.isNotNull()))).select(
        "topic", "key", "value"
    )
