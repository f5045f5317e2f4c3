"""Batch jobs over the raw trip records and the Topic1 message log.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions import utc_date
from pedalcast.operators import daily, fleet, messages, stations, trips
from pedalcast.schema import INPUT_TOPIC
from pedalcast.session import work_dir
from pedalcast.sources import tables
from pedalcast.sources.topics import write_topics

PARSED = ("day", "duration_sec", "from_station", "to_station")


# ---------------------------------------------------------------- raw trip records


def classified_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.trip_rows(spark, data_dir).select(
        "row_no", "start_time", "tripduration", "from_station_name", "to_station_name"
    )
    return trips.classify_trip_rows(rows)


def valid_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records parsed by the message rules; only valid trips, repeats kept."""
    return trips.valid(classified_trip_rows(spark, data_dir)).select("row_no", *PARSED)


def avg_duration_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.avg_duration_by_day(valid_trip_rows(spark, data_dir))


def trip_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.trip_count_by_day(valid_trip_rows(spark, data_dir))


def start_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.start_station_counts(valid_trip_rows(spark, data_dir))


def top_start_station_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.top_start_station_by_day(start_station_counts(spark, data_dir))


def endpoint_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.endpoint_station_counts(valid_trip_rows(spark, data_dir))


def station_count_map_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.station_count_map_by_day(endpoint_station_counts(spark, data_dir))


def top3_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.top_stations_by_day(endpoint_station_counts(spark, data_dir), 3)


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_summary(valid_trip_rows(spark, data_dir))


def result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four daily results over raw trip records as ``topic, key, value`` messages."""
    return messages.encode_results(daily.daily_summary(valid_trip_rows(spark, data_dir)))


def daily_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean of each day after every valid record, in file order."""
    return daily.running_daily_totals(valid_trip_rows(spark, data_dir), "row_no")


def rejected_trip_rows_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records no daily result counts, with the first rule each fails."""
    return trips.rejected(classified_trip_rows(spark, data_dir)).select("row_no", "reason", "start_time", "tripduration")


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station id's usual name, and how far the raw records agree on it."""
    return stations.directory(tables.trip_rows(spark, data_dir))


def station_bike_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken and returned per day and station, and the stock needed at midnight."""
    return stations.bike_balance(tables.trip_rows(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time a bike was moved without a trip, with where and when it was left and found."""
    return fleet.relocations(tables.trip_rows(spark, data_dir))


def station_fleet_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals of each station, and its share of the fleet in the long run."""
    return fleet.fleet_drift(trips.with_both_stations(valid_trip_rows(spark, data_dir)))


def station_demand_forecast(spark: SparkSession, data_dir: str, first_day: str = "2023-12-25", past_from: str = "2023-10-01") -> DataFrame:
    """Departures per station and day of a week, forecast from the days before it, beside what happened."""
    return fleet.demand_forecast(start_station_counts(spark, data_dir), first_day, past_from)


def trip_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tables.trip_rows(spark, data_dir).select("row_no", "line_no", "trip_id")
    return rows.select("row_no", messages.trip_key("trip_id", "line_no").alias("key"))


def encode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_trips(tables.trip_rows(spark, data_dir), "line_no", keep=("row_no",))


# ---------------------------------------------------------------- Topic1 messages


def read_trip_topic(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Every message of the input topic, from the earliest offset, nulls kept."""
    return (
        tables.trip_messages(spark, data_dir)
        .where(F.col("topic") == topic)
        .select("msg_id", "log_partition", "msg_offset", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    )


def classified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.classify_messages(read_trip_topic(spark, data_dir).select("msg_id", "key", "value"), "value")


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.decoded(classified_messages(spark, data_dir)).select("msg_id", *PARSED)


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.valid(classified_messages(spark, data_dir)).select("msg_id", *PARSED)


def trips_with_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.with_start_station(valid_trips(spark, data_dir))


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.endpoints(valid_trips(spark, data_dir), keep=("msg_id", "day")).select("msg_id", "side", "day", "station")


def rejected_trip_messages_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.rejected(classified_messages(spark, data_dir)).select("msg_id", "reason", "key", "value")


def topic_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four daily results over every Topic1 message, as ``topic, key, value``."""
    return messages.encode_results(daily.daily_summary(valid_trips(spark, data_dir)))


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of Topic1 trips in delivery order (append_ts, msg_id), with the
    trips that arrived after a trip of a later day; no trip is dropped."""
    msgs = tables.trip_messages(spark, data_dir).where(F.col("topic") == INPUT_TOPIC)
    classified = trips.classify_messages(msgs.select("msg_id", "append_ts", F.col("msg_value").alias("value")), "value")
    return daily.late_arrivals_by_day(trips.valid(classified))


def trip_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a running daily count and average publish after each UTC date on which
    Topic1 messages were appended; every update is kept."""
    msgs = tables.trip_messages(spark, data_dir).where(F.col("topic") == INPUT_TOPIC)
    classified = trips.classify_messages(
        msgs.select(utc_date("append_ts").alias("batch_date"), F.col("msg_value").alias("value")), "value"
    )
    return daily.totals_by_delivery(trips.valid(classified), "batch_date")


def trip_batch_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four daily results over every Topic1 message, written as keyed JSON to
    one folder per result topic and read back."""
    out = work_dir(spark, "batch_daily_results")
    write_topics(topic_daily_results(spark, data_dir), out)
    return spark.read.parquet(out).select("topic", "key", "value")
