"""The streaming daily results over the Topic1 rows of the message log, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.schema import INPUT_TOPIC
from pedalcast.session import work_dir
from pedalcast.sources.tables import table_path
from pedalcast.streaming import daily, deliveries, fleet

LOG_SCHEMA = "msg_id BIGINT, topic STRING, msg_value STRING, append_ts TIMESTAMP"


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``msg_id, value, append_ts`` of every Topic1 message, from the earliest offset."""
    # A name pattern: by its plain path, a stream reads a folder but not a single file.
    path = table_path(data_dir, "trip_messages").removesuffix(".parquet") + "[.]parquet"
    log = spark.readStream.schema(LOG_SCHEMA).parquet(path)
    return log.where(F.col("topic") == INPUT_TOPIC).select("msg_id", F.col("msg_value").alias("value"), "append_ts")


def _run(spark: SparkSession, data_dir: str, results: tuple[str, ...]) -> str:
    """Process all that has arrived; returns the folder with every update."""
    base = work_dir(spark, "stream")
    daily.finish(daily.start_daily_results(topic_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoints", results))
    return f"{base}/out"


def stream_avg_duration_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.latest_totals(spark, _run(spark, data_dir, ("avg",)), "avg").select("day", "avg_duration_sec")


def stream_trip_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.latest_totals(spark, _run(spark, data_dir, ("count",)), "count").select("day", "trip_count")


def stream_top_start_station_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.latest_top_start(spark, _run(spark, data_dir, ("top_start",)))


def stream_top3_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.latest_top3(spark, _run(spark, data_dir, ("top3",)))


def trip_stream_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest message per result topic and day."""
    return daily.latest_messages(spark, _run(spark, data_dir, daily.RESULTS))


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's trips, and how many of them were delivered after a trip of a later day."""
    base = work_dir(spark, "late_trips")
    valid = daily.valid_trip_stream(topic_stream(spark, data_dir))
    daily.finish([deliveries.start_late_trips(valid, f"{base}/out", f"{base}/checkpoint")])
    return deliveries.late_trips(spark, f"{base}/out")


def stream_trip_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count and average of every day that a date's arrivals touched, after that date."""
    base = work_dir(spark, "trip_count_updates")
    valid = daily.valid_trip_stream(topic_stream(spark, data_dir))
    daily.finish([deliveries.start_changelog(valid, f"{base}/out", f"{base}/checkpoint")])
    return deliveries.changelog(spark, f"{base}/out")


def stream_bikes_at_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes stand at each station after the last message, and the latest return among them."""
    base = work_dir(spark, "bikes_at_stations")
    returned = fleet.returns(topic_stream(spark, data_dir))
    daily.finish([fleet.start_bikes_at_stations(returned, f"{base}/out", f"{base}/checkpoint")])
    return fleet.bikes_at_stations(spark, f"{base}/out")
