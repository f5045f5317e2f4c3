"""Quarantine, data-quality and approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import daily, quality, stations
from pedalcast.operators.trips import endpoints, with_start_station
from pedalcast.plans import batch
from pedalcast.session import work_dir
from pedalcast.sources import tables

# Rank error allowed by the approximate quantiles: 1 / accuracy of the day's rows.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Stations that each day's frequent-items sketch tracks.
TRACKED_STATIONS = 10_000


def quarantine(rejected: DataFrame, out_dir: str) -> DataFrame:
    """Write rejected records under ``out_dir`` (replacing an earlier run) and read them back."""
    rejected.write.mode("overwrite").parquet(out_dir)
    return rejected.sparkSession.read.parquet(out_dir)


def rejected_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic1 messages no daily result counts, with the first rule each fails,
    written to a quarantine folder and read back."""
    out = work_dir(spark, "quarantine_messages")
    return quarantine(batch.rejected_trip_messages_frame(spark, data_dir), out)


def rejected_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records no daily result counts, quarantined and read back."""
    out = work_dir(spark, "quarantine_rows")
    return quarantine(batch.rejected_trip_rows_frame(spark, data_dir), out)


def topic_copy_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.topic_copy_mismatch(tables.trip_messages(spark, data_dir))


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.replayed_messages(tables.trip_messages(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_name_variants(tables.trip_rows(spark, data_dir))


def customer_change_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_change_redeliveries(tables.customer_changes(spark, data_dir))


def approx_duration_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of valid durations per day from a mergeable
    quantile sketch (rank error at most 1/``QUANTILE_ACCURACY`` of the day's rows)."""
    q = F.percentile_approx("duration_sec", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        batch.valid_trip_rows(spark, data_dir)
        .groupBy("day")
        .agg(q.alias("_q"))
        .select("day", F.col("_q")[0].alias("p50_duration_sec"), F.col("_q")[1].alias("p90_duration_sec"))
    )


def approx_distinct_start_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct named start stations per day from a HyperLogLog++ sketch."""
    trips = batch.valid_trip_rows(spark, data_dir)
    return (
        with_start_station(trips)
        .groupBy("day")
        .agg(F.approx_count_distinct("from_station", DISTINCT_RSD).alias("stations"))
    )


def approx_top3_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three stations per day by endpoint visits, for heavily skewed input.

    Each day keeps one mergeable frequent-items sketch of TRACKED_STATIONS entries, so
    memory and shuffle don't grow with the number of stations.  Counts are exact while a
    day has fewer stations than that, and within 0.1 % of the day's visits beyond it.
    """
    visits = endpoints(batch.valid_trip_rows(spark, data_dir), keep=("day",))
    # A few more than three, so that ties are settled by name.
    top = visits.groupBy("day").agg(F.expr(f"approx_top_k(station, 20, {TRACKED_STATIONS})").alias("_top"))
    counts = top.select("day", F.inline("_top").alias("station", "visit_count"))
    return daily.top_stations_by_day(counts, 3)


def approx_top3_stations_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three stations per month by endpoint visits, merged from stored daily summaries.

    Each day's summary is written once, so any span of days can be ranked later without its trips.
    """
    visits = endpoints(batch.valid_trip_rows(spark, data_dir), keep=("day",))
    path = work_dir(spark, "station_summaries")
    stations.daily_summaries(visits, TRACKED_STATIONS).write.parquet(path)
    return stations.top3_by_month(spark.read.parquet(path), TRACKED_STATIONS)
