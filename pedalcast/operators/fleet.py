"""Where the bikes are: moves between trips, and where riders take the fleet in the long run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import not_blank
from pedalcast.schema import RAW_FIELDS
from pedalcast.session import ensure_checkpoint_dir

# A full time and nothing around it.
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_time(c: Column | str) -> Column:
    """True for text of the form ``YYYY-MM-DD HH:MM:SS``; never null."""
    return F.coalesce((F.col(c) if isinstance(c, str) else c).rlike(_TIME), F.lit(False))


def relocations(rows: DataFrame) -> DataFrame:
    """``row_no, bikeid, left_station, left_at, found_station, found_at`` for each time a bike was
    moved without a trip: it starts elsewhere than where its trip before that ended.

    Records that are equal in all fields are one trip.  A bike's previous trip is looked up among
    its trips of the same day, and for the first one of a day in a list of the bike's days with their
    last trip, so no task holds all trips of a bike.
    """
    usable = rows.where(not_blank("bikeid") & is_time("start_time"))
    trips = usable.groupBy(*RAW_FIELDS).agg(F.min("row_no").alias("row_no")).select(
        "bikeid", F.left("start_time", F.lit(10)).alias("_day"), "row_no",
        F.struct("start_time", "row_no", "end_time", F.col("to_station_name").alias("station")).alias("_trip"), "from_station_name",
    )
    days = trips.groupBy("bikeid", "_day").agg(F.max("_trip").alias("_last"))
    last_before = F.lag("_last").over(Window.partitionBy("bikeid").orderBy("_day")).alias("_last_before")
    same_day = F.lag("_trip").over(Window.partitionBy("bikeid", "_day").orderBy("_trip"))
    joined = trips.withColumn("_earlier", same_day).join(days.select("bikeid", "_day", last_before), ["bikeid", "_day"])
    earlier, start = F.coalesce("_earlier", "_last_before"), F.col("_trip.start_time")
    pairs = joined.select(
        "row_no", "bikeid", earlier["station"].alias("left_station"), earlier["end_time"].alias("left_at"),
        F.col("from_station_name").alias("found_station"), start.alias("found_at"),
    )
    return pairs.where(
        not_blank("left_station") & not_blank("found_station") & (F.col("left_station") != F.col("found_station"))
        & is_time("left_at") & (F.col("left_at") <= F.col("found_at"))
    )


def fleet_drift(trips: DataFrame, ridden: float = 0.85, precision: float = 5e-4, steps_at_once: int = 5) -> DataFrame:
    """``station, departures, arrivals, long_run_share`` over trips that name both stations.

    In each step a bike is ridden, with chance ``ridden``, along one of its station's departures,
    and else put at any station.  Steps are taken on the numbers of trips between stations, which
    are counted once, until none of the shares can be further than ``precision`` of itself from its
    limit: later steps together move at most ``ridden / (1 - ridden)`` times as many bikes as the
    last one did.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    rides = trips.groupBy(F.col("from_station").alias("station"), F.col("to_station").alias("next")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ends = rides.select(F.inline(F.array(
        F.struct("station", F.col("n").alias("departures"), F.lit(0).cast("long").alias("arrivals")),
        F.struct(F.col("next").alias("station"), F.lit(0).cast("long").alias("departures"), F.col("n").alias("arrivals")),
    )))
    stations = ends.groupBy("station").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")).checkpoint()
    total = stations.count()
    if not total:
        return stations.withColumn("long_run_share", F.lit(None).cast("double"))
    chances = rides.join(stations.select("station", "departures"), "station").select("station", "next", (F.col("n") / F.col("departures")).alias("chance"))
    chances = chances.checkpoint()
    shares = stations.select("station", "departures", F.lit(1.0 / total).alias("share"))

    while True:
        for _ in range(steps_at_once):
            shares = _step(shares, chances, ridden, total)
        shares = shares.checkpoint()
        after = _step(shares, chances, ridden, total).withColumnRenamed("share", "_after")
        moved, least = shares.join(after.select("station", "_after"), "station").agg(
            F.sum(F.abs(F.col("share") - F.col("_after"))), F.min("share")
        ).first()
        if moved / (1 - ridden) <= precision * least:
            return stations.join(shares.select("station", F.col("share").alias("long_run_share")), "station")


def _step(shares: DataFrame, chances: DataFrame, ridden: float, stations: int) -> DataFrame:
    """Where bikes are after one more step; ``shares`` is ``station, departures, share``."""
    brought = chances.join(shares.select("station", "share"), "station").groupBy(F.col("next").alias("station")).agg(
        F.sum(F.col("share") * F.col("chance")).alias("_brought")
    )
    # The rest is put anywhere: all bikes of stations without departures, and some of each other one.
    put = shares.agg(F.sum(F.when(F.col("departures") > 0, (1 - ridden) * F.col("share")).otherwise(F.col("share"))) / stations)
    return shares.select("station", "departures").join(brought, "station", "left").select(
        "station", "departures", (ridden * F.coalesce("_brought", F.lit(0.0)) + put.scalar()).alias("share")
    )


def demand_forecast(departures: DataFrame, first_day: str, past_from: str, days: int = 7, weeks: int = 4) -> DataFrame:
    """``station, day, departures, forecast`` for every station with a past departure and each of ``days`` days.

    ``departures`` is ``day, station, trip_count``.  One station has few departures a day, so most of
    what changes from day to day is chance.  The forecast therefore shares out all stations'
    departures: their level on that day of the week over the last ``weeks`` weeks, carried on at the
    rate at which the weeks grew or shrank, times the station's share of all past departures.
    """
    def date_texts(first: Column, last: Column) -> Column:
        return F.transform(F.sequence(first, last), lambda d: d.cast("string"))

    first, one_day = F.lit(first_day).cast("date"), F.expr("INTERVAL 1 DAY")
    known = F.array_contains(date_texts(F.lit(past_from).cast("date"), first - one_day), F.col("day"))
    past = departures.where((F.col("day") >= past_from) & (F.col("day") < first_day) & known)
    by_day = past.groupBy("day").agg(F.sum("trip_count").alias("n"))
    # 1 is the latest week; days without any departure count as well.
    recent = departures.sparkSession.range(1, 7 * weeks + 1).select(
        F.ceil(F.col("id") / 7).alias("week"), F.pmod(-F.col("id"), F.lit(7)).alias("weekday"), F.date_sub(first, F.col("id").cast("int")).cast("string").alias("day")
    ).join(by_day, "day", "left").fillna(0, "n")
    growth = recent.groupBy("week").agg(F.log(F.greatest(F.sum("n"), F.lit(1))).alias("size")).agg(
        F.exp(-F.coalesce(F.regr_slope("size", "week"), F.lit(0.0)) * (weeks + 1) / 2)
    )
    levels = recent.groupBy("weekday").agg((F.avg("n") * growth.scalar()).alias("_expected"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_ahead")
    stations = past.groupBy("station").agg((F.sum("trip_count") / by_day.agg(F.sum("n")).scalar()).alias("_share"))
    rows = stations.select("station", "_share", ahead).select(
        "station", "_share", F.pmod("_ahead", F.lit(7)).alias("weekday"), F.date_add(first, F.col("_ahead")).cast("string").alias("day")
    )
    return rows.join(levels, "weekday").join(departures, ["station", "day"], "left").select(
        "station", "day", F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("departures"),
        (F.col("_expected") * F.col("_share")).alias("forecast"),
    )
