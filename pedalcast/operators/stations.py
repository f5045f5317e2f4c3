"""Reports about stations over raw trip records: a directory of names, and the bikes each needs.

Both first fold the records into counts on each input partition, so a station that has a tenth
of all trips costs a few rows per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import not_blank

# A time to the second in the standard form, with nothing around it.
_FULL_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def directory(rows: DataFrame) -> DataFrame:
    """``station_id, station_name, name_uses, uses, other_names``: each station id's usual name.

    Both ends of a trip pair an id with a name; pairs with a blank id or name don't count.
    Of names used equally often the smaller one is taken.
    """
    ends = F.array(*(
        F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("name"))
        for end in ("from", "to")
    ))
    pairs = rows.select(F.inline(ends)).where(not_blank("station_id") & not_blank("name"))
    names = pairs.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n"))
    usual = F.min(F.struct((-F.col("n")).alias("n"), "name")).alias("usual")
    return (
        names.groupBy("station_id")
        .agg(usual, F.sum("n").alias("uses"), (F.count(F.lit(1)) - 1).alias("other_names"))
        .select("station_id", F.col("usual.name").alias("station_name"), (-F.col("usual.n")).alias("name_uses"), "uses", "other_names")
    )


def bike_balance(rows: DataFrame) -> DataFrame:
    """``day, station, departures, arrivals, bikes_needed``: the bikes to place before each day.

    A trip's start takes a bike and its end brings one, each at its own time and station; an end
    without a full time or a station name doesn't count.  ``bikes_needed`` is the smallest stock
    at midnight that lasts through the day, when bikes brought within a second can be taken in it.
    The running stock is built over one row per second, never over trips.
    """
    ends = F.array(
        F.struct(F.col("start_time").alias("time"), F.col("from_station_name").alias("station"), F.lit(1).alias("taken")),
        F.struct(F.col("end_time").alias("time"), F.col("to_station_name").alias("station"), F.lit(0).alias("taken")),
    )
    moves = rows.select(F.inline(ends)).where(F.col("time").rlike(_FULL_TIME) & not_blank("station"))
    seconds = moves.groupBy(F.substring("time", 1, 10).alias("day"), "station", "time").agg(
        F.sum("taken").alias("departures"), F.sum(1 - F.col("taken")).alias("arrivals")
    )
    so_far = Window.partitionBy("day", "station").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    short = seconds.withColumn("short", F.sum(F.col("departures") - F.col("arrivals")).over(so_far))
    return short.groupBy("day", "station").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.greatest(F.max("short"), F.lit(0)).cast("bigint").alias("bikes_needed"),
    )


def daily_summaries(visits: DataFrame, tracked: int) -> DataFrame:
    """``day, visits, summary``: a frequent-items sketch of each day's ``station`` values,
    whose size is bounded by ``tracked`` however many stations there are."""
    return visits.groupBy("day").agg(
        F.count(F.lit(1)).alias("visits"), F.expr(f"approx_top_k_accumulate(station, {tracked})").alias("summary")
    )


def top3_by_month(summaries: DataFrame, tracked: int) -> DataFrame:
    """``month, rank, station, visit_count, max_error`` from daily summaries alone.

    No count is off by more than ``max_error`` visits: 3.5 for each slot's share of the
    month, where a sketch has the least power of two of slots that ``tracked`` fill to
    three quarters."""
    slots = 1 << (-(-4 * tracked // 3) - 1).bit_length()
    months = summaries.groupBy(F.left("day", F.lit(7)).alias("month")).agg(
        F.sum("visits").alias("visits"), F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary")
    )
    max_error = F.floor(F.col("visits") * 3.5 / slots).alias("max_error")
    # A few more than three, so that ties are settled by name.
    counts = months.select("month", max_error, F.expr("inline(approx_top_k_estimate(summary, 20))").alias("station", "visit_count"))
    order = Window.partitionBy("month").orderBy(F.desc("visit_count"), "station")
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("bigint")).where("rank <= 3")
    return ranked.select("month", "rank", "station", "visit_count", "max_error")
