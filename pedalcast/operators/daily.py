"""The four per-day results and their building blocks.

Input is a DataFrame of valid trips with ``day, duration_sec, from_station,
to_station``.  Days and station names are compared as exact text: Spark orders
strings by their UTF-8 bytes, which is Unicode code-point order.

Every aggregation is a hash aggregate with a map-side partial step, so a hot
station or day is folded on each input partition before the shuffle.  The
rankings run over the aggregated counts, one row per (day, station), never over
trips, so no task ever holds a whole day of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import not_blank
from pedalcast.operators.trips import endpoints, with_start_station


def avg_duration_by_day(trips: DataFrame) -> DataFrame:
    """``day, avg_duration_sec``: unrounded mean duration of the day's trips."""
    return trips.groupBy("day").agg(F.avg("duration_sec").alias("avg_duration_sec"))


def trip_count_by_day(trips: DataFrame) -> DataFrame:
    """``day, trip_count``: all the day's trips, blank stations included."""
    return trips.groupBy("day").agg(F.count(F.lit(1)).alias("trip_count"))


def start_station_counts(trips: DataFrame) -> DataFrame:
    """``day, station, trip_count``: departures per day and named start station."""
    return (
        with_start_station(trips)
        .groupBy("day", F.col("from_station").alias("station"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def endpoint_station_counts(trips: DataFrame) -> DataFrame:
    """``day, station, visit_count``: start plus end visits of trips naming both ends."""
    return (
        endpoints(trips)
        .groupBy("day", "station")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )


def rank_within_day(counts: DataFrame, count_col: str, k: int) -> DataFrame:
    """Top ``k`` stations per day by ``count_col`` descending, then name ascending,
    with ``rank`` 1..k.  Ties at the cut are not kept.  Spark plans the
    ``row_number() <= k`` filter as a per-partition group limit before the sort."""
    order = Window.partitionBy("day").orderBy(F.col(count_col).desc(), F.col("station").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= k)
    )


def top_start_station_by_day(station_counts: DataFrame) -> DataFrame:
    """``day, station, trip_count``: each day's busiest start station; ties to the smaller name."""
    return rank_within_day(station_counts, "trip_count", 1).select("day", "station", "trip_count")


def top_stations_by_day(visit_counts: DataFrame, k: int = 3) -> DataFrame:
    """``day, rank, station, visit_count``: each day's ``k`` most visited stations."""
    return rank_within_day(visit_counts, "visit_count", k).select("day", "rank", "station", "visit_count")


def station_count_map_by_day(visit_counts: DataFrame) -> DataFrame:
    """``day, station_counts``: one map per day from each visited station to its visits.

    A day's map holds one entry per station, so its size is bounded by the
    number of stations, not by the number of trips."""
    entries = F.array_sort(F.collect_list(F.struct("station", "visit_count")))
    return visit_counts.groupBy("day").agg(F.map_from_entries(entries).alias("station_counts"))


def ranked_list(ranked: DataFrame, count_col: str) -> DataFrame:
    """Fold ranked rows into ``day, top_stations`` = array of (station, count) in rank order."""
    items = F.array_sort(F.collect_list(F.struct("rank", "station", F.col(count_col).alias("count"))))
    return ranked.groupBy("day").agg(
        F.transform(items, lambda x: F.struct(x["station"].alias("station"), x["count"].alias("count"))).alias(
            "top_stations"
        )
    )


_TOP_STATIONS = "array<struct<station:string,count:bigint>>"

# One pass over the trips feeds every daily result: each trip becomes a row for its
# day's totals, a row for its start station when named, and two visit rows when both
# ends are named; a single aggregation by (day, kind, station) then produces all the
# counts with one shuffle, and the branches below read that one exchange.
_TOTAL, _START, _VISIT = "total", "start", "visit"


def daily_aggregates(trips: DataFrame) -> DataFrame:
    """``day, kind, station, n, duration_sum`` for kind 'total' (station null),
    'start' (departures) and 'visit' (endpoint visits)."""
    start_ok = not_blank("from_station")
    both_ok = start_ok & not_blank("to_station")
    rows = F.array(
        F.struct(F.lit(_TOTAL).alias("kind"), F.lit(None).cast("string").alias("station")),
        F.when(start_ok, F.struct(F.lit(_START).alias("kind"), F.col("from_station").alias("station"))),
        F.when(both_ok, F.struct(F.lit(_VISIT).alias("kind"), F.col("from_station").alias("station"))),
        F.when(both_ok, F.struct(F.lit(_VISIT).alias("kind"), F.col("to_station").alias("station"))),
    )
    exploded = trips.select("day", "duration_sec", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r"))
    return exploded.groupBy("day", F.col("r.kind").alias("kind"), F.col("r.station").alias("station")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("r.kind") == _TOTAL, F.col("duration_sec"))).alias("duration_sum"),
    )


def daily_summary(trips: DataFrame) -> DataFrame:
    """One row per day with all four results:
    ``day, avg_duration_sec, trip_count, top_start_station, top_start_count, top_stations``.

    ``top_start_*`` are null and ``top_stations`` is empty for a day without them."""
    return summary_from_aggregates(daily_aggregates(trips))


def summary_from_aggregates(agg: DataFrame, k: int = 3) -> DataFrame:
    """:func:`daily_summary` from :func:`daily_aggregates` output (or sums of it).

    One linear plan with no join: rank stations within each (day, kind), keep the
    day's totals row, its best start station and its ``k`` best visited stations,
    and fold those few rows into one row per day.  Every step after the first
    aggregation works on at most one row per (day, station)."""
    order = Window.partitionBy("day", "kind").orderBy(F.col("n").desc(), F.col("station").asc())
    ranked = agg.withColumn("_rank", F.row_number().over(order))
    kind = F.col("kind")
    # By itself, the limit on the rank lets Spark drop most stations before it sorts them.
    kept = ranked.where(F.col("_rank") <= k).where((kind != _START) | (F.col("_rank") == 1))
    visits = F.array_sort(
        F.collect_list(F.when(kind == _VISIT, F.struct("_rank", "station", F.col("n").alias("count"))))
    )
    return kept.groupBy("day").agg(
        F.max(F.when(kind == _TOTAL, F.col("duration_sum") / F.col("n"))).alias("avg_duration_sec"),
        F.max(F.when(kind == _TOTAL, F.col("n"))).alias("trip_count"),
        F.max(F.when(kind == _START, F.col("station"))).alias("top_start_station"),
        F.max(F.when(kind == _START, F.col("n"))).alias("top_start_count"),
        F.transform(visits, lambda x: F.struct(x["station"].alias("station"), x["count"].alias("count")))
        .cast(_TOP_STATIONS)
        .alias("top_stations"),
    )


def running_daily_totals(trips: DataFrame, order_col: str = "row_no", chunk_rows: int = 1 << 20) -> DataFrame:
    """Per-record history of each day's count and mean: for every trip, in ascending
    ``order_col``, the number of trips of its day up to and including it and their
    mean duration.  Returns ``order_col, day, trip_count, avg_duration_sec``.

    A running total over a whole day would put that day on one task.  Instead the
    ordering key is cut into ranges of ``chunk_rows`` values: the running total is
    taken within each (day, range) group, which holds at most ``chunk_rows`` trips,
    and offset by the totals of the day's earlier ranges, computed from one small
    row per group.
    """
    chunked = trips.select(
        order_col,
        "day",
        "duration_sec",
        F.floor(F.col(order_col) / F.lit(chunk_rows)).alias("_chunk"),
    )
    within = Window.partitionBy("day", "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = chunked.select(
        order_col,
        "day",
        "_chunk",
        F.count(F.lit(1)).over(within).alias("_n"),
        F.sum("duration_sec").over(within).alias("_s"),
    )
    per_chunk = chunked.groupBy("day", "_chunk").agg(
        F.count(F.lit(1)).alias("_cn"), F.sum("duration_sec").alias("_cs")
    )
    before = Window.partitionBy("day").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "day",
        "_chunk",
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_cs").over(before), F.lit(0.0)).alias("_os"),
    )
    joined = local.join(offsets, ["day", "_chunk"])
    n = F.col("_n") + F.col("_on")
    return joined.select(
        order_col,
        "day",
        n.cast("bigint").alias("trip_count"),
        ((F.col("_s") + F.col("_os")) / n).alias("avg_duration_sec"),
    )


def late_arrivals_by_day(trips: DataFrame, order=("append_ts", "msg_id"), after_day: str | None = None) -> DataFrame:
    """``day, trip_count, late_trips`` where a trip is late when some trip with a
    greater day (text order) was delivered before it, in ``order``.  ``after_day`` is
    the greatest day among trips delivered before all of these.

    Each day's first delivery is found by one aggregation.  The earliest of them over
    all later days, one small row per day, is joined back to the trips: a trip is late
    if it was delivered after that.
    """
    place = F.struct(*order)
    firsts = trips.groupBy("day").agg(F.min(place).alias("_first"))
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    overtaken = firsts.select("day", F.min("_first").over(later).alias("_overtaken"))
    late = F.coalesce(F.col("_overtaken") < place, F.lit(False)) | F.coalesce(F.col("day") < F.lit(after_day), F.lit(False))
    return trips.join(overtaken, "day").groupBy("day").agg(
        F.count(F.lit(1)).alias("trip_count"), F.count_if(late).alias("late_trips")
    )


def totals_by_delivery(trips: DataFrame, batch_col: str) -> DataFrame:
    """``<batch_col>, day, trip_count, avg_duration_sec``: what a running daily count
    and average emit when each value of ``batch_col`` is one micro-batch, in order.
    One row per (batch, day) the batch touched, with the day's totals over all
    batches up to and including it.

    Trips are first folded to one row per (batch, day); the running sums then run
    per day over at most one row per batch."""
    return running_totals(
        trips.groupBy(batch_col, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("duration_sec").alias("s")), batch_col
    )


def running_totals(parts: DataFrame, batch_col: str) -> DataFrame:
    """:func:`totals_by_delivery` from ``<batch_col>, day, n, s``, the trips and their durations' sum per batch and day."""
    upto = Window.partitionBy("day").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("n").over(upto)
    return parts.select(
        batch_col, "day", n.cast("bigint").alias("trip_count"), (F.sum("s").over(upto) / n).alias("avg_duration_sec")
    )
