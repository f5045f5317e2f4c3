"""Continuously updated daily results over the Topic1 message stream.

Four streaming queries, one per result, each with its own checkpoint so that a
restart resumes from its committed input positions and state:

``avg`` / ``count``
    A stateful ``groupBy(day)`` aggregation in update mode.  There is no
    watermark: a trip of any age updates its day and day state never expires.
``top_start`` / ``top3``
    Running counts per (day, station) kept in Spark's state store and emitted in
    update mode as absolute counts.  Spark cannot aggregate an aggregation in a
    stream, so the second level runs in ``foreachBatch``: each batch ranks its updated
    counts together with the leading stations that the batch before it left under
    the query's checkpoint (see :func:`leading_stations`).  On request a snapshot of
    all current counts is kept there as well (see :class:`StationCounts`).

Every micro-batch writes its updates under ``<out>/<topic>/batch_id=<N>``,
replacing that folder, so a retried batch leaves the same output.  The answer
for a key is its update with the highest batch id (see :func:`latest_updates`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalcast.functions import utc_date
from pedalcast.operators import daily, trips
from pedalcast.schema import AVG_TOPIC, COUNT_TOPIC, TOP3_TOPIC, TOP_START_TOPIC
from pedalcast.sources.topics import write_topics
from pedalcast.streaming.deliveries import HandedOn

# Columns of a topic log written by the ingest job or a publisher, and read as a stream.
MESSAGE_SCHEMA = (
    "msg_id BIGINT, log_partition INT, msg_offset BIGINT, key STRING, value STRING, append_ts TIMESTAMP"
)

RESULTS = ("avg", "count", "top_start", "top3")
TOPIC_OF = {"avg": AVG_TOPIC, "count": COUNT_TOPIC, "top_start": TOP_START_TOPIC, "top3": TOP3_TOPIC}


def read_message_stream(spark: SparkSession, topic_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder of Parquet message files as a stream, oldest files first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic_dir)


def valid_trip_stream(messages: DataFrame) -> DataFrame:
    """Decode and validate a message stream (stateless): ``day, duration_sec,
    from_station, to_station``, and ``msg_id`` and ``append_ts`` where the stream has them."""
    cols = ["value", *(c for c in ("msg_id", "append_ts") if c in messages.columns)]
    classified = trips.classify_messages(messages.select(*cols), "value")
    return trips.valid(classified).drop("value", "reason")


def _publish(updates: DataFrame, result: str, out_dir: str, batch_id: int, kafka_servers: str | None) -> None:
    """Keep a micro-batch's updates under its id, and send them to the result's topic on a broker, if there is one."""
    path = f"{out_dir}/{TOPIC_OF[result]}/batch_id={batch_id}"
    updates.write.mode("overwrite").parquet(path)
    if kafka_servers:
        stored = updates.sparkSession.read.schema(updates.schema).parquet(path)
        write_topics(stored.withColumn("topic", F.lit(TOPIC_OF[result])), path, kafka_servers, batch_id)


def _append_date(valid: DataFrame) -> Column:
    return utc_date("append_ts") if "append_ts" in valid.columns else F.lit(None).cast("date")


def _totals_messages(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    avg = (F.col("duration_sum") / F.col("trip_count")).alias("avg_duration_sec")
    base = updates.select("day", "trip_count", avg, "last_append_date")
    avg_msgs = base.select(
        F.col("day").alias("key"),
        F.to_json(F.struct("day", F.col("avg_duration_sec").alias("avgTripDurationSec"))).alias("value"),
        "day",
        "trip_count",
        "avg_duration_sec",
        "last_append_date",
    )
    count_msgs = base.select(
        F.col("day").alias("key"),
        F.to_json(F.struct("day", F.col("trip_count").alias("tripCount"))).alias("value"),
        "day",
        "trip_count",
        "avg_duration_sec",
        "last_append_date",
    )
    return avg_msgs, count_msgs


def _start_totals(valid: DataFrame, result: str, out_dir: str, checkpoint: str, trigger: dict, kafka_servers: str | None) -> StreamingQuery:
    totals = valid.groupBy("day").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("duration_sec").alias("duration_sum"),
        F.max(_append_date(valid)).alias("last_append_date"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        avg_msgs, count_msgs = _totals_messages(batch)
        msgs = avg_msgs if result == "avg" else count_msgs
        _publish(msgs, result, out_dir, batch_id, kafka_servers)

    return (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(f"daily_{result}")
        .foreachBatch(publish)
        .trigger(**trigger)
        .start()
    )


def leading_stations(updated: DataFrame, path: str, batch_id: int, k: int) -> DataFrame:
    """Take in ``day, station, n``, all counts so far of the stations visited in this micro-batch;
    returns the ``k`` first stations of each day touched.

    Only each day's first ``k`` are handed on.  Counts never fall, so a station without new visits
    can't pass one that was ahead of it."""
    held = HandedOn(updated.sparkSession, path, "day STRING, station STRING, n BIGINT")
    counts = held.before(batch_id).unionByName(updated.select("day", "station", "n")).groupBy("day", "station")
    leading = daily.rank_within_day(counts.agg(F.max("n").alias("n")), "n", k).select("day", "station", "n")
    held.after(leading, batch_id)
    return held.before(batch_id + 1).join(updated.select("day").distinct(), "day", "left_semi")


class StationCounts:
    """A stored snapshot of visit counts, of which a micro-batch rewrites only the days it touched.

    Each day's counts lie in one of two slots, and ``days`` tells in which.  A batch writes the days
    that it touched into their other slot, and ``days``, of which there are two as well, into the one
    that the batch before it did not write.  So a retried batch starts from what it found the first
    time, and the number of folders depends on the number of days, not of batches.
    """

    COUNTS = "station STRING, n BIGINT, last_append_date DATE, day STRING, slot INT"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.days = HandedOn(spark, f"{path}/days", "day STRING, slot INT")

    def _stored(self, days: DataFrame) -> DataFrame:
        counts = self.spark.read.schema(self.COUNTS).parquet(f"{self.path}/counts")
        return counts.join(days, ["day", "slot"], "left_semi").drop("slot")

    def update(self, updated: DataFrame, batch_id: int) -> DataFrame:
        """Take in ``day, station, n, last_append_date``; returns the counts of the days touched."""
        before, touched = self.days.before(batch_id), updated.select("day").distinct()
        current = updated
        if batch_id:
            held = before.join(touched, "day", "left_semi")
            # Counts only grow, so the greatest is the latest.
            current = self._stored(held).unionByName(updated.select("day", "station", "n", "last_append_date")).groupBy("day", "station").agg(
                F.max("n").alias("n"), F.max("last_append_date").alias("last_append_date")
            )
        slots = touched.join(before, "day", "left").select("day", (1 - F.coalesce("slot", F.lit(1))).alias("slot"))
        # A folder per day, each written by one task.
        placed = current.join(slots, "day").select("station", "n", "last_append_date", "day", "slot").repartition("day")
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "slot").parquet(f"{self.path}/counts")
        self.days.after(before.join(touched, "day", "left_anti").unionByName(slots), batch_id)
        return self._stored(slots)

    def current(self, batch_id: int) -> DataFrame:
        """``day, station, n, last_append_date`` as they stand after the latest batch."""
        return self._stored(self.days.before(batch_id + 1))


def station_counts(spark: SparkSession, out_dir: str, checkpoint_dir: str, result: str = "top3") -> DataFrame:
    """The current snapshot of a ranking that keeps one: ``day, station, n, last_append_date``."""
    last = read_updates(spark, out_dir, result).agg(F.max("batch_id")).first()[0]
    return StationCounts(spark, f"{checkpoint_dir}/{result}/snapshots").current(last)


def _start_ranked(
    valid: DataFrame, result: str, out_dir: str, checkpoint: str, trigger: dict, kafka_servers: str | None, keep_counts: bool
) -> StreamingQuery:
    append_date = _append_date(valid).alias("append_date")
    if result == "top_start":
        named = trips.with_start_station(valid).select("day", F.col("from_station").alias("station"), append_date)
    else:
        named = trips.endpoints(valid.withColumn("append_date", append_date), keep=("day", "append_date"))
    counts = named.groupBy("day", "station").agg(
        F.count(F.lit(1)).alias("n"), F.max("append_date").alias("last_append_date")
    )
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if keep_counts:
            of_touched = StationCounts(batch.sparkSession, f"{checkpoint}/snapshots").update(batch, batch_id)
        else:
            of_touched = leading_stations(batch, f"{checkpoint}/leading", batch_id, 1 if result == "top_start" else 3)
        if result == "top_start":
            ranked = daily.top_start_station_by_day(of_touched.withColumnRenamed("n", "trip_count"))
            msgs = ranked.select(
                F.col("day").alias("key"),
                F.to_json(
                    F.struct(
                        "day", F.col("station").alias("topStartStation"), F.col("trip_count").alias("tripCount")
                    )
                ).alias("value"),
                "day",
                "station",
                "trip_count",
            )
        else:
            top = daily.top_stations_by_day(of_touched.withColumnRenamed("n", "visit_count"), 3)
            lists = daily.ranked_list(top, "visit_count")
            msgs = lists.select(
                F.col("day").alias("key"),
                F.to_json(F.struct("day", F.col("top_stations").alias("topStations"))).alias("value"),
                "day",
                "top_stations",
            )
        _publish(msgs, result, out_dir, batch_id, kafka_servers)
        batch.unpersist()

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(f"daily_{result}")
        .foreachBatch(publish)
        .trigger(**trigger)
        .start()
    )


def start_daily_results(
    messages: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    results=RESULTS,
    trigger: dict | None = None,
    kafka_servers: str | None = None,
    keep_counts: bool = False,
) -> list[StreamingQuery]:
    """Start one streaming query per result over a message stream.

    Every update is stored under ``out_dir``, and with ``kafka_servers`` also sent to its result topic
    there, with its batch id as a header: a retried micro-batch sends its updates again.

    ``checkpoint_dir/<result>`` holds each query's offsets and state; reuse it to
    resume.  With ``keep_counts`` the station rankings also keep a snapshot of all
    counts there, for :func:`station_counts`.  ``trigger`` defaults to ``availableNow`` (process what has arrived,
    then stop); pass e.g. ``{"processingTime": "30 seconds"}`` to run continuously.
    """
    trigger = trigger or {"availableNow": True}
    valid = valid_trip_stream(messages)
    queries = []
    for result in results:
        checkpoint = f"{checkpoint_dir}/{result}"
        if result in ("avg", "count"):
            queries.append(_start_totals(valid, result, out_dir, checkpoint, trigger, kafka_servers))
        else:
            queries.append(_start_ranked(valid, result, out_dir, checkpoint, trigger, kafka_servers, keep_counts))
    return queries


def finish(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; an error in one is raised."""
    for query in queries:
        query.awaitTermination()


def run_daily_results(
    spark: SparkSession,
    topic_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    results=RESULTS,
    max_files_per_trigger: int | None = None,
    keep_counts: bool = False,
) -> None:
    """Process every message that has arrived in ``topic_dir`` and stop."""
    messages = read_message_stream(spark, topic_dir, max_files_per_trigger)
    finish(start_daily_results(messages, out_dir, checkpoint_dir, results, keep_counts=keep_counts))


def read_updates(spark: SparkSession, out_dir: str, result: str) -> DataFrame:
    """Every update a result's query emitted, with the ``batch_id`` that wrote it."""
    return spark.read.parquet(f"{out_dir}/{TOPIC_OF[result]}")


def latest_updates(updates: DataFrame) -> DataFrame:
    """The update with the highest batch id per key: the current answer."""
    order = Window.partitionBy("key").orderBy(F.col("batch_id").desc())
    return updates.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def latest_messages(spark: SparkSession, out_dir: str, results=RESULTS) -> DataFrame:
    """``topic, key, value``: the latest message per result topic and day."""
    frames = [
        latest_updates(read_updates(spark, out_dir, r)).select(F.lit(TOPIC_OF[r]).alias("topic"), "key", "value")
        for r in results
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_totals(spark: SparkSession, out_dir: str, result: str = "count") -> DataFrame:
    """``day, trip_count, avg_duration_sec`` from the latest update of each day."""
    return latest_updates(read_updates(spark, out_dir, result)).select("day", "trip_count", "avg_duration_sec")


def latest_top_start(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, station, trip_count`` from the latest busiest-start-station update."""
    return latest_updates(read_updates(spark, out_dir, "top_start")).select("day", "station", "trip_count")


def latest_top3(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, rank, station, visit_count`` from the latest top-three update."""
    latest = latest_updates(read_updates(spark, out_dir, "top3"))
    return latest.select("day", F.posexplode("top_stations").alias("_pos", "_s")).select(
        "day",
        (F.col("_pos") + 1).cast("bigint").alias("rank"),
        F.col("_s.station").alias("station"),
        F.col("_s.count").alias("visit_count"),
    )


def totals_changelog(spark: SparkSession, out_dir: str, result: str = "count") -> DataFrame:
    """Every totals update: ``batch_id, batch_date, day, trip_count, avg_duration_sec``,
    where ``batch_date`` is the latest append date among the day's trips so far."""
    return read_updates(spark, out_dir, result).select(
        "batch_id", F.col("last_append_date").alias("batch_date"), "day", "trip_count", "avg_duration_sec"
    )
