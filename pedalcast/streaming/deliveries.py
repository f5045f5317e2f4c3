"""Streaming results that depend on the order in which messages were delivered.

Micro-batches take messages in delivery order, in portions of any size.  What a
micro-batch has to know of all earlier ones is small (one row per day at most)
and is handed on from one to the next, so nothing expires and the results are
the same however the stream is cut, stopped and resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalcast.functions import utc_date
from pedalcast.operators import daily


class HandedOn:
    """What a micro-batch leaves for the next one.

    Two folders take turns: a batch reads the one that the batch before it wrote, and writes the
    other.  So a retried batch starts from the same state, and the folders never grow in number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{(batch_id - 1) % 2}")

    def after(self, state: DataFrame, batch_id: int) -> None:
        state.write.mode("overwrite").parquet(f"{self.path}/{batch_id % 2}")


def start_batches(rows: DataFrame, publish, name: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Hand each micro-batch of ``rows`` to ``publish``; by default until all that has arrived is processed."""
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).queryName(name)
    return writer.foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start()


def start_late_trips(valid: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count each day's trips, and those delivered after a trip of a later day.

    ``valid`` is a stream of valid trips with ``append_ts`` and ``msg_id``.  Each micro-batch writes
    what it adds; :func:`late_trips` sums it up."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        greatest = HandedOn(batch.sparkSession, f"{checkpoint}/greatest_day", "day STRING")
        before = greatest.before(batch_id).agg(F.max("day").alias("day"))
        counts = daily.late_arrivals_by_day(batch, after_day=before.first().day)
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        greatest.after(before.union(batch.select("day")).agg(F.max("day").alias("day")), batch_id)
        batch.unpersist()

    return start_batches(valid, publish, "late_trips", checkpoint, trigger)


def late_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, trip_count, late_trips`` over all micro-batches so far."""
    return spark.read.parquet(out_dir).groupBy("day").agg(*(F.sum(c).alias(c) for c in ("trip_count", "late_trips")))


def start_changelog(valid: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish, for each date on which trips arrived, the new count and average of every day that they touch.

    ``valid`` is a stream of valid trips with ``append_ts``.  A micro-batch can hold many dates or
    part of one; in that case the next one updates that date's row (see :func:`changelog`)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = HandedOn(batch.sparkSession, f"{checkpoint}/totals", "day STRING, n BIGINT, s DOUBLE")
        before = totals.before(batch_id)
        sums = F.count(F.lit(1)).alias("n"), F.sum("duration_sec").alias("s")
        arrived = batch.groupBy(utc_date("append_ts").alias("batch_date"), "day").agg(*sums).persist()
        # What is handed on comes before all dates.
        parts = before.select(F.lit(None).cast("date").alias("batch_date"), "*").unionByName(arrived)
        updates = daily.running_totals(parts, "batch_date").where("batch_date is not null")
        updates.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        totals.after(parts.groupBy("day").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), batch_id)
        arrived.unpersist()

    return start_batches(valid, publish, "trip_count_updates", checkpoint, trigger)


def changelog(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch_date, day, trip_count, avg_duration_sec``: every update, each date's latest."""
    latest = F.max_by(F.struct("trip_count", "avg_duration_sec"), "batch_id").alias("u")
    return spark.read.parquet(out_dir).groupBy("batch_date", "day").agg(latest).select("batch_date", "day", "u.*")
