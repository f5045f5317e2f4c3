"""A live map of the fleet: how many bikes stand at each station, from the stream of trips.

A bike stands where its latest return brought it.  The places of all bikes, one row per bike, are
handed on from micro-batch to micro-batch; a return that arrives late is compared with the bike's
place like any other, so it never moves a bike back and nothing expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalcast.functions import not_blank
from pedalcast.operators import trips
from pedalcast.operators.fleet import is_time
from pedalcast.streaming.deliveries import HandedOn, start_batches


def returns(messages: DataFrame) -> DataFrame:
    """``bikeid, end_time, station`` of the valid trips that say where and when a bike was returned."""
    classified = trips.classify_messages(messages.select("value"), "value", more=("bikeid", "end_time"))
    named = not_blank("bikeid") & not_blank("to_station") & is_time("end_time")
    return trips.valid(classified).where(named).select("bikeid", "end_time", F.col("to_station").alias("station"))


def latest_places(returned: DataFrame) -> DataFrame:
    """Each bike's latest return; of equally late ones the station with the smaller name."""
    latest = returned.groupBy("bikeid", "end_time").agg(F.min("station").alias("station"))
    return latest.groupBy("bikeid").agg(F.max(F.struct("end_time", "station")).alias("r")).select("bikeid", "r.*")


def start_bikes_at_stations(returned: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish, after each micro-batch, every station whose bikes or latest return changed, with 0 bikes if none is left."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        places = HandedOn(batch.sparkSession, f"{checkpoint}/places", "bikeid STRING, end_time STRING, station STRING")
        before = places.before(batch_id)
        places.after(latest_places(before.unionByName(batch)), batch_id)
        now, then = (_by_station(x) for x in (places.before(batch_id + 1), before))
        changed = now.join(then.withColumnsRenamed({"bikes": "_bikes", "last_return": "_last"}), "station", "full").where(
            ~(F.col("bikes").eqNullSafe(F.col("_bikes")) & F.col("last_return").eqNullSafe(F.col("_last")))
        )
        changed.select("station", F.coalesce("bikes", F.lit(0)).alias("bikes"), "last_return").write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return start_batches(returned, publish, "bikes_at_stations", checkpoint, trigger)


def _by_station(places: DataFrame) -> DataFrame:
    return places.groupBy("station").agg(F.count(F.lit(1)).alias("bikes"), F.max("end_time").alias("last_return"))


def bikes_at_stations(spark: SparkSession, out_dir: str) -> DataFrame:
    """``station, bikes, last_return`` of the stations where a bike stands now, from the latest update of each."""
    latest = F.max_by(F.struct("bikes", "last_return"), "batch_id").alias("u")
    return spark.read.parquet(out_dir).groupBy("station").agg(latest).select("station", "u.*").where("bikes > 0")
