"""Message topics as a sink and a source.

A topic log is written in one job with one folder per topic (``topic=<name>``)
in Parquet, or to Kafka when a bootstrap address is given and the Kafka
connector is on the classpath.  Overwrite mode makes a rerun replace the
previous output instead of appending to it; a failed write fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Topic files that a task holds open at once; with more topics Spark sorts the rest by topic.
OPEN_FILES = 8


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write to several folders at once, without sorting (and spilling) all rows by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_topics(messages: DataFrame, path: str, kafka_servers: str | None = None, batch_id: int | None = None) -> None:
    """Publish ``topic, key, value`` (plus any extra columns, Parquet only) messages.

    With ``kafka_servers`` the rows go to Kafka with ``acks=all``; the Kafka
    connector must be installed for that.  A broker can't replace what a broken-off
    run has sent, so a stream's messages carry their ``batch_id`` as a header, by
    which readers drop repeats.  Otherwise they are written as Parquet
    under ``path``, partitioned by topic, replacing what a previous run wrote.
    """
    if kafka_servers:
        for_broker(messages, batch_id).write.format("kafka").options(
            **{"kafka.bootstrap.servers": kafka_servers, "kafka.acks": "all"}
        ).save()
        return
    # Static: a topic without messages in this run keeps none of an earlier run's.
    writer = messages.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
    with _unsorted_writes(messages.sparkSession):
        writer.partitionBy("topic").parquet(path)


def for_broker(messages: DataFrame, batch_id: int | None = None) -> DataFrame:
    """``topic, key, value`` and the ``headers`` that tell which micro-batch a message is from."""
    columns = messages.select("topic", "key", "value")
    if batch_id is None:
        return columns
    number = F.struct(F.lit("batch_id").alias("key"), F.lit(str(batch_id)).cast("binary").alias("value"))
    return columns.withColumn("headers", F.array(number))


def read_topics(spark: SparkSession, path: str, topics: list[str] | None = None, schema: str | None = None) -> DataFrame:
    """Read a Parquet topic log back; ``topics`` prunes to those partitions.  A log that can be
    without any message needs its ``schema``."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = False) -> DataFrame:
    """A Kafka topic from its earliest offset as ``key, value`` text (needs the connector)."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "partition",
            "offset",
        )
    )


def publish_messages(messages: DataFrame, topic_dir: str) -> None:
    """Append messages to a Parquet topic folder, as one publish; a stream sees it as new files."""
    messages.write.mode("append").parquet(topic_dir)
