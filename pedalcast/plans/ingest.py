"""The ingest job: trip CSV files become keyed JSON messages on both ingest topics.

Steps: check each file's header (at least 12 names), conform data rows to the
12 raw fields by header name, key each row by its trip id (or ``row-<n>`` when
the id is blank), encode the 12 fields as JSON, and publish every message to
Topic1 and Topic2 in one write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import csv, daily, messages, trips
from pedalcast.schema import DEFAULT_MAX_RECORDS, INGEST_TOPICS, INPUT_TOPIC
from pedalcast.session import work_dir
from pedalcast.sources import tables, topics

log = logging.getLogger(__name__)

# What the log of repeated runs over growing files is read by.
RUN_LOG_SCHEMA = "file_name STRING, row_no BIGINT, key STRING, value STRING, run_no INT, topic STRING"


def report_rejected_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write one error row per file whose header is too short under ``out_dir`` and
    log how many there were.  Returns the rejected-file report as read back."""
    rejected = csv.rejected_files(lines)
    rejected.write.mode("overwrite").json(out_dir)
    report = lines.sparkSession.read.schema("file_name STRING, header_columns INT, error STRING").json(out_dir)
    count = report.count()
    if count:
        log.error("%d CSV file(s) rejected for a short header; see %s", count, out_dir)
    return report


def fail_on_rejected(lines: DataFrame, out_dir: str) -> None:
    """Report every rejected file under ``out_dir``, then raise
    :class:`~pedalcast.operators.csv.RejectedFileError` with their number and that
    folder, for a run that must not skip any file."""
    count = report_rejected_files(lines, out_dir).count()
    if count:
        raise csv.RejectedFileError(f"{count} CSV file(s) have a short header; see {out_dir}")


def encode_ingest(lines: DataFrame, max_records: int = 0) -> DataFrame:
    """``file_name, row_no, key, value`` for every ingested row of accepted files."""
    rows = csv.conform(lines, max_records=max_records)
    return messages.encode_trips(rows, position="row_no", keep=("file_name", "row_no"))


def ingest(lines: DataFrame, out_dir: str, max_records: int = 0, kafka_servers: str | None = None,
           skip_rejected: bool = True) -> None:
    """Run the whole ingest: check headers, encode, publish to both topics under
    ``out_dir/topics`` (or Kafka).  A rejected file is reported under
    ``out_dir/rejected`` and skipped, or fails the run when ``skip_rejected`` is false."""
    if skip_rejected:
        report_rejected_files(lines, f"{out_dir}/rejected")
    else:
        fail_on_rejected(lines, f"{out_dir}/rejected")
    topics.write_topics(messages.fan_out(encode_ingest(lines, max_records), INGEST_TOPICS), f"{out_dir}/topics", kafka_servers)


def ingest_new_records(records: DataFrame, out_dir: str, run_no: int, closed: bool = False) -> None:
    """Publish to both topics the complete data records that no earlier run has published.

    ``records`` come from files that may still be written (see
    :func:`~pedalcast.sources.csv_files.read_csv_records`); with ``closed``, a last record without
    a line end counts as complete.  What earlier runs have published is read from the topics
    themselves: run N writes ``topics/run_no=N`` and replaces it when it is repeated, so a run that
    failed leaves no message twice.  Files only grow, so a count per file tells what is new.
    """
    spark, log_dir = records.sparkSession, f"{out_dir}/topics"
    complete = records if closed else records.where("complete")
    report_rejected_files(complete, f"{out_dir}/rejected/run_no={run_no}")
    new = encode_ingest(complete)
    if run_no > 1:
        log = topics.read_topics(spark, log_dir, [INPUT_TOPIC], RUN_LOG_SCHEMA).where(F.col("run_no") < run_no)
        published = log.groupBy("file_name").agg(F.max("row_no").alias("_published"))
        new = new.join(published, "file_name", "left").where(F.col("row_no") > F.coalesce("_published", F.lit(0))).drop("_published")
    topics.write_topics(messages.fan_out(new, INGEST_TOPICS), f"{log_dir}/run_no={run_no}")


# ---------------------------------------------------------------- queries over trip_csv_lines


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.header_check(tables.trip_csv_lines(spark, data_dir))


def csv_scan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.scan_rows(tables.trip_csv_lines(spark, data_dir))


def csv_conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.conform(tables.trip_csv_lines(spark, data_dir))


def ingest_first_n(spark: SparkSession, data_dir: str, max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """First ``max_records`` data rows of each accepted file, in file order."""
    return csv.conform(tables.trip_csv_lines(spark, data_dir), max_records=max_records).select(
        "file_name", "row_no", "trip_id"
    )


def csv_row_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.row_shape_report(tables.trip_csv_lines(spark, data_dir))


def csv_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest over every file (no row limit) and read both topics back."""
    out = work_dir(spark, "csv_trip_ingest")
    ingest(tables.trip_csv_lines(spark, data_dir), out, max_records=0)
    return topics.read_topics(spark, f"{out}/topics").select("topic", "file_name", "row_no", "key", "value")


def ingest_then_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files -> Topic1 messages -> one summary row per day with all four results."""
    lines = tables.trip_csv_lines(spark, data_dir)
    report_rejected_files(lines, f"{work_dir(spark, 'ingest_then_daily_results')}/rejected")
    published = messages.fan_out(encode_ingest(lines), [INPUT_TOPIC])
    parsed = trips.valid(trips.classify_messages(published, "value"))
    return daily.daily_summary(parsed)


def topic_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every raw trip record, publish it to both topics, read both back."""
    out = work_dir(spark, "topic_fanout")
    encoded = messages.encode_trips(tables.trip_rows(spark, data_dir), "line_no", keep=("row_no",))
    topics.write_topics(messages.fan_out(encoded, INGEST_TOPICS), out)
    return topics.read_topics(spark, out).select("topic", "row_no", "key", "value")
