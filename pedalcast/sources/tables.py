"""Readers for the Parquet tables the jobs start from.

Each reader selects only the columns its callers need, so the scan's
``ReadSchema`` is pruned, and leaves filters to Catalyst so they reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.schema import RAW_FIELDS

TRIP_ROW_COLUMNS = ("row_no", "file_name", "line_no", *RAW_FIELDS)
TRIP_MESSAGE_COLUMNS = (
    "msg_id",
    "topic",
    "log_partition",
    "msg_offset",
    "msg_key",
    "msg_value",
    "append_ts",
)
CSV_LINE_COLUMNS = ("line_id", "file_name", "line_no", "line")
CUSTOMER_CHANGE_COLUMNS = (
    "change_id",
    "customer_id",
    "op",
    "first_name",
    "last_name",
    "email",
    "changed_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, keeping ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records in file order: ``row_no, file_name, line_no`` and the 12 text fields."""
    return read_table(spark, data_dir, "trip_rows", TRIP_ROW_COLUMNS)


def trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-topic message log."""
    return read_table(spark, data_dir, "trip_messages", TRIP_MESSAGE_COLUMNS)


def trip_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of trip CSV files; ``line_no`` 0 is a file's header."""
    return read_table(spark, data_dir, "trip_csv_lines", CSV_LINE_COLUMNS)


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers change feed, in arrival order."""
    return read_table(spark, data_dir, "customer_changes", CUSTOMER_CHANGE_COLUMNS)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``customer`` table's key and name."""
    return read_table(spark, data_dir, "customer", ("c_custkey", "c_name"))
