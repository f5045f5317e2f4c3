"""Trip CSV files: header check, field split and conforming rows to the raw trip
schema by header name.

Input is a DataFrame of lines ``file_name, line_no, line`` where ``line_no`` 0 is
the file's header and data lines count from 1 (see
:func:`pedalcast.sources.csv_files.read_csv_lines` for files on disk).  Splitting
is a JVM regular expression, so the per-line work stays inside whole-stage
codegen.  Header facts are one row per file; adaptive execution picks the join
back to the data lines from their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import not_blank, split_csv_line
from pedalcast.schema import MIN_HEADER_COLUMNS, RAW_FIELDS


class RejectedFileError(ValueError):
    """A CSV file's header has too few names to be ingested."""


def scan_rows(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, fields``: every data line split into its text fields."""
    return lines.where(F.col("line_no") >= 1).select(
        "file_name", "line_no", split_csv_line("line").alias("fields")
    )


def _header_name(x: Column) -> Column:
    # Header names are trimmed of outer control characters and spaces and compared ignoring case.
    return F.lower(F.regexp_replace(x, r"^[\x00-\x20]+|[\x00-\x20]+$", ""))


def headers(lines: DataFrame, min_columns: int = MIN_HEADER_COLUMNS) -> DataFrame:
    """One row per file: ``file_name, header_columns, accepted`` and, per raw field,
    ``pos_<field>``: the 1-based position of its first header match, 0 if none."""
    head = lines.where(F.col("line_no") == 0).select("file_name", split_csv_line("line").alias("_names"))
    names = F.transform("_names", _header_name)
    return head.select(
        "file_name",
        F.size("_names").cast("int").alias("header_columns"),
        (F.size("_names") >= min_columns).alias("accepted"),
        *[F.array_position(names, f).cast("int").alias(f"pos_{f}") for f in RAW_FIELDS],
    )


def header_check(lines: DataFrame, min_columns: int = MIN_HEADER_COLUMNS) -> DataFrame:
    """``file_name, header_columns, accepted``; names are not checked, only counted."""
    return headers(lines, min_columns).select("file_name", "header_columns", "accepted")


def _field_at(pos: str) -> Column:
    return F.coalesce(F.when(F.col(pos) > 0, F.try_element_at("fields", F.col(pos))), F.lit(""))


def conform(lines: DataFrame, min_columns: int = MIN_HEADER_COLUMNS, max_records: int = 0) -> DataFrame:
    """``file_name, row_no, <12 raw fields>`` for every data line of an accepted file.

    Each field takes the value at its first header match; a missing column or a
    short row gives ''.  ``max_records`` > 0 keeps the first that many data rows
    of each file, before any validity check; ``row_no`` is the line number.
    """
    accepted = headers(lines, min_columns).where("accepted").drop("accepted")
    data = lines.where(F.col("line_no") >= 1)
    if max_records > 0:
        data = data.where(F.col("line_no") <= max_records)
    rows = data.select("file_name", "line_no", split_csv_line("line").alias("fields")).join(accepted, "file_name")
    return rows.select(
        "file_name",
        F.col("line_no").alias("row_no"),
        *[_field_at(f"pos_{f}").alias(f) for f in RAW_FIELDS],
    )


def row_shape_report(lines: DataFrame, min_columns: int = MIN_HEADER_COLUMNS) -> DataFrame:
    """Per accepted file: ``data_rows, short_rows, long_rows, blank_trip_ids``.

    Files with a header and no data lines report zeros."""
    accepted = headers(lines, min_columns).where("accepted")
    data = lines.where(F.col("line_no") >= 1).select("file_name", split_csv_line("line").alias("fields"))
    rows = data.join(accepted.select("file_name", "header_columns", "pos_trip_id"), "file_name")
    stats = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.size("fields") < F.col("header_columns")).alias("short_rows"),
        F.count_if(F.size("fields") > F.col("header_columns")).alias("long_rows"),
        F.count_if(~not_blank(_field_at("pos_trip_id"))).alias("blank_trip_ids"),
    )
    return accepted.select("file_name").join(stats, "file_name", "left").select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_rows", "short_rows", "long_rows", "blank_trip_ids")],
    )


def rejected_files(lines: DataFrame, min_columns: int = MIN_HEADER_COLUMNS) -> DataFrame:
    """``file_name, header_columns, error`` for each file whose header is too short."""
    return header_check(lines, min_columns).where(~F.col("accepted")).select(
        "file_name",
        "header_columns",
        F.format_string(
            "header of %s has %d names; at least %d are needed", F.col("file_name"), F.col("header_columns"), F.lit(min_columns)
        ).alias("error"),
    )
