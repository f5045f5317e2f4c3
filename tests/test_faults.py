"""Long and oddly quoted CSV fields, and complete error reports."""

import csv as std_csv

import pytest
from pyspark.sql import functions as F

from pedalcast.functions import split_csv_line, utc_date
from pedalcast.operators import daily
from pedalcast.operators.csv import RejectedFileError
from pedalcast.plans import ingest


def split(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(split_csv_line("line")).first()[0]


def test_long_quoted_field(spark):
    field = 'x,""' * 300_000
    assert split(spark, f'a,"{field}",') == ["a", field.replace('""', '"'), ""]


@pytest.mark.parametrize("line", ['ab"c,d"e,f', '"a"b,c', '"', '"open,field', "", ",", '"",""""'])
def test_odd_quotes(spark, line):
    expected = {'ab"c,d"e,f': ['ab"c,d"e', "f"], '"a"b,c': ['"a"b', "c"], '"': ['"'], '"open,field': ['"open,field']}
    assert split(spark, line) == expected.get(line, next(std_csv.reader([line]), None) or [""])


def test_all_rejected_files_are_reported(spark, scratch_dir):
    lines = spark.createDataFrame([(f"f{i}", 0, "a,b") for i in range(25)], "file_name string, line_no long, line string")
    with pytest.raises(RejectedFileError, match="25"):
        ingest.ingest(lines, scratch_dir, skip_rejected=False)
    assert spark.read.json(f"{scratch_dir}/rejected").count() == 25


def test_utc_date_ignores_the_session_time_zone(spark):
    times = spark.sql("select timestamp'2023-10-05 01:00:00Z' as t")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert str(times.select(utc_date("t")).first()[0]) == "2023-10-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_trips_by_brute_force(spark):
    rows = [(t, t % 3, f"2023-10-{1 + t * 7 % 11:02}") for t in range(60)] * 2
    trips = spark.createDataFrame(rows, "append_ts long, msg_id long, day string")
    found = {r.day: (r.trip_count, r.late_trips) for r in daily.late_arrivals_by_day(trips).collect()}
    expected = {}
    for t, m, day in rows:
        n, late = expected.get(day, (0, 0))
        expected[day] = n + 1, late + any(d > day and (a, b) < (t, m) for a, b, d in rows)
    assert found == expected
