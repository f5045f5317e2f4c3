"""CSV splitting, header checks, conforming by name, limits and file reading."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fixtures import GOLDEN_CSV, HEADER
from pedalcast.functions import split_csv_line
from pedalcast.operators import csv, messages
from pedalcast.plans import ingest
from pedalcast.schema import RAW_FIELDS
from pedalcast.sources import topics
from pedalcast.sources.csv_files import read_csv_lines


def lines_df(spark, files):
    data = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def test_split_fields(spark):
    df = spark.createDataFrame(
        [(",a",), ("a,,b",), ('"x,y","he said ""hi""",z',), ("a,",), (" a , b ",), ('"",x',)], "line string"
    )
    got = [r[0] for r in df.select(split_csv_line("line")).collect()]
    assert got == [["", "a"], ["a", "", "b"], ["x,y", 'he said "hi"', "z"], ["a", ""], [" a ", " b "], ["", "x"]]


def test_header_check_and_rejection(spark, scratch_dir):
    short = ",".join(RAW_FIELDS[:11])
    lines = lines_df(spark, {"ok.csv": [HEADER, GOLDEN_CSV[0]], "short.csv": [short, "1,2"], "empty.csv": [HEADER]})
    checks = {r.file_name: (r.header_columns, r.accepted) for r in csv.header_check(lines).collect()}
    assert checks == {"ok.csv": (12, True), "short.csv": (11, False), "empty.csv": (12, True)}
    with pytest.raises(csv.RejectedFileError, match=scratch_dir):
        ingest.fail_on_rejected(lines, scratch_dir)
    assert [r.file_name for r in spark.read.json(scratch_dir).collect()] == ["short.csv"]
    files = {r.file_name for r in csv.conform(lines).collect()}
    assert files == {"ok.csv"}


def test_conform_by_name(spark):
    reordered = ["Gender , START_TIME,trip_id,extra,tripduration,end_time,bikeid,from_station_name,"
                 "from_station_name,from_station_id,to_station_name,to_station_id,usertype,birthyear",
                 "M,2019-10-01 08:00:00,7,zzz,60,e,b,First,Second,1,To,2,Sub",
                 "F,2019-10-02 08:00:00"]
    unknown = [",".join(f"c{i}" for i in range(12)), ",".join(str(i) for i in range(12))]
    lines = lines_df(spark, {"r.csv": reordered, "u.csv": unknown})
    rows = {(r.file_name, r.row_no): r for r in csv.conform(lines).collect()}
    first = rows[("r.csv", 1)]
    assert (first.trip_id, first.start_time, first.gender, first.from_station_name) == ("7", "2019-10-01 08:00:00", "M", "First")
    assert first.birthyear == ""
    short = rows[("r.csv", 2)]
    assert (short.gender, short.start_time, short.trip_id, short.to_station_name) == ("F", "2019-10-02 08:00:00", "", "")
    assert all(getattr(rows[("u.csv", 1)], f) == "" for f in RAW_FIELDS)
    keys = ingest.encode_ingest(lines).where("file_name = 'u.csv'").collect()
    assert [r.key for r in keys] == ["row-1"]


def test_limit_first_rows(spark):
    lines = lines_df(spark, {"g.csv": [HEADER, *GOLDEN_CSV]})
    assert csv.conform(lines, max_records=3).count() == 3
    assert csv.conform(lines, max_records=0).count() == 12
    assert csv.conform(lines, max_records=-1).count() == 12


def test_row_shape_report(spark):
    lines = lines_df(spark, {"g.csv": [HEADER, GOLDEN_CSV[0], "1,2", GOLDEN_CSV[1] + ",extra"], "e.csv": [HEADER]})
    report = {r.file_name: tuple(r)[1:] for r in csv.row_shape_report(lines).collect()}
    assert report == {"g.csv": (3, 1, 1, 0), "e.csv": (0, 0, 0, 0)}


def test_ingest_writes_both_topics(spark, scratch_dir):
    lines = lines_df(spark, {"g.csv": [HEADER, *GOLDEN_CSV]})
    ingest.ingest(lines, scratch_dir)
    ingest.ingest(lines, scratch_dir)  # a rerun replaces, never appends
    topics = spark.read.parquet(f"{scratch_dir}/topics")
    counts = {r.topic: r["count"] for r in topics.groupBy("topic").count().collect()}
    assert counts == {"Topic1": 12, "Topic2": 12}


def test_topic_log_is_written_small_and_unsorted(spark, scratch_dir, monkeypatch):
    setting, during = "spark.sql.maxConcurrentOutputFileWriters", []
    parquet = DataFrameWriter.parquet

    def write(self, *args, **kwargs):
        during.append(int(spark.conf.get(setting)))
        return parquet(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    sent = messages.fan_out(spark.range(100).selectExpr("id AS row_no", "'k' AS key", "repeat('v', 50) AS value"))
    topics.write_topics(sent, scratch_dir)
    assert during[0] >= 2 and spark.conf.get(setting) == "0"
    files = glob.glob(f"{scratch_dir}/topic=*/*.parquet")
    assert {pq.ParquetFile(x).metadata.row_group(0).column(0).compression for x in files} == {"ZSTD"}
    assert sorted(topics.read_topics(spark, scratch_dir).select(*sent.columns).collect()) == sorted(sent.collect())


def test_read_csv_files_numbers_lines_across_splits(spark, scratch_dir):
    path = f"{scratch_dir}/trips.csv"
    body = [HEADER] + [f"{i},2019-10-01 08:00:00,,,{i}.0,1,A,2,B,,," for i in range(1, 3001)]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿" + "\n".join(body) + "\n")
    with open(f"{scratch_dir}/empty.csv", "w", encoding="utf-8"):
        pass
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = read_csv_lines(spark, [path, f"{scratch_dir}/empty.csv"])
        assert lines.rdd.getNumPartitions() > 1
        got = {r.line_no: r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got[0] == HEADER
    assert sorted(got) == list(range(3001))
    assert all(got[i].startswith(f"{i},") for i in range(1, 3001))
    rows = csv.conform(read_csv_lines(spark, path))
    assert rows.where(F.col("trip_id") != F.col("row_no").cast("string")).count() == 0
