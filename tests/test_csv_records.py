"""Records of real CSV files, however Spark splits them, against reading each file in one go."""

import csv
import io
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from pedalcast.plans import ingest
from pedalcast.sources import topics
from pedalcast.sources.csv_files import read_csv_records

HEADER = "trip_id,start_time,end_time,bikeid,tripduration,from_station_id,from_station_name,to_station_id,to_station_name,usertype,gender,birthyear"


def expected_records(text):
    """All records by walking through the characters once."""
    records, start, inside = [], 0, False
    text = text.removeprefix("\ufeff")
    for i, c in enumerate(text):
        inside ^= c == '"'
        if c == "\n" and not inside:
            records.append(text[start:i].removesuffix("\r"))
            start = i + 1
    return records + [text[start:]] * (start < len(text))


@pytest.fixture()
def files(scratch_dir):
    """Made-up files with breaks, quotes and odd ends."""
    rng = random.Random(4)
    texts = ["", "a", "a\n", "\n", "\n\n", "\ufeff\"a\nb\",c\r\nd\r", 'x,"never\nclosed\n\n', '"""\n"""\r\n\r\n"\r\n"\r\n']
    texts += ["".join(rng.choices(['"', "\n", "\r\n", "word", ",", "é"], [3, 4, 1, 9, 4, 2], k=rng.randint(50, 400))) for _ in range(12)]
    for i, text in enumerate(texts):
        with open(os.path.join(scratch_dir, f"{i}.csv"), "wb") as file:
            file.write(text.encode())
    return scratch_dir, texts


@pytest.mark.parametrize("split", ["64", "128m"])
def test_same_records_for_any_split(spark, files, split):
    folder, texts = files
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        rows = read_csv_records(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    found = {}
    for r in sorted(rows, key=lambda r: r.line_no):
        found.setdefault(int(r.file_name.rsplit("/", 1)[1][:-4]), []).append((r.line_no, r.line))
    assert found == {i: list(enumerate(expected_records(text))) for i, text in enumerate(texts) if text}
    ends = {i for i, text in enumerate(texts) if text and (not text.endswith("\n") or text.count('"') % 2)}
    assert {int(r.file_name.rsplit("/", 1)[1][:-4]) for r in rows if not r.complete} == ends


def published(spark, out):
    return sorted((r.topic, r.row_no, r.run_no, r.key, json.loads(r.value)["from_station_name"]) for r in topics.read_topics(spark, f"{out}/topics").collect())


def test_files_that_grow_are_published_once(spark, scratch_dir):
    names = ["Elm St", "two\nlines", 'a ""quote""\r\n', "", "last"]
    text = HEADER + "\r\n" + "\r\n".join(f'{i},,,,,,"{name}",,,,,' for i, name in enumerate(names))
    plain = [row["from_station_name"] for row in csv.DictReader(io.StringIO(text, newline=""))]
    os.mkdir(f"{scratch_dir}/files")
    cuts = [50, len(text) // 2, text.index("lines") + 5, len(text)]
    for run_no, cut in enumerate(cuts, 1):
        with open(f"{scratch_dir}/files/1.csv", "w", newline="") as file:
            file.write(text[:cut])
        for _ in range(2):  # a repeated run replaces what it wrote
            ingest.ingest_new_records(read_csv_records(spark, f"{scratch_dir}/files"), scratch_dir, run_no, closed=cut == len(text))
    ingest.ingest_new_records(read_csv_records(spark, f"{scratch_dir}/files"), scratch_dir, len(cuts) + 1, closed=True)
    found = published(spark, scratch_dir)
    assert [(t, n, name) for t, n, _, _, name in found] == [(t, i, name) for t in ("Topic1", "Topic2") for i, name in enumerate(plain, 1)]
    assert len({run for _, _, run, _, _ in found}) > 1


def test_short_headers_are_reported(spark, scratch_dir):
    for name, text in (("short", '"a\nb",c\n1,2\n'), ("good", f"{HEADER}\n\n")):
        os.makedirs(f"{scratch_dir}/files", exist_ok=True)
        with open(f"{scratch_dir}/files/{name}.csv", "w") as file:
            file.write(text)
    ingest.ingest(read_csv_records(spark, f"{scratch_dir}/files"), f"{scratch_dir}/out")
    report = spark.read.json(f"{scratch_dir}/out/rejected").collect()
    assert [(r.file_name.rsplit("/", 1)[1], r.header_columns) for r in report] == [("short.csv", 2)]
    rows = topics.read_topics(spark, f"{scratch_dir}/out/topics").where(F.col("topic") == "Topic1").collect()
    assert [(r.row_no, r.key) for r in rows] == [(1, "row-1")]
