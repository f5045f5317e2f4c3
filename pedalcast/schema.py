"""Schemas and fixed names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 raw trip fields, in the order they are written to a message.
RAW_FIELDS: tuple[str, ...] = (
    "trip_id",
    "start_time",
    "end_time",
    "bikeid",
    "tripduration",
    "from_station_id",
    "from_station_name",
    "to_station_id",
    "to_station_name",
    "usertype",
    "gender",
    "birthyear",
)

RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in RAW_FIELDS])

# The two ingest topics every trip is published to; analytics read the first.
INGEST_TOPICS: tuple[str, str] = ("Topic1", "Topic2")
INPUT_TOPIC = INGEST_TOPICS[0]

# Result topics of the four daily results, in the order avg, count, top start, top three.
AVG_TOPIC = "lab4-avg-duration-by-day"
COUNT_TOPIC = "lab4-trip-count-by-day"
TOP_START_TOPIC = "lab4-top-start-station-by-day"
TOP3_TOPIC = "lab4-top3-stations-by-day"
RESULT_TOPICS: tuple[str, ...] = (AVG_TOPIC, COUNT_TOPIC, TOP_START_TOPIC, TOP3_TOPIC)

# A CSV header needs at least this many names before a file is ingested.
MIN_HEADER_COLUMNS = 12

# Default cap on data rows ingested per file; zero or negative means all rows.
DEFAULT_MAX_RECORDS = 500

PARSED_TRIP_COLUMNS = ("day", "duration_sec", "from_station", "to_station")

TOP_STATIONS_TYPE = T.ArrayType(
    T.StructType([T.StructField("station", T.StringType()), T.StructField("count", T.LongType())])
)

CUSTOMERS_DDL = "customer_id BIGINT, first_name STRING, last_name STRING, email STRING"
CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email")
