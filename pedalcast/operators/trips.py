"""Decoding and validating trips.

A message value is one strict JSON object; a raw trip record carries the same
fields as columns.  Both are reduced to a parsed trip
``(day, duration_sec, from_station, to_station)`` and a ``reason``: null for a
trip every daily result may count, otherwise the first rule it fails, in order:

``empty``            the message value is null or blank (messages only)
``malformed``        not one strict JSON object (messages only)
``bad_start_time``   start_time missing, null or shorter than 10 characters
``bad_duration``     tripduration missing, null, not a decimal number, or not finite
``blank_day``        the 10-character day is only white space
``negative_duration``

The first four reasons mean the record does not decode; the last two mean it
decodes but is not valid.  The JSON text is parsed once per message, and every
filter below reads the parsed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import day_of, duration_text, is_blank, is_decimal_number, not_blank, or_empty

# Reasons a record decodes but is not counted.
INVALID_REASONS = ("blank_day", "negative_duration")
# Reasons a record does not decode at all.
UNDECODABLE_REASONS = ("empty", "malformed", "bad_start_time", "bad_duration")

_CORRUPT = "_corrupt_record"
MESSAGE_FIELDS = ("start_time", "tripduration", "from_station_name", "to_station_name", _CORRUPT)
# Strict JSON: no single quotes, no bare NaN/Infinity; a malformed value keeps its
# text in the corrupt-record field.  Names match case-sensitively, the last of a
# repeated name wins, text after the first complete object is ignored, and a
# number or boolean where text is expected is read as its JSON text.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}


def _pin(df: DataFrame, *exprs: Column) -> DataFrame:
    """Evaluate ``exprs`` once per row as new columns.

    A filter on a projected column is pushed below the projection with the
    expression copied into the predicate; a generator output cannot be, so an
    expensive expression placed in ``inline(array(struct(...)))`` runs once.
    """
    return df.select(*df.columns, F.inline(F.array(F.struct(*exprs))))


def _classify(df: DataFrame, start: Column, tripduration: Column, from_name: Column, to_name: Column,
              pre_reason: Column | None) -> DataFrame:
    """Pin the parsed fields next to ``df``'s columns and add ``reason``."""
    text = duration_text(tripduration)
    df = _pin(
        df,
        day_of(start).alias("day"),
        start.isNull().alias("_no_start"),
        is_decimal_number(text).alias("_decimal"),
        F.regexp_replace(text, "[dDfF]$", "").try_cast("double").alias("_value"),
        or_empty(from_name).alias("from_station"),
        or_empty(to_name).alias("to_station"),
        *([pre_reason.alias("_pre")] if pre_reason is not None else []),
    )
    value = F.col("_value")
    finite = F.col("_decimal") & value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    day = F.col("day")
    reason = (
        F.when(F.col("_no_start") | day.isNull(), F.lit("bad_start_time"))
        .when(~finite, F.lit("bad_duration"))
        .when(is_blank(day), F.lit("blank_day"))
        .when(value < 0, F.lit("negative_duration"))
    )
    if pre_reason is not None:
        reason = F.coalesce(F.col("_pre"), reason)
    parsed = ("day", "from_station", "to_station")
    keep = [c for c in df.columns if not c.startswith("_") and c not in parsed]
    return df.select(
        *keep,
        "day",
        F.when(finite, value).alias("duration_sec"),
        "from_station",
        "to_station",
        reason.alias("reason"),
    )


def classify_messages(messages: DataFrame, value_col: str = "value", more: tuple[str, ...] = ()) -> DataFrame:
    """Add ``day, duration_sec, from_station, to_station, reason`` to each message, and the text of ``more`` fields.

    The input's other columns are kept; the message key is not used.
    """
    schema = ", ".join(f"{name} STRING" for name in (*MESSAGE_FIELDS, *more))
    parsed = _pin(messages, F.from_json(F.col(value_col), schema, JSON_OPTIONS).alias("_trip"))
    trip = F.col("_trip")
    parsed = parsed.select("*", *(trip[name].alias(name) for name in more))
    pre = F.when(is_blank(value_col), F.lit("empty")).when(
        trip.isNull() | trip[_CORRUPT].isNotNull(), F.lit("malformed")
    )
    return _classify(
        parsed, trip["start_time"], trip["tripduration"], trip["from_station_name"], trip["to_station_name"], pre
    )


def classify_trip_rows(rows: DataFrame) -> DataFrame:
    """Add the parsed trip and ``reason`` to raw trip records; null fields read as ''."""
    return _classify(
        rows,
        or_empty("start_time"),
        or_empty("tripduration"),
        F.col("from_station_name"),
        F.col("to_station_name"),
        None,
    )


def decoded(classified: DataFrame) -> DataFrame:
    """Records that decode into a parsed trip, valid or not."""
    return classified.where(F.col("reason").isNull() | F.col("reason").isin(*INVALID_REASONS))


def valid(classified: DataFrame) -> DataFrame:
    """Trips fit for the daily duration and count: non-blank day, finite duration >= 0."""
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    """Records no daily result counts, with their first failing rule."""
    return classified.where(F.col("reason").isNotNull())


def with_start_station(trips: DataFrame) -> DataFrame:
    """Valid trips naming a start station (the busiest-start-station input)."""
    return trips.where(not_blank("from_station"))


def with_both_stations(trips: DataFrame) -> DataFrame:
    """Valid trips naming both stations; a trip missing either end counts for neither."""
    return trips.where(not_blank("from_station") & not_blank("to_station"))


def endpoints(trips: DataFrame, keep=("day",)) -> DataFrame:
    """Two visits per trip with both ends named, ``side`` 'from' and 'to', both on
    the trip's start day.  ``keep`` names the input columns carried along."""
    both = with_both_stations(trips)
    visits = F.array(
        F.struct(F.lit("from").alias("side"), F.col("from_station").alias("station")),
        F.struct(F.lit("to").alias("side"), F.col("to_station").alias("station")),
    )
    return both.select(*keep, F.inline(visits))

