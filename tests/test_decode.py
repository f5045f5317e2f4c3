"""Message decoding and validation rules, one case per rule."""

import math

import pytest

from fixtures import DECODE_CASES
from pedalcast.operators import trips


def _decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")
    return {r.msg_id: r for r in trips.classify_messages(df, "value").collect()}


def test_decode_cases(spark):
    got = _decode(spark, [v for v, _ in DECODE_CASES])
    for i, (value, expected) in enumerate(DECODE_CASES):
        r = got[i]
        if expected is None:
            assert r.reason is not None, value
        else:
            assert r.reason is None, (value, r.reason)
            assert (r.day, r.duration_sec) == expected, value
            if expected[1] == 0:
                assert math.copysign(1, r.duration_sec) == math.copysign(1, expected[1])


@pytest.mark.parametrize(
    "value,reason",
    [
        (None, "empty"),
        ("  \t ", "empty"),
        ("{'a':1}", "malformed"),
        ("[1]", "malformed"),
        ("null", "malformed"),
        ('{"tripduration":"1"}', "bad_start_time"),
        ('{"start_time":null,"tripduration":"1"}', "bad_start_time"),
        ('{"start_time":"2019-10","tripduration":"1"}', "bad_start_time"),
        ('{"start_time":"2019-10-01"}', "bad_duration"),
        ('{"start_time":"2019-10-01","tripduration":"12x"}', "bad_duration"),
        ('{"start_time":"          x","tripduration":"1"}', "blank_day"),
        ('{"start_time":"2019-10-01","tripduration":"-5.0"}', "negative_duration"),
    ],
)
def test_first_failing_reason(spark, value, reason):
    assert _decode(spark, [value])[0].reason == reason


def test_stations_default_to_empty_and_keep_spelling(spark):
    r = _decode(spark, ['{"start_time":"2019-10-01 x","tripduration":"1","from_station_name":null,'
                        '"to_station_name":" A \\u00e9 "}'])[0]
    assert (r.from_station, r.to_station) == ("", " A é ")


def test_blank_means_java_white_space(spark):
    df = spark.createDataFrame(
        [("\t ",), (" ",), ("",), (None,), (" a ",)], "s string"
    )
    from pedalcast.functions import not_blank

    assert [r[0] for r in df.select(not_blank("s")).collect()] == [False, True, False, False, True]


def test_decoding_parses_json_once(spark):
    df = spark.createDataFrame([(1, '{"start_time":"2019-10-01","tripduration":"1"}')], "msg_id long, value string")
    plan = trips.valid(trips.classify_messages(df, "value"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "EvalPython" not in plan
