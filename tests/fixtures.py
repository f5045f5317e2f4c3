"""Small hand-made inputs with their expected results, worked out from the rules."""

from pedalcast.schema import RAW_FIELDS

HEADER = ",".join(RAW_FIELDS)

# Twelve trips covering a round trip, a blank trip id, one missing end, a negative
# and an unparsable duration, a cut start time, a trip crossing midnight, a late
# trip, blank station names and a repeated record.
GOLDEN_CSV = [
    '1001,2019-10-01 08:00:00,2019-10-01 08:20:00,77,"1,200.0",2,B,1,A,Subscriber,,1990',
    "1002,2019-10-01 09:00:00,2019-10-01 09:05:00,78,300.0,2,B,2,B,Customer,,",
    ",2019-10-01 10:00:00,2019-10-01 10:10:00,79,600,1,A,3,C,Subscriber,Female,1985",
    "1004,2019-10-01 11:00:00,2019-10-01 11:00:00,80,0,1,A,,,Customer,,",
    "1005,2019-10-01 12:00:00,2019-10-01 12:06:40,81,400.0,,,4,D,Customer,,",
    "1006,2019-10-01 13:00:00,2019-10-01 12:59:55,82,-5.0,3,C,3,C,Customer,,",
    "1007,2019-10-01 14:00:00,2019-10-01 14:01:00,83,n/a,3,C,3,C,Customer,,",
    "1008,2019-10-02 23:59:00,2019-10-03 00:00:30,84,90.5,3,C,4,D,Subscriber,Male,1970",
    "1009,2019-10,,85,100,1,A,2,B,Customer,,",
    "1010,2019-10-01 15:00:00,2019-10-01 15:13:20,86,800.0,4,D,3,C,Customer,,",
    '1011,2019-10-03 07:00:00,2019-10-03 07:01:00,87,60,," ",," ",Customer,,',
    "1008,2019-10-02 23:59:00,2019-10-03 00:00:30,84,90.5,3,C,4,D,Subscriber,Male,1970",
]

# day -> (avg, count, (top start, count) or None, [(station, visits), ...]) after all 12 rows.
GOLDEN_AFTER_12 = {
    "2019-10-01": (550.0, 6, ("A", 2), [("B", 3), ("A", 2), ("C", 2)]),
    "2019-10-02": (90.5, 2, ("C", 2), [("C", 2), ("D", 2)]),
    "2019-10-03": (60.0, 1, None, []),
}
# The same after the first nine rows.
GOLDEN_AFTER_9 = {
    "2019-10-01": (500.0, 5, ("A", 2), [("B", 3), ("A", 2), ("C", 1)]),
    "2019-10-02": (90.5, 1, ("C", 1), [("C", 1), ("D", 1)]),
}

# (message value, expected (day, duration) or None when dropped).
DECODE_CASES = [
    ('{"start_time":"2019-10-01","tripduration":"1,234.5"}', ("2019-10-01", 1234.5)),
    ('{"start_time":"2019-10-01","tripduration":"1,5"}', ("2019-10-01", 15.0)),
    ('{"start_time":"2019-10-01","tripduration":" 1e3 "}', ("2019-10-01", 1000.0)),
    ('{"start_time":"2019-10-01","tripduration":390}', ("2019-10-01", 390.0)),
    ('{"start_time":"2019-10-01","tripduration":"12d"}', ("2019-10-01", 12.0)),
    ('{"start_time":"not a date at all","tripduration":"1"}', ("not a date", 1.0)),
    ('{"start_time":"2019-10-01","tripduration":"1","tripduration":"2"}', ("2019-10-01", 2.0)),
    ('{"start_time":"2019-10-01","tripduration":"1"} junk', ("2019-10-01", 1.0)),
    ('{"start_time":"2019-10-01","tripduration":"-0.0"}', ("2019-10-01", -0.0)),
    ('{"start_time":"2019-10-1","tripduration":"1"}', None),
    ('{"start_time":"          x","tripduration":"1"}', None),
    ('{"START_TIME":"2019-10-01","tripduration":"1"}', None),
    ('{"start_time":"2019-10-01"}', None),
    ('{"start_time":"2019-10-01","tripduration":"NaN"}', None),
    ('{"start_time":"2019-10-01","tripduration":"Infinity"}', None),
    ('{"start_time":"2019-10-01","tripduration":"1e999"}', None),
    ('{"start_time":"2019-10-01","tripduration":"0x1p3"}', None),
    ('{"start_time":"2019-10-01","tripduration":"7 200"}', None),
    ('{"start_time":"2019-10-01","tripduration":"-1"}', None),
    ("{'start_time':'2019-10-01','tripduration':'1'}", None),
    ('{"start_time":"2019-10-01","tripduration":"1","x":', None),
    ('[{"start_time":"2019-10-01","tripduration":"1"}]', None),
    ('{"start_time":"2019-10-01","tripduration":NaN}', None),
    ("   ", None),
    ("", None),
    (None, None),
]
