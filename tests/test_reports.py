"""Reports without reference SQL, checked against brute force in Python."""

import collections

from pyspark.sql import functions as F

from pedalcast.operators import daily, quality
from pedalcast.plans import batch
from pedalcast.plans import quality as qplans
from pedalcast.sources import tables


def test_approximate_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.day: (r.p50_duration_sec, r.p90_duration_sec) for r in qplans.approx_duration_quantiles_by_day(spark, d).collect()}
    per_day = collections.defaultdict(list)
    for r in batch.valid_trip_rows(spark, d).select("day", "duration_sec").collect():
        per_day[r.day].append(r.duration_sec)
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        n = len(values)
        for q, v in zip((0.5, 0.9), got[day]):
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n, (day, q)


def test_approximate_distinct_start_stations(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.day: r.stations for r in qplans.approx_distinct_start_stations_by_day(spark, d).collect()}
    exact = collections.defaultdict(set)
    for r in batch.valid_trip_rows(spark, d).collect():
        if any(not c.isspace() for c in r.from_station):
            exact[r.day].add(r.from_station)
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_station_name_variants(spark, data_root):
    d = f"{data_root}/odd"
    got = {r.normal: (list(r.variants), r.uses) for r in qplans.station_name_variants(spark, d).collect()}
    uses, spellings = collections.Counter(), collections.defaultdict(set)
    for r in tables.trip_rows(spark, d).select("from_station_name", "to_station_name").collect():
        for name in (r.from_station_name, r.to_station_name):
            if name is not None and any(not c.isspace() for c in name):
                norm = " ".join(name.split()).lower()
                spellings[norm].add(name)
                uses[norm] += 1
    expected = {k: (sorted(v), uses[k]) for k, v in spellings.items() if len(v) >= 2}
    assert got == expected


def test_late_arrivals_match_delivery_scan(spark, data_root):
    d = f"{data_root}/odd"
    got = {r.day: (r.trip_count, r.late_trips) for r in batch.late_trips(spark, d).collect()}
    from pedalcast.operators import trips

    msgs = tables.trip_messages(spark, d).where("topic = 'Topic1'")
    rows = trips.valid(trips.classify_messages(msgs.select("msg_id", "append_ts", F.col("msg_value").alias("value")), "value"))
    seen, counts, late = None, collections.Counter(), collections.Counter()
    for r in sorted(rows.select("append_ts", "msg_id", "day").collect()):
        counts[r.day] += 1
        if seen is not None and seen > r.day:
            late[r.day] += 1
        seen = r.day if seen is None or r.day > seen else seen
    assert got == {k: (counts[k], late[k]) for k in counts}


def test_update_changelog_ends_at_batch_counts(spark, data_root):
    d = f"{data_root}/sf0.001"
    updates = batch.trip_count_updates(spark, d)
    last = {}
    for r in updates.orderBy("batch_date").collect():
        last[r.day] = r.trip_count
    assert last == {r.day: r.trip_count for r in daily.trip_count_by_day(batch.valid_trips(spark, d)).collect()}


def test_topic_copy_mismatch_counts(spark):
    rows = [("Topic1", "k", "v"), ("Topic1", "k", "v"), ("Topic2", "k", "v"), ("Topic2", None, None), ("Topic1", "a", "b"), ("Topic2", "a", "b")]
    rows = [(i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(rows, "msg_id long, topic string, msg_key string, msg_value string")
    got = {(r.msg_key, r.msg_value): (r.topic1_copies, r.topic2_copies) for r in quality.topic_copy_mismatch(df).collect()}
    assert got == {("k", "v"): (2, 1), (None, None): (0, 1)}
