"""Moved bikes, long-run shares, forecasts and the live map against plain computations."""

import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalcast.operators import fleet
from pedalcast.plans import batch, streams
from pedalcast.schema import RAW_FIELDS
from pedalcast.sources import tables
from pedalcast.sources.topics import publish_messages
from pedalcast.streaming import daily
from pedalcast.streaming import fleet as live

TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", re.ASCII)


def named(text):
    return bool(text and text.strip())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_relocations(spark, data_root, folder):
    first, bikes = {}, {}
    for r in tables.trip_rows(spark, f"{data_root}/{folder}").orderBy("row_no").collect():
        first.setdefault(tuple(r[f] for f in RAW_FIELDS), r)
    for r in first.values():
        if named(r.bikeid) and TIME.fullmatch(r.start_time or ""):
            bikes.setdefault(r.bikeid, []).append(r)
    expected = []
    for trips in bikes.values():
        trips.sort(key=lambda r: (r.start_time, r.row_no))
        for a, b in zip(trips, trips[1:]):
            left, found = a.to_station_name, b.from_station_name
            if named(left) and named(found) and left != found and TIME.fullmatch(a.end_time or "") and a.end_time <= b.start_time:
                expected.append((b.row_no, b.bikeid, left, a.end_time, found, b.start_time))
    assert sorted(map(tuple, batch.bike_relocations(spark, f"{data_root}/{folder}").collect())) == sorted(expected) and expected


def test_fleet_drift_against_a_linear_system(spark):
    rides = [("A", "B")] * 3 + [("A", "C"), ("B", "A"), ("B", "B"), ("C", "D"), ("E", "A"), ("F", "A")]
    names = sorted({x for ride in rides for x in ride})
    n, chance = len(names), np.zeros((len(names),) * 2)
    for a, b in rides:
        chance[names.index(b), names.index(a)] += 1
    departures, arrivals = chance.sum(0), chance.sum(1)
    step = np.where(departures > 0, 0.85 * chance / np.maximum(departures, 1) + 0.15 / n, 1 / n)
    exact = np.linalg.lstsq(np.vstack([step - np.eye(n), np.ones(n)]), np.r_[np.zeros(n), 1], rcond=None)[0]
    found = fleet.fleet_drift(spark.createDataFrame(rides, "from_station string, to_station string")).orderBy("station").collect()
    assert [(r.station, r.departures, r.arrivals) for r in found] == list(zip(names, departures, arrivals))
    assert np.allclose([r.long_run_share for r in found], exact, rtol=1e-3)
    assert fleet.fleet_drift(spark.createDataFrame([], "from_station string, to_station string")).collect() == []


def test_forecast_beats_repeating_last_week(spark, data_root):
    counts = batch.start_station_counts(spark, f"{data_root}/sf0.01").cache()
    rows = fleet.demand_forecast(counts, "2023-12-25", "2023-10-01").collect()
    known = {(r.station, r.day): r.trip_count for r in counts.collect()}
    stations = {s for s, day in known if "2023-10-01" <= day < "2023-12-25" and TIME.fullmatch(f"{day} 00:00:00")}
    assert len(rows) == 7 * len(stations) and {r.station for r in rows} == stations
    assert all(r.departures == known.get((r.station, r.day), 0) and r.forecast >= 0 for r in rows)
    plain = sum((known.get((r.station, f"2023-12-{int(r.day[-2:]) - 7}"), 0) - r.departures) ** 2 for r in rows)
    assert sum((r.forecast - r.departures) ** 2 for r in rows) < 0.7 * plain
    past = fleet.demand_forecast(counts.where("day < '2023-12-25'"), "2023-12-25", "2023-10-01").collect()
    assert {(r.station, r.day): round(r.forecast, 9) for r in past} == {(r.station, r.day): round(r.forecast, 9) for r in rows}


def test_live_map_for_any_split(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    texts = {r.msg_id: r.value for r in batch.read_trip_topic(spark, data_dir).collect()}
    places = {}
    for r in batch.valid_trips(spark, data_dir).collect():
        trip = json.JSONDecoder().raw_decode(texts[r.msg_id].lstrip())[0]
        bike, end = trip.get("bikeid"), trip.get("end_time")
        if named(bike) and named(r.to_station) and TIME.fullmatch(end or ""):
            place = places.setdefault(bike, (end, r.to_station))
            if end > place[0] or end == place[0] and r.to_station < place[1]:
                places[bike] = end, r.to_station
    expected = {}
    for end, station in places.values():
        bikes, last = expected.get(station, (0, ""))
        expected[station] = bikes + 1, max(last, end)
    assert {r.station: (r.bikes, r.last_return) for r in streams.stream_bikes_at_stations(spark, data_dir).collect()} == expected
    log = tables.trip_messages(spark, data_dir).where("topic = 'Topic1'").select("msg_id", F.col("msg_value").alias("value"))
    for part in (2, 0, 2, 1):  # out of order, and one part twice
        publish_messages(log.where(F.col("msg_id") % 3 == part), f"{scratch_dir}/topic")
        returned = live.returns(daily.read_message_stream(spark, f"{scratch_dir}/topic"))
        daily.finish([live.start_bikes_at_stations(returned, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")])
    assert {r.station: (r.bikes, r.last_return) for r in live.bikes_at_stations(spark, f"{scratch_dir}/out").collect()} == expected
    assert spark.read.parquet(f"{scratch_dir}/out").where("bikes = 0").count() > 0
