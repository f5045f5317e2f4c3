"""Hand-worked trips through ingest, decode, the daily results and the stream."""

from pyspark.sql import functions as F

from fixtures import GOLDEN_AFTER_9, GOLDEN_AFTER_12, GOLDEN_CSV, HEADER
from pedalcast.operators import csv, daily, messages, trips
from pedalcast.sources.topics import publish_messages
from pedalcast.streaming import daily as sd


def golden_lines(spark, rows=GOLDEN_CSV):
    data = [("golden.csv", 0, HEADER)] + [("golden.csv", i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def summary_dict(df):
    out = {}
    for r in df.collect():
        top = (r.top_start_station, r.top_start_count) if r.top_start_station is not None else None
        out[r.day] = (r.avg_duration_sec, r.trip_count, top, [(s.station, s["count"]) for s in r.top_stations])
    return out


def golden_messages(spark, rows=GOLDEN_CSV):
    return messages.encode_trips(csv.conform(golden_lines(spark, rows)), position="row_no", keep=("row_no",))


def test_keys_and_values(spark):
    msgs = {r.row_no: r for r in golden_messages(spark).collect()}
    assert msgs[1].key == "1001"
    assert msgs[3].key == "row-3"
    assert msgs[1].value.startswith('{"trip_id":"1001","start_time":"2019-10-01 08:00:00"')
    assert '"gender":""' in msgs[1].value
    assert '"from_station_name":" "' in msgs[11].value


def test_daily_summary_from_messages(spark):
    msgs = golden_messages(spark)
    valid = trips.valid(trips.classify_messages(msgs, "value"))
    assert summary_dict(daily.daily_summary(valid)) == GOLDEN_AFTER_12


def test_daily_summary_from_raw_records(spark):
    rows = csv.conform(golden_lines(spark))
    valid = trips.valid(trips.classify_trip_rows(rows))
    assert valid.count() == 9
    assert summary_dict(daily.daily_summary(valid)) == GOLDEN_AFTER_12


def test_separate_results_agree_with_summary(spark):
    valid = trips.valid(trips.classify_trip_rows(csv.conform(golden_lines(spark))))
    top = {r.day: (r.station, r.trip_count) for r in daily.top_start_station_by_day(daily.start_station_counts(valid)).collect()}
    assert top == {"2019-10-01": ("A", 2), "2019-10-02": ("C", 2)}
    visits = daily.endpoint_station_counts(valid)
    total = visits.agg(F.sum("visit_count")).first()[0]
    assert total == 2 * trips.with_both_stations(valid).count()
    maps = {r.day: r.station_counts for r in daily.station_count_map_by_day(visits).collect()}
    assert maps["2019-10-01"] == {"A": 2, "B": 3, "C": 2, "D": 1}


def test_result_messages(spark):
    valid = trips.valid(trips.classify_trip_rows(csv.conform(golden_lines(spark))))
    msgs = {(r.topic, r.key): r.value for r in messages.encode_results(daily.daily_summary(valid)).collect()}
    assert msgs[("lab4-avg-duration-by-day", "2019-10-01")] == '{"day":"2019-10-01","avgTripDurationSec":550.0}'
    assert msgs[("lab4-trip-count-by-day", "2019-10-01")] == '{"day":"2019-10-01","tripCount":6}'
    assert msgs[("lab4-top-start-station-by-day", "2019-10-01")] == (
        '{"day":"2019-10-01","topStartStation":"A","tripCount":2}'
    )
    assert msgs[("lab4-top3-stations-by-day", "2019-10-01")] == (
        '{"day":"2019-10-01","topStations":[{"station":"B","count":3},'
        '{"station":"A","count":2},{"station":"C","count":2}]}'
    )
    assert ("lab4-top-start-station-by-day", "2019-10-03") not in msgs


def test_running_totals_end_at_batch_result(spark):
    valid = trips.valid(trips.classify_trip_rows(csv.conform(golden_lines(spark))))
    hist = {r.row_no: (r.day, r.trip_count, r.avg_duration_sec) for r in daily.running_daily_totals(valid, chunk_rows=4).collect()}
    assert hist[1] == ("2019-10-01", 1, 1200.0)
    assert hist[2] == ("2019-10-01", 2, 750.0)
    assert hist[10] == ("2019-10-01", 6, 550.0)
    assert hist[12] == ("2019-10-02", 2, 90.5)


def _stream_state(spark, out):
    totals = {r.day: (r.avg_duration_sec, r.trip_count) for r in sd.latest_totals(spark, out, "avg").collect()}
    top = {r.day: (r.station, r.trip_count) for r in sd.latest_top_start(spark, out).collect()}
    top3 = {}
    for r in sd.latest_top3(spark, out).orderBy("day", "rank").collect():
        top3.setdefault(r.day, []).append((r.station, r.visit_count))
    return {d: (a, n, top.get(d), top3.get(d, [])) for d, (a, n) in totals.items()}


def test_stream_in_two_batches_with_restart(spark, scratch_dir):
    topic, out, ckpt = f"{scratch_dir}/topic", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    msgs = golden_messages(spark).select(F.col("row_no").alias("msg_id"), "key", "value")
    publish_messages(msgs.where("msg_id <= 9"), topic)
    sd.run_daily_results(spark, topic, out, ckpt)
    assert _stream_state(spark, out) == GOLDEN_AFTER_9
    publish_messages(msgs.where("msg_id > 9"), topic)
    sd.run_daily_results(spark, topic, out, ckpt)
    assert _stream_state(spark, out) == GOLDEN_AFTER_12
    # Only the days a micro-batch changed are emitted: batch 1 never touched 2019-10-03.
    updates = sd.read_updates(spark, out, "count").groupBy("batch_id").agg(F.collect_set("day").alias("days"))
    per_batch = {r.batch_id: sorted(r.days) for r in updates.collect()}
    assert per_batch[0] == ["2019-10-01", "2019-10-02"]
    assert per_batch[1] == ["2019-10-01", "2019-10-02", "2019-10-03"]


def test_stream_replay_doubles_counts(spark, scratch_dir):
    topic, out, ckpt = f"{scratch_dir}/topic", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    msgs = golden_messages(spark).select(F.col("row_no").alias("msg_id"), "key", "value")
    publish_messages(msgs, topic)
    sd.run_daily_results(spark, topic, out, ckpt, ("count", "top_start"))
    publish_messages(msgs, topic)
    sd.run_daily_results(spark, topic, out, ckpt, ("count", "top_start"))
    counts = {r.day: (r.trip_count, r.avg_duration_sec) for r in sd.latest_totals(spark, out).collect()}
    assert counts == {"2019-10-01": (12, 550.0), "2019-10-02": (4, 90.5), "2019-10-03": (2, 60.0)}
    top = {r.day: (r.station, r.trip_count) for r in sd.latest_top_start(spark, out).collect()}
    assert top == {"2019-10-01": ("A", 4), "2019-10-02": ("C", 4)}
