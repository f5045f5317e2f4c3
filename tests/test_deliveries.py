"""Streams over messages in delivery order equal their batch forms, however they are cut and resumed."""

import pytest
from pyspark.sql import functions as F

from pedalcast.plans import batch, streams
from pedalcast.sources import tables
from pedalcast.sources.topics import for_broker, publish_messages
from pedalcast.streaming import daily, deliveries


def rounded(df):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in df.collect())


JOBS = [
    (deliveries.start_late_trips, deliveries.late_trips, batch.late_trips, streams.stream_late_trips),
    (deliveries.start_changelog, deliveries.changelog, batch.trip_count_updates, streams.stream_trip_count_updates),
]


@pytest.mark.parametrize("start,read,batch_form,query", JOBS, ids=["late_trips", "changelog"])
def test_equals_batch_form_for_any_split(spark, data_root, scratch_dir, start, read, batch_form, query):
    data_dir = f"{data_root}/odd"
    expected = rounded(batch_form(spark, data_dir))
    assert rounded(query(spark, data_dir)) == expected and len(expected) > 50
    log = tables.trip_messages(spark, data_dir).where("topic = 'Topic1'")
    log = log.select("msg_id", "log_partition", "msg_offset", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "append_ts").cache()
    place = F.struct("append_ts", "msg_id")
    places = [r.p for r in log.select(place.alias("p")).orderBy("p").collect()]
    cuts = [0, len(places) // 7, len(places) // 7 + 3, len(places) * 2 // 3, len(places)]
    for run, (a, b) in enumerate(zip(cuts, cuts[1:])):  # each run resumes from the checkpoint
        part = spark.createDataFrame([(p.msg_id,) for p in places[a:b]], "msg_id long")
        publish_messages(log.join(part, "msg_id", "left_semi"), f"{scratch_dir}/topic")
        valid = daily.valid_trip_stream(daily.read_message_stream(spark, f"{scratch_dir}/topic"))
        daily.finish([start(valid, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")])
    assert rounded(read(spark, f"{scratch_dir}/out")) == expected


def test_updates_for_a_broker_carry_their_batch(spark, data_root, scratch_dir, monkeypatch):
    """No broker is at hand, so what would be sent is caught; a retried batch sends the same again."""
    sent = []

    def send(messages, path, servers, batch_id):
        sent.extend((r.topic, r.key, r.value, bytes(r.headers[0].value)) for r in for_broker(messages, batch_id).collect())

    monkeypatch.setattr(daily, "write_topics", send)
    stream = streams.topic_stream(spark, f"{data_root}/sf0.001")
    daily.finish(daily.start_daily_results(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoints", kafka_servers="broker:9092"))
    stored = daily.latest_messages(spark, f"{scratch_dir}/out").collect()
    assert sorted(sent) == sorted((r.topic, r.key, r.value, b"0") for r in stored) and len({m[0] for m in sent}) == 4
