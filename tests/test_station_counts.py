"""The stored station counts behind the streaming rankings, and the mergeable daily summaries."""

from collections import Counter

import os

from pedalcast.operators import stations
from pedalcast.streaming.daily import StationCounts, leading_stations

SCHEMA = "day string, station string, n long, last_append_date date"


def _rows(df):
    return sorted((r.day, r.station, r.n) for r in df.collect())


def test_batch_rewrites_only_its_days_and_can_be_retried(spark, scratch_dir):
    counts = StationCounts(spark, f"{scratch_dir}/counts")
    counts.update(spark.createDataFrame([("d1", "A", 1, None), ("d1", "B", 2, None), ("d2", "A", 5, None)], SCHEMA), 0)
    second = spark.createDataFrame([("d1", "A", 3, None), ("d3", "C", 1, None)], SCHEMA)
    for _ in range(2):
        assert _rows(counts.update(second, 1)) == [("d1", "A", 3), ("d1", "B", 2), ("d3", "C", 1)]
        assert _rows(counts.current(1)) == [("d1", "A", 3), ("d1", "B", 2), ("d2", "A", 5), ("d3", "C", 1)]
    counts.update(spark.createDataFrame([], SCHEMA), 2)
    everything = [("d1", "A", 3), ("d1", "B", 2), ("d2", "A", 5), ("d3", "C", 1)]
    assert _rows(counts.current(2)) == everything
    for batch_id in range(3, 12):
        counts.update(spark.createDataFrame([("d3", "C", batch_id, None)], SCHEMA), batch_id)
    assert _rows(counts.current(11)) == [*everything[:3], ("d3", "C", 11)]
    folders = [d for d, _, files in os.walk(scratch_dir) if any(f.endswith(".parquet") for f in files)]
    assert len(folders) <= 2 * 3 + 2


def test_ranking_hands_on_no_more_than_the_leading_stations(spark, scratch_dir):
    path, first = f"{scratch_dir}/leading", [("d1", f"S{i}", 10 - i, None) for i in range(9)] + [("d2", "A", 5, None)]
    assert _rows(leading_stations(spark.createDataFrame(first, SCHEMA), path, 0, 2)) == [("d1", "S0", 10), ("d1", "S1", 9), ("d2", "A", 5)]
    # S8 passes all others; S2 draws level with S0, whose name is smaller.
    second = spark.createDataFrame([("d1", "S8", 12, None), ("d1", "S2", 10, None)], SCHEMA)
    for _ in range(2):
        assert _rows(leading_stations(second, path, 1, 2)) == [("d1", "S0", 10), ("d1", "S8", 12)]
        assert _rows(spark.read.parquet(f"{path}/1")) == [("d1", "S0", 10), ("d1", "S8", 12), ("d2", "A", 5)]


def test_summaries_keep_their_error_with_more_stations_than_they_track(spark):
    visits = [(f"2023-10-0{1 + i % 3}", f"rare {i}") for i in range(6000)]
    visits += [(f"2023-10-0{1 + i % 3}", name) for name, n in (("A", 1500), ("B", 1200), ("C", 900)) for i in range(n)]
    exact = Counter(name for _, name in visits)
    top = stations.top3_by_month(stations.daily_summaries(spark.createDataFrame(visits, "day string, station string"), 100), 100)
    found = top.orderBy("rank").collect()
    assert [(r.month, r.rank, r.station) for r in found] == [("2023-10", 1, "A"), ("2023-10", 2, "B"), ("2023-10", 3, "C")]
    assert all(abs(r.visit_count - exact[r.station]) <= r.max_error < 200 for r in found)
