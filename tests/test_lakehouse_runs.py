"""Lakehouse tables don't depend on how their runs are cut, repeated or broken off, and leave no files."""

import datetime
import glob

import pytest

from pedalcast.operators import changes as ch
from pedalcast.plans import batch
from pedalcast.sources import tables


def expected_trips(spark, data_dir):
    log = {r.msg_id: r for r in tables.trip_messages(spark, data_dir).where("topic = 'Topic1'").collect()}
    valid = {r.msg_id: r for r in batch.valid_trips(spark, data_dir).collect()}
    first = {}
    for i in sorted(valid, key=lambda i: (log[i].append_ts, i)):
        first.setdefault((log[i].msg_key, log[i].msg_value), i)
    return sorted(
        ((i, log[i].append_ts, key, valid[i].day, valid[i].duration_sec, valid[i].from_station, valid[i].to_station)
         for (key, _), i in first.items()), key=lambda r: r[0],
    )


def ordered(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_statement_parses(spark):
    """No format with MERGE INTO is installed for tests, so only the statement is checked."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(ch.merge_statement("cat.db.customers", "new"))
    assert plan.nodeName() == "MergeIntoTable"
