"""Streams that arrive in several batches and out of order, against one batch. All messages are made up."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from casetide.operators import messages as M
from casetide.operators import places as P
from casetide.plans import runs
from casetide.schemas import MESSAGE_SCHEMA
from casetide.sources import store
from casetide.sources.topic import read_landed_messages
from casetide.streaming import jobs as S

START = dt.datetime(2025, 3, 1, 23, 50)


def message(offset, minutes, place="A", count="5", partition=0):
    sent = START + dt.timedelta(minutes=minutes)
    line = f"{place},Land,{sent:%Y-%m-%dT%H:%M:%S},{count},1,1"
    return None, line.encode(), "t", partition, offset, sent, 0


def run_in_batches(spark, folder, batches, job):
    """Each batch of messages becomes a file, and the job is started anew for it."""
    for batch in batches:
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        job(read_landed_messages(spark, f"{folder}/topic", streaming=True)).awaitTermination()


def test_bursts_grow_and_join_over_midnight(spark, scratch):
    def job(messages):
        return S.stream_topic_bursts(spark, messages, f"{scratch}/landed", f"{scratch}/bursts", f"{scratch}/checkpoint", available_now=True)

    late = message(9, 9.9)
    run_in_batches(spark, scratch, [[message(0, 0), message(1, 15), message(2, 19), message(3, 60), message(4, 70)], [late, message(1, 15), message(5, 0, partition=1)]], job)
    got = M.bursts(store.read_or_empty(spark, f"{scratch}/bursts", S.BURSTS_DDL)).collect()
    assert [(r.partition, r.first_ts, r.last_ts, r.messages) for r in got] == [(0, START, START + dt.timedelta(minutes=19), 4)]


def test_an_alarm_is_raised_once_and_taken_back(spark, scratch):
    def job(messages):
        return S.stream_silence_alarms(spark, messages, f"{scratch}/landed", f"{scratch}/heard", f"{scratch}/alarms", f"{scratch}/checkpoint", available_now=True)

    def alarms():
        return sorted((r.state, (r.last_ts - START).days) for r in store.read_or_empty(spark, f"{scratch}/alarms", S.ALARMS_DDL).collect())

    day = 24 * 60
    run_in_batches(spark, scratch, [[message(0, 0), message(1, 0, "B"), message(2, 14 * day, "C")]], job)
    assert alarms() == []
    run_in_batches(spark, scratch, [[message(3, 15 * day, "C", "many")]], job)
    assert alarms() == [("A", 0), ("B", 0)]
    run_in_batches(spark, scratch, [[message(4, 10 * day, "A"), message(5, 30 * day, "B")]], job)
    assert alarms() == [("A", 10), ("B", 0), ("C", 14)]


def test_confirmations_do_not_depend_on_which_feed_is_first(spark, scratch):
    line = "A,Land,2025-03-01T23:50:00,5,,1"
    header = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
    files = [[(f"x/{day}-2025.csv", k, text) for k, text in enumerate([header, line])] for day in ("03-03", "03-04", "03-05")]
    sent = [message(0, 0), message(1, 1, count="6"), message(0, 0)]
    schema = "path string, line_no int, line string"
    for first in ("files", "messages"):
        folder = f"{scratch}/{first}"
        spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{folder}/topic")
        spark.createDataFrame([], schema).write.parquet(f"{folder}/lines")
        steps = [("lines", f, schema) for f in files]
        steps.insert(3 if first == "files" else 0, ("topic", sent, MESSAGE_SCHEMA))
        for name, rows, ddl in steps:
            spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
            S.stream_file_confirmations(
                spark, read_landed_messages(spark, f"{folder}/topic", streaming=True), spark.readStream.schema(schema).parquet(f"{folder}/lines"),
                f"{folder}/sent", f"{folder}/filed", f"{folder}/confirmed", f"{folder}/checkpoint", available_now=True).awaitTermination()
        got = {r.offset: r.file_day for r in store.read_or_empty(spark, f"{folder}/confirmed", S.CONFIRMED_DDL).collect()}
        assert got == {0: dt.date(2025, 3, 3), 1: None}


def test_shared_places_are_estimated_within_bounds(spark, sf001):
    reports = runs.unify_reports(spark, sf001).select("country", "state", "city", F.trunc("report_date", "month").alias("month")).distinct().collect()
    places = {}
    for r in reports:
        places.setdefault(r.month, set()).add((r.country, r.state, r.city))
    got = {(r.month_a, r.month_b): (r.either_est, r.shared_est) for r in runs.shared_places_estimate(spark, sf001).collect()}
    assert set(got) == set(combinations(sorted(places), 2))
    for (a, b), (either, shared) in got.items():
        union = len(places[a] | places[b])
        assert abs(either - union) <= 0.05 * union and abs(shared - len(places[a] & places[b])) <= 0.05 * union


def test_large_periods_stay_within_bounds(spark):
    rows = spark.range(150_000).select(F.lit("L").alias("country"), F.col("id").cast("string").alias("state"), F.lit(None).cast("string").alias("city"),
                                       F.explode(F.when(F.col("id") < 50_000, F.array(F.lit(1), F.lit(2))).when(F.col("id") < 100_000, F.array(F.lit(1))).otherwise(F.array(F.lit(2)))).alias("day"))
    summaries = P.places_by_day(rows.withColumn("report_date", F.date_add(F.lit("2025-01-01").cast("date"), F.col("day"))))
    row = P.shared_places(summaries, F.col("report_date")).first()
    assert row.either_est == pytest.approx(150_000, abs=7_500) and row.shared_est == pytest.approx(50_000, abs=7_500)
    assert not math.isnan(row.shared_est)
