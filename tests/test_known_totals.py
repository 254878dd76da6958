"""Hand-written answers for running totals, flat series and re-issued report files. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from casetide.operators import analytics as A
from casetide.plans import ingest
from casetide.sources import store
from casetide.sources.topic import topic_options
from casetide.streaming import jobs

DAY = dt.date(2025, 1, 1)
FACTS = "country string, state string, city string, report_date date, confirmed long, deaths long, recovered long, active long"
HEADER = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"


def test_silent_places_keep_their_latest_counts(spark):
    day = [DAY + dt.timedelta(days=k) for k in range(5)]
    rows = [("L", "a", "", day[0], 10, None, 1, None), ("L", "a", "", day[4], 7, 2, None, None),
            ("L", "b", "", day[2], None, 1, 1, None), ("L", "c", "", day[2], 2**62, 0, 0, None), ("L", "d", "", day[4], 2**62, 0, 0, None)]
    got = [tuple(r)[2:] for r in A.country_known_totals(spark.createDataFrame(rows, FACTS)).orderBy("day").collect()]
    big = 2**62
    assert got == [(1, 1, 10, None, 1), (1, 0, 10, None, 1), (3, 2, 10 + big, 1, 2), (3, 0, 10 + big, 1, 2), (4, 2, Decimal(7 + 2 * big), 3, 2)]


def test_r2_of_a_nearly_flat_series(spark):
    counts = [1000000, 1000001, 1000000, 1000001, 1000000, 1000000]
    totals = spark.createDataFrame([("L", DAY + dt.timedelta(days=k), c) for k, c in enumerate(counts)], "country string, report_date date, confirmed long")
    xs, ys = range(6), [math.log(c) for c in counts]
    mx, my = sum(xs) / 6, sum(ys) / 6
    want = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) ** 2 / (sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert A.growth_rate_fit(totals).first().r2 == pytest.approx(want, rel=1e-3)


def test_a_file_that_comes_again_replaces_its_lines(spark, scratch):
    def load(path, *lines):
        raw = spark.createDataFrame([(path, k, line) for k, line in enumerate([HEADER, *lines])], "path string, line_no int, line string")
        ingest.upsert_lines(spark, raw, f"{scratch}/facts", f"{scratch}/rejects")

    def rejects():
        return sorted((r.path, r.line_no) for r in store.read_or_empty(spark, f"{scratch}/rejects", ingest.REJECTS_DDL).collect())

    dated, undated = "daily_reports/x/03-01-2025.csv", "daily_reports/x/extra.csv"
    load(dated, "A,L,2025-03-01T10:00:00,50,1,1", "B,L,2025-03-01T10:00:00,many,1,1")
    load(undated, "C,L,never,5,1,1")
    load("daily_reports/x/more.csv", "D,L,never,5,1,1")
    assert rejects() == [(dated, 2), ("daily_reports/x/extra.csv", 1), ("daily_reports/x/more.csv", 1)]
    load(dated, "A,L,2025-03-01T10:00:00,5,1,1", "B,L,2025-03-01T10:00:00,9,1,1")
    assert rejects() == [("daily_reports/x/extra.csv", 1), ("daily_reports/x/more.csv", 1)]
    facts = store.read_or_empty(spark, f"{scratch}/facts", ingest.FACTS_TABLE_DDL)
    assert {r.state: r.confirmed for r in facts.collect()} == {"A": 5, "B": 9}


def test_hours_are_counted_after_a_crash_between_landing_and_counting(spark, sf0001, scratch):
    from casetide.plans.runs import topic_stream

    batch = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    jobs.land_messages(spark, batch, f"{scratch}/landed")
    jobs.stream_hourly_message_counts(spark, topic_stream(spark, sf0001), f"{scratch}/landed", f"{scratch}/counts",
                                      f"{scratch}/checkpoint", available_now=True).awaitTermination()
    counted = store.read_or_empty(spark, f"{scratch}/counts", jobs.HOURLY_DDL).groupBy().sum("messages").first()[0]
    assert counted == batch.select("topic", "partition", "offset").distinct().count()


def test_lost_offsets_are_an_error():
    assert topic_options("server:1")["failOnDataLoss"] == "true"
