"""Upserts that a crash cuts short, and files that are read in splits. All rows and lines are made up."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from casetide.plans import ingest
from casetide.schemas import PLACE_DAY
from casetide.sources import store
from casetide.sources.files import read_report_text_files, split_file_lines

FIRST, SECOND = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def merge(spark, location, *rows):
    columns = ingest.FACTS_TABLE_COLUMNS
    facts = [{**dict.fromkeys(columns), "location_key": p, "country": p, "state": "", "city": "", "report_date": d, "confirmed": n, "seq": s} for p, d, n, s in rows]
    batch = spark.createDataFrame([tuple(f[c] for c in columns) for f in facts], ingest.FACTS_TABLE_DDL)
    store.merge_partitions(spark, batch, location, ingest.FACTS_TABLE_DDL, "report_date", PLACE_DAY, ["seq", "path"], columns)


def stored(spark, location):
    return sorted((r.country, r.report_date, r.confirmed) for r in store.read_or_empty(spark, location, ingest.FACTS_TABLE_DDL).collect())


def test_a_crash_before_partitions_are_replaced_loses_nothing(spark, scratch, monkeypatch):
    table = f"{scratch}/facts"
    merge(spark, table, ("L", FIRST, 1, 1), ("L", SECOND, 1, 1))
    with monkeypatch.context() as patched:
        patched.setattr(store, "replace_partitions", lambda *_: (_ for _ in ()).throw(RuntimeError("ended")))
        with pytest.raises(RuntimeError):
            merge(spark, table, ("M", FIRST, 5, 1))
    assert stored(spark, table) == [("L", FIRST, 1), ("L", SECOND, 1)]
    merge(spark, table, ("M", FIRST, 5, 1))
    assert stored(spark, table) == [("L", FIRST, 1), ("L", SECOND, 1), ("M", FIRST, 5)]


def test_a_crash_while_partitions_are_replaced_loses_nothing(spark, scratch, monkeypatch):
    table = f"{scratch}/facts"
    merge(spark, table, ("L", FIRST, 1, 1), ("L", SECOND, 1, 1))

    def ends_after_removal(rows, location, partition_col):
        for name in os.listdir(folder := f"{location}/report_date={FIRST}"):
            os.remove(f"{folder}/{name}")
        raise RuntimeError("ended")

    with monkeypatch.context() as patched:
        patched.setattr(store, "replace_partitions", ends_after_removal)
        with pytest.raises(RuntimeError):
            merge(spark, table, ("M", FIRST, 5, 1))
    assert stored(spark, table) == [("L", SECOND, 1)]
    merge(spark, table, ("N", SECOND, 7, 1))
    assert stored(spark, table) == [("L", FIRST, 1), ("L", SECOND, 1), ("M", FIRST, 5), ("N", SECOND, 7)]
    assert store.finish_upsert(spark, table, ingest.FACTS_TABLE_DDL, "report_date") == 0


def test_lines_of_a_file_read_in_splits_keep_their_numbers(spark, scratch):
    os.makedirs(f"{scratch}/reports/x")
    texts = {"01-01-2025.csv": "".join(f"line {k} é\r\n" if k % 3 else f"{'long ' * (k % 40)}{k}\n" for k in range(5000)),
             "01-02-2025.csv": "\n\na\n\nlast without a break", "01-03-2025.csv": "", "01-04-2025.csv": "\n"}
    for name, text in texts.items():
        with open(f"{scratch}/reports/x/{name}", "w", newline="") as f:
            f.write(text)
    pattern = f"{scratch}/reports/*/*.csv"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = read_report_text_files(spark, pattern, base=f"{scratch}/reports")
        assert got.rdd.getNumPartitions() > 10
        rows = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = spark.read.text(pattern, wholetext=True).select("value", "_metadata")
    assert rows == sorted(map(tuple, split_file_lines(whole, f"{scratch}/reports").collect())) and len(rows) == 5006


def test_a_large_file_is_split_once_and_not_for_each_line(spark, scratch):
    os.makedirs(f"{scratch}/large")
    with open(f"{scratch}/large/01-01-2025.csv", "w") as f:
        f.write("".join(f"State {k},Country,2025-01-01,{k},0,0,1.5,2.5\n" for k in range(40_000)))
    whole = spark.read.text(f"{scratch}/large", wholetext=True).select("value", "_metadata")
    start = time.monotonic()
    last = split_file_lines(whole).selectExpr("count(*)", "max(struct(line_no, line)).line").first()
    assert tuple(last) == (40_000, "State 39999,Country,2025-01-01,39999,0,0,1.5,2.5")
    assert time.monotonic() - start < 20


def files_by_partition(location):
    return {d: sum(f.endswith(".parquet") for f in os.listdir(f"{location}/{d}")) for d in os.listdir(location) if "=" in d}


def test_a_batch_adds_one_file_to_a_day_however_many_tasks_read_it(spark, scratch):
    rows = spark.range(400).selectExpr("id", "date_add(date'2025-01-01', cast(id % 2 as int)) AS day").repartition(8)
    for batch in (rows, rows.union(rows)):  # what is stored comes again, and twice
        store.append_new(spark, batch, f"{scratch}/t", "id bigint, day date", "day", ["id"])
    assert spark.read.parquet(f"{scratch}/t").count() == 400
    assert files_by_partition(f"{scratch}/t") == {"day=2025-01-01": 1, "day=2025-01-02": 1}


def test_a_first_load_is_written_once(spark, scratch):
    merge(spark, f"{scratch}/facts", ("L", FIRST, 1, 1), ("L", FIRST, 3, 2), ("L", SECOND, 1, 1))
    assert stored(spark, f"{scratch}/facts") == [("L", FIRST, 3), ("L", SECOND, 1)]
    assert not os.path.exists(f"{scratch}/facts/{store.PENDING}")
