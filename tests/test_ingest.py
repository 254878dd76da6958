"""Ingest, upsert, replay and streaming laws of the facts table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from casetide.plans import feed
from casetide.plans import ingest as I
from casetide.plans.runs import read_facts
from casetide.schemas import FACT_COLUMNS
from casetide.sources import store
from casetide.sources.files import read_report_text_files
from casetide.streaming import jobs as S
from table_rows import rows_of


def _rejects(spark, location):
    return store.read_or_empty(spark, location, I.REJECTS_DDL).select("path", "line_no", "line", "reason")


def test_batches_in_any_order_equal_one_batch(spark, sf001, scratch):
    raw = feed.raw_lines(spark, sf001)
    whole = feed.facts(spark, sf001)
    batches = [raw.where(F.abs(F.hash("path")) % 3 == k) for k in (2, 0, 1)]
    for b in batches:
        I.upsert_lines(spark, b, f"{scratch}/facts", f"{scratch}/rejects")
    assert rows_of(read_facts(spark, f"{scratch}/facts")) == rows_of(whole)
    assert rows_of(_rejects(spark, f"{scratch}/rejects")) == rows_of(feed.rejected_reports(spark, sf001))


def test_replaying_a_batch_changes_nothing(spark, sf0001, scratch):
    raw = feed.raw_lines(spark, sf0001)
    I.ingest_report_files(spark, "replay_t", raw, f"{scratch}/facts", f"{scratch}/rejects")
    first = rows_of(read_facts(spark, f"{scratch}/facts")), rows_of(_rejects(spark, f"{scratch}/rejects"))
    I.ingest_report_files(spark, "replay_t", raw, f"{scratch}/facts", f"{scratch}/rejects")
    second = rows_of(read_facts(spark, f"{scratch}/facts")), rows_of(_rejects(spark, f"{scratch}/rejects"))
    assert first == second
    assert rows_of(spark.table("replay_t").select(*FACT_COLUMNS)) == first[0]


def test_late_correction_changes_only_its_place_and_day(spark, scratch):
    # Made-up report files: two days of one file each, then a late correction.
    def lines(rows):
        return spark.createDataFrame(rows, "path string, line_no int, line string")

    header = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
    day1 = [("r/01-10-2025.csv", 0, header), ("r/01-10-2025.csv", 1, "A,Land,1/10/2025 8:00,5,0,1"),
            ("r/01-10-2025.csv", 2, "B,Land,1/10/2025 9:00,7,1,2")]
    day2 = [("r/01-11-2025.csv", 0, header), ("r/01-11-2025.csv", 1, "A,Land,1/11/2025 8:00,6,0,1")]
    late = [("r/01-14-2025.csv", 0, header), ("r/01-14-2025.csv", 1, "A,Land,1/10/2025 7:00,4,,1")]
    I.upsert_lines(spark, lines(day1 + day2), f"{scratch}/facts", f"{scratch}/rejects")
    before = {(r.state, r.report_date.isoformat()): r for r in read_facts(spark, f"{scratch}/facts").collect()}
    days = I.upsert_lines(spark, lines(late), f"{scratch}/facts", f"{scratch}/rejects")
    after = {(r.state, r.report_date.isoformat()): r for r in read_facts(spark, f"{scratch}/facts").collect()}
    assert [d.isoformat() for d in days] == ["2025-01-10"]
    assert after[("A", "2025-01-10")].confirmed == 4 and after[("A", "2025-01-10")].deaths is None
    for k in before:
        if k != ("A", "2025-01-10"):
            assert after[k] == before[k]


def test_ensure_table_defaults_and_keeps_rows(spark, sf0001, scratch):
    rows = feed.facts(spark, sf0001).withColumn("path", F.lit(None).cast("string"))
    rows.write.partitionBy("report_date").parquet(f"{scratch}/facts")
    t = store.ensure_table(spark, "", f"{scratch}/facts", I.FACTS_TABLE_DDL)
    assert spark.catalog.tableExists("covid19")
    again = store.ensure_table(spark, None, f"{scratch}/other", I.FACTS_TABLE_DDL)
    assert rows_of(t.select(*FACT_COLUMNS)) == rows_of(again.select(*FACT_COLUMNS)) == rows_of(rows.select(*FACT_COLUMNS))
    spark.sql("DROP TABLE covid19")


def test_rebuilding_an_empty_day_clears_it(spark, sf0001, scratch):
    raw = feed.raw_lines(spark, sf0001)
    I.upsert_lines(spark, raw, f"{scratch}/facts", f"{scratch}/rejects")
    day = read_facts(spark, f"{scratch}/facts").agg(F.max("report_date")).first()[0]
    only_other_days = raw.where(F.col("line_no") == 0)
    I.rebuild_report_day(spark, only_other_days, day, f"{scratch}/facts")
    left = read_facts(spark, f"{scratch}/facts")
    assert left.where(F.col("report_date") == day).count() == 0
    assert left.count() > 0


def test_folder_stream_equals_batch_and_restart_reads_nothing(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/report_lines.parquet").collect()
    files: dict[str, list] = {}
    for r in raw:
        files.setdefault(r.path, []).append((r.line_no, r.line))
    for path, rows in files.items():
        target = os.path.join(scratch, "in", path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)))
    pattern = f"{scratch}/in/*/*/*.csv"

    def run():
        stream = read_report_text_files(spark, pattern, streaming=True, base=f"{scratch}/in", max_files_per_trigger=40)
        q = S.ingest_report_folder_stream(spark, stream, f"{scratch}/facts", f"{scratch}/rejects",
                                          f"{scratch}/ckpt", available_now=True)
        q.awaitTermination()
        return q

    first = run()
    assert first.lastProgress is not None
    assert rows_of(read_facts(spark, f"{scratch}/facts")) == rows_of(feed.facts(spark, sf0001))
    second = run()
    assert all(p["numInputRows"] == 0 for p in second.recentProgress)
    assert rows_of(read_facts(spark, f"{scratch}/facts")) == rows_of(feed.facts(spark, sf0001))


def test_dedupe_index_removes_repeated_exports(spark, sf0001, scratch):
    from casetide.operators.index import dedupe_index_documents

    docs = spark.read.parquet(f"{sf0001}/index_documents.parquet")
    docs.write.option("ignoreNullFields", "false").partitionBy("DATE").json(f"{scratch}/index")
    I.dedupe_index(spark, f"{scratch}/index")
    after = spark.read.schema(I.INDEX_DDL).json(f"{scratch}/index")
    assert after.count() == after.select("DATE", "COUNTRY", "STATE", "CITY").distinct().count()
    assert rows_of(after.select(*sorted(after.columns))) == rows_of(
        dedupe_index_documents(docs).select(*sorted(after.columns)))


def test_single_line_insert_and_snapshot_view(spark, scratch):
    from casetide.operators.facts import snapshot_sql

    # Made-up report line.
    I.insert_line(spark, "r/03-02-2025.csv", 3, "North Vale,Big Land,3/1/2025 17:00,5,1,", f"{scratch}/f", f"{scratch}/r")
    facts = read_facts(spark, f"{scratch}/f")
    out = snapshot_sql(facts, "2025-03-01", "covid19_view").collect()
    assert [tuple(r) for r in out] == [("Big_Land.North_Vale.", "5", "1", None, None)]
