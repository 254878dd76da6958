"""Both feeds in one table, documents of changed places only, and the directory of places. All lines are made up."""

from __future__ import annotations

import datetime as dt

from casetide.operators.normalize import read_report_files
from casetide.operators.places import place_directory
from casetide.plans import both_feeds as B
from casetide.plans import ingest as I
from casetide.schemas import MESSAGE_SCHEMA
from casetide.sources import store

RAW = "path string, line_no int, line string"


def lines(spark, day, *texts):
    return spark.createDataFrame([(f"a/{day}.csv", n, t) for n, t in enumerate(("header", *texts))], RAW)


def test_either_feed_may_come_first_and_again(spark, scratch):
    files = lines(spark, "03-02-2025", "A,Land,2025-03-01,5,1,", "B,Land,2025-03-01,7,1,1", "bad")
    sent = [("A", 9, dt.datetime(2025, 3, 2, 23)), ("B", 8, dt.datetime(2025, 3, 3, 1)), ("C", 3, dt.datetime(2025, 3, 1, 1))]
    rows = [(None, f"{place},Land,2025-03-01,{count},0,0".encode(), "t", 0, n, ts, 0) for n, (place, count, ts) in enumerate(sent)]
    messages = spark.createDataFrame([*rows, rows[0], (None, b"", "t", 0, 9, sent[0][2], 0)], MESSAGE_SCHEMA)

    def load(folder, feeds):
        for feed in feeds:
            job, rows = (B.load_files, files) if feed == "f" else (B.load_messages, messages)
            job(spark, rows, f"{folder}/facts", f"{folder}/{feed}")
        assert [store.read_or_empty(spark, f"{folder}/{f}", "reason string").count() for f in "fm"] == [1, 1]
        facts = store.read_or_empty(spark, f"{folder}/facts", B.JOINT_FACTS_DDL).orderBy("state").collect()
        return [(r.state, r.confirmed, r.recovered, r.source, r.arrived.day) for r in facts]

    want = [("A", 5, None, "file", 2), ("B", 8, 0, "topic", 3), ("C", 3, 0, "topic", 1)]
    assert load(f"{scratch}/1", "fmf") == want
    assert load(f"{scratch}/2", "mfm") == want


def test_only_changed_documents_are_sent(spark, scratch):
    facts, rejects, index = (f"{scratch}/{n}" for n in ("facts", "rejects", "index"))

    def documents(where=index):
        return {(r.STATE, r.CONFIRMED, r.RECOVERED) for r in store.read_or_empty(spark, where, I.DOC_TABLE_DDL, "json").collect()}

    first = lines(spark, "03-01-2025", "A,Land,2025-03-01,5,1,", "B,Land,2025-03-01,7,1,1", "C,Land,2025-03-01,2,0,0")
    I.index_batch_changes(spark, first, facts, rejects, index)
    assert documents() == {("A", 5, None), ("B", 7, 1), ("C", 2, 0)}
    # A repeats its counts later, B changes, D is new, and C is not mentioned.
    second = lines(spark, "03-02-2025", "A,Land,2025-03-01,5,1,", "B,Land,2025-03-01,7,1,", "D,Land,2025-03-01,1,0,0", "bad")
    I.index_batch_changes(spark, second, facts, rejects, f"{scratch}/sent")
    assert documents(f"{scratch}/sent") == {("B", 7, None), ("D", 1, 0)}
    for batch in (second, first):  # neither a repeated batch nor an older one sends anything
        I.index_batch_changes(spark, batch, facts, rejects, f"{scratch}/again")
    assert documents(f"{scratch}/again") == set()


def test_a_document_replaces_only_itself(spark, scratch):
    def put(*rows):
        docs = [(name, "2025-03-01", "Land", name, "", count, None, None, None) for name, count in rows]
        I.put_documents(spark, spark.createDataFrame(docs, I.DOC_TABLE_DDL), scratch + "/index")

    put(("A", 1), ("B", 2))
    put(("B", 3), ("C", None))
    got = store.read_or_empty(spark, scratch + "/index", I.DOC_TABLE_DDL, "json").collect()
    assert sorted((r.doc_id, r.CONFIRMED) for r in got) == [("A", 1), ("B", 3), ("C", None)]


def test_directory_takes_the_last_readable_coordinates(spark):
    raw = lines(
        spark, "03-01-2025",
        '00123,X,S,Land,2025-03-01,1.5, -2 ,5,1,1,3,"X, S"', "  ,X,S,Land,2025-03-01,91,0,5,1,1,3,label", "7,X,S,Land,bad,3,3,5,1,1,3,label",
        "S,Land,2025-03-01,1,1,1,+10.25,180", "S,Land,2025-03-01,1,1,1,1e1,2", "T,Land,2025-03-01,1,1,1",
    )
    got = {(r.state, r.city): (r.lat, r.lon, r.place_code) for r in place_directory(read_report_files(raw)).collect()}
    assert got == {("S", "X"): (1.5, -2.0, "00123"), ("S", ""): (10.25, 180.0, None), ("T", ""): (None, None, None)}
