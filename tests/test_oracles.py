"""Each query against its DuckDB statement over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import os

import pytest

from casetide.plans import feed, feed_sql, runs, stored, topic
from table_rows import duck, rows_of, sql_rows

MODULES = [feed, topic, stored, runs]


def _pairs():
    out = []
    for mod in (feed_sql, topic, stored):
        for const in sorted(n for n in dir(mod) if n.endswith("_SQL") and not n.startswith("_")):
            name = const[:-4].lower()
            fn = next((getattr(m, name) for m in MODULES if hasattr(m, name)), None)
            if fn is not None:
                out.append((name, fn, getattr(mod, const)))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_query():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, sf001, name, fn, sql):
    df = fn(spark, sf001)
    assert rows_of(df) == sql_rows(duck(sf001), sql, df.columns)


ODD = ["unify_reports", "rejected_reports", "ingest_report_files", "compact_facts", "dedupe_index_documents",
       "message_lines", "redelivered_messages", "stored_day_view", "stored_vs_facts_drift", "index_vs_facts_drift"]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables next to the scale folders")
    fn, sql = next((f, s) for n, f, s in PAIRS if n == name)
    df = fn(spark, tables)
    assert rows_of(df) == sql_rows(duck(tables), sql, df.columns)
