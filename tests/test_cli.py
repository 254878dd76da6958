"""The command line on made-up report files: a header with a byte-order mark, no final newline."""

from __future__ import annotations

import json
import os

from casetide import cli
from casetide.plans import ingest as I
from casetide.plans.runs import read_facts


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_ingest_files_then_export_a_day_twice(spark, scratch):
    # Made-up files: the first starts with a byte-order mark and ends with a newline,
    # the second has a blank line and no final newline; a line of the second corrects the first.
    _write(f"{scratch}/in/src/03-01-2025.csv",
           "\ufeffProvince/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n"
           "North Vale,Big Land,3/1/2025 17:00,5,1,2\n"
           ",Isle,2025-03-01T08:00:00,3,,\n")
    _write(f"{scratch}/in/src/03-02-2025.csv",
           "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n"
           "\n"
           "North Vale,Big Land,3/1/2025 23:00,6,1,2\n"
           "junk")
    cli.main(["ingest-files", "cli_t", f"{scratch}/in", "--base", f"{scratch}/tables"])
    facts = {(r.country, r.report_date.isoformat()): r for r in read_facts(spark, f"{scratch}/tables/cli_t").collect()}
    assert set(facts) == {("Big Land", "2025-03-01"), ("Isle", "2025-03-01")}
    assert facts[("Big Land", "2025-03-01")].confirmed == 6
    assert facts[("Big Land", "2025-03-01")].seq == 20149 * 2**32 + 2
    rejects = spark.read.schema(I.REJECTS_DDL).parquet(f"{scratch}/tables/cli_t_rejects").collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(3, "bad_layout")]

    for _ in range(2):
        cli.main(["export-day", "cli_t", "2025-03-01", f"{scratch}/index", "--base", f"{scratch}/tables"])
    lines = []
    for root, _, names in os.walk(f"{scratch}/index"):
        for n in names:
            if n.endswith(".json"):
                with open(os.path.join(root, n), encoding="utf-8") as fh:
                    lines += [json.loads(x) for x in fh if x.strip()]
    assert sorted(d["COUNTRY"] for d in lines) == ["Big_Land", "Isle"]
    isle = next(d for d in lines if d["COUNTRY"] == "Isle")
    assert "DEATH" in isle and isle["DEATH"] is None
