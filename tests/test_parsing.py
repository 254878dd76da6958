"""Hand-written report lines through the parser (all lines are made up for the test)."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from casetide.functions import reports as R
from casetide.operators import normalize as N
from casetide.operators.facts import latest_reports

D = dt.date

# (line, expected location_key, day, counts) or (line, reject reason).
CASES = [
    ("North Vale,Big Land,1/22/2020 17:00,5,1,2", ("Big_Land.North_Vale.", D(2020, 1, 22), (5, 1, 2, None))),
    (",Isle,1/23/20 7:00,3,,", ("Isle..", D(2020, 1, 23), (3, None, None, None))),
    ('"Port, XY",Big Land,2020-02-02T23:43:02,2,0,0', ("Big_Land.Port,_XY.", D(2020, 2, 2), (2, 0, 0, None))),
    (',"Isle, South",2020-03-11T21:13:18,70,6,8,1.5,2.5', ("Isle..", D(2020, 3, 11), (70, 6, 8, None))),
    ('1,Oak Hill,West,Big Land,2020-04-12 23:18:00,1.5,2.5,9,1,2,6,"Oak Hill, West"',
     ("Big_Land.West.Oak_Hill", D(2020, 4, 12), (9, 1, 2, 6))),
    (",,,Isle,3/22/20 23:45,1.5,2.5,1,0,4,-3,Isle", ("Isle..", D(2020, 3, 22), (1, 0, 4, -3))),
    ("2,St. Ann,West,Big Land,2020-04-12,,,4,0,0,4,x,extra", ("Big_Land.West.St._Ann", D(2020, 4, 12), (4, 0, 0, 4))),
    (", Isle,2020-02-28T15:03:26,1,0,0", ("_Isle..", D(2020, 2, 28), (1, 0, 0, None))),
    (",Far,2020-03-01T00:00:00,3000000000,0,0", ("Far..", D(2020, 3, 1), (3000000000, 0, 0, None))),
    (",Isle,1/2/25 7:00, 12 ,+3,-1", ("Isle..", D(2025, 1, 2), (12, 3, -1, None))),
    ("State,Country,Last Update,Confirmed,Deaths,Recovered", "bad_date"),
    (",Isle,13/45/20 1:00,1,0,0", "bad_date"),
    (",Isle,2025-02-30 1:00,1,0,0", "bad_date"),
    (",Isle,n/a,1,0,0", "bad_date"),
    (",Isle,1/23/20 7:00,many,0,0", "bad_count"),
    (",Isle,1/23/20 7:00,12.0,0,0", "bad_count"),
    (",Isle,1/23/20 7:00,1 200,0,0", "bad_count"),
    (",Isle,1/23/20 7:00,9223372036854775808,0,0", "bad_count"),
    ("a,b,c,d,e,f,g", "bad_layout"),
    ("a;b;c;d;e;f", "bad_layout"),
    ("   ", "bad_layout"),
    ('"open,Isle,1/23/20 7:00,1,0,0', "bad_date"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, line) for i, (line, _) in enumerate(CASES)] + [(len(CASES), None)]
    df = spark.createDataFrame(rows, "seq long, line string")
    return {r.seq: r for r in N.parse_reports(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line(parsed, i):
    line, expected = CASES[i]
    r = parsed[i]
    if isinstance(expected, str):
        assert r.reason == expected, line
    else:
        key, day, counts = expected
        assert r.reason is None, line
        assert (r.location_key, r.report_date) == (key, day)
        assert (r.confirmed, r.deaths, r.recovered, r.active) == counts


def test_null_line_is_bad_layout(parsed):
    assert parsed[len(CASES)].reason == "bad_layout"


def test_fields_follow_csv_quoting(spark):
    # Made-up lines exercising quotes: doubled quotes, quotes inside a field, an unclosed quote.
    lines = ['a""b,"c""d",e', '"x,y",,"",z', 'p"q,r"s,t', '"un,closed', 'w,"ab""cd']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    raw = df.select(R.csv_fields("line").alias("f")).collect()
    got = [[None if v is None else v for v in r.f] for r in raw]
    numbered = df.withColumn("row", F.monotonically_increasing_id())
    fields = numbered.select("row", F.posexplode(R.csv_fields("line")).alias("i", "f"))
    unq = fields.select("row", "i", R.unquote("f").alias("u")).orderBy("row", "i").collect()
    rows: dict = {}
    for r in unq:
        rows.setdefault(r.row, []).append(r.u)
    assert [len(g) for g in got] == [3, 4, 2, 1, 2]
    assert list(rows.values()) == [
        ["ab", 'c"d', "e"],
        ["x,y", "", "", "z"],
        ["pq,rs", "t"],
        ["un,closed"],
        ["w", 'ab"cd'],
    ]


def test_width_counts_commas_outside_closed_quotes(spark):
    df = spark.createDataFrame([(',"Isle, South",x,1,2,3',), ("a,b,c,d,e,f,g",), ('"open,a,b,c,d,e',)], "line string")
    assert [r.w for r in df.select(R.csv_width("line").alias("w")).collect()] == [6, 7, 6]


def test_accepted_and_rejected_partition_the_lines(spark, sf001):
    from casetide.plans import feed

    lines = feed.report_lines(spark, sf001)
    acc = N.unify_reports(lines).select("path", "line_no")
    rej = N.rejected_reports(lines).select("path", "line_no")
    assert acc.count() + rej.count() == lines.count()
    assert acc.intersect(rej).count() == 0
    assert acc.union(rej).distinct().count() == lines.count()


def test_utc_day_and_hour_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(1,)], "x int").select(
        F.timestamp_micros(F.lit(1_736_463_000_000_000)).alias("ts")  # 2025-01-09 22:50:00 UTC
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = df.select(R.utc_day("ts").alias("d"), F.unix_micros(R.utc_hour("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.d == D(2025, 1, 9)
    assert r.h == 1_736_460_000_000_000


def test_the_code_of_the_parser_is_small_enough_to_be_compiled(spark, sf001, capsys):
    # The Java machine interprets methods of more than 8000 bytes, which takes many times as long.
    N.unify_reports(N.read_report_files(spark.read.parquet(f"{sf001}/report_lines.parquet"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_stamps_and_counts_at_the_edge_of_what_is_readable(spark):
    heads = {"2025-1-2": D(2025, 1, 2), "12/31/99": D(2099, 12, 31), "1/2/2025\n": D(2025, 1, 2), "1/2/025": None, "2025-01-02x": None, "": None}
    got = spark.createDataFrame([(h,) for h in heads], "h string").select("h", R.day_of_head("h"))
    assert dict(map(tuple, got.collect())) == heads
    counts = {"\t7\n": (7, False), " ": (None, False), "\u0085": (None, True), "\x015": (None, True), "1e3": (None, True), None: (None, False)}
    got = spark.createDataFrame([(c,) for c in counts], "t string").withColumn("n", R.count_of("t")).select("t", "n", R.count_bad("t", "n"))
    assert {t: (n, bad) for t, n, bad in got.collect()} == counts


def test_only_lines_with_a_quote_among_their_first_eleven_fields_count_as_quoted(spark):
    lines = {"a,b": False, 'a,"b"': True, ",,,,,,,,,,x,y": False, ',,,,,,,,,,x,"y, z"': False, ',,,,,,,,,,"x",y': True, ',,,,,,,,,,x"': True}
    got = spark.createDataFrame([(x,) for x in lines], "line string").select("line", R.quote_among_fields("line"))
    assert dict(map(tuple, got.collect())) == lines


def test_reports_are_sorted_by_a_hash_before_their_names(spark, capsys):
    # Names that begin alike, as most do, take many times as long to compare.
    reports = spark.createDataFrame([], "seq long, path string, country string, state string, city string, report_date date, "
                                        "confirmed long, deaths long, recovered long, active long")
    latest_reports(reports.repartition(2)).explain()
    orders = re.findall(r"Sort \[(\w+)", capsys.readouterr().out)
    assert orders and set(orders) == {"_hash"}
