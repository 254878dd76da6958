"""Analytics checked against brute force, exact answers or known curves (inputs made up)."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from casetide.operators import analytics as A
from casetide.operators import models as M
from casetide.operators import places as P
from casetide.plans import feed, topic


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


NAMES = ["Anbrama", "Anbrama ", "anbrama", "Anbrma", "Anbramas", "Ánbrama", "Bxbrama", "Tulsu", "Tulsa", "Tul", "Tu",
         "St. Ann", "St Ann", "Ostra, North", "Ostra,North", "x", "y", "xy", "Gelo", "Gelö"]


def test_similar_place_names_equals_brute_force(spark):
    places = spark.createDataFrame(
        [(c, s, "", f"{c}.{s}.", 1) for c in ("Land", "Isle") for s in NAMES] + [("Land", "", "", "Land..", 1)],
        "country string, state string, city string, location_key string, reports long",
    )
    got = {(r.country, r.state_a, r.state_b) for r in P.similar_place_names(places).collect()}
    want = {(c, a, b) for c in ("Land", "Isle") for a in NAMES for b in NAMES if a < b and _lev(a, b) == 1}
    assert got == want


def test_name_variants_fold_case_space_and_unicode_form(spark):
    names = ["Gelo", " gelo", "GELO ", "Ｇｅｌｏ", "Other"]
    places = spark.createDataFrame([("Land", n, "", f"Land.{n}.", i + 1) for i, n in enumerate(names)],
                                   "country string, state string, city string, location_key string, reports long")
    out = P.location_name_variants(places).collect()
    assert len(out) == 1
    assert out[0].folded == "land.gelo."
    assert out[0].variants == 4 and out[0].reports == 1 + 2 + 3 + 4
    assert list(out[0].names) == sorted(f"Land.{n}." for n in names[:4])
    assert unicodedata.normalize("NFKC", "Ｇｅｌｏ") == "Gelo"


def test_growth_fit_recovers_an_exponential(spark):
    start = dt.date(2025, 1, 1)
    rows = [("Land", start + dt.timedelta(days=i), 1, int(round(100 * math.exp(0.2 * i))), 0, 0, None)
            for i in range(20)]
    totals = spark.createDataFrame(
        rows, "country string, report_date date, places long, confirmed long, deaths long, recovered long, active long")
    r = A.growth_rate_fit(totals).first()
    assert r.n_days == 14
    assert r.growth == pytest.approx(0.2, abs=1e-3)
    assert r.r2 == pytest.approx(1.0, abs=1e-6)
    fc = M.forecast_confirmed_7d(totals.withColumnRenamed("report_date", "day")).orderBy("horizon").collect()
    assert len(fc) == 7 and fc[0].confirmed_forecast == pytest.approx(100 * math.exp(0.2 * 20), rel=0.01)


def test_approx_distinct_places_within_error(spark, sf001):
    reports = feed.unify_reports(spark, sf001)
    exact = {r.report_date: r.n for r in reports.groupBy("report_date").agg(
        F.count_distinct("country", "state", "city").alias("n")).collect()}
    est = {r.report_date: r.places_est for r in A.approx_distinct_locations_per_day(reports).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert est[day] == n if n <= 100 else abs(est[day] - n) <= 0.05 * n


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = sum(v < estimate for v in values) + 1
    hi = sum(v <= estimate for v in values)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_quantiles_rank_error(spark, sf001):
    seen = feed.location_first_last_seen(spark, sf001)
    by_country: dict[str, list] = {}
    for r in seen.where(F.col("last_confirmed").isNotNull()).collect():
        by_country.setdefault(r.country, []).append(r.last_confirmed)
    for r in A.approx_country_confirmed_quantiles(seen).collect():
        assert r.places == len(by_country[r.country])
        for q, est in ((0.25, r.q25_est), (0.5, r.q50_est), (0.75, r.q75_est)):
            assert _rank_ok(by_country[r.country], est, q)


def test_latency_percentiles_rank_error(spark, sf001):
    reports = topic.topic_reports(spark, sf001)
    lags: dict = {}
    for r in M_lag(reports).collect():
        lags.setdefault(r.report_date, []).append(r.lag_hours)
    from casetide.operators import messages

    for r in messages.approx_latency_percentiles(reports).collect():
        assert r.messages == len(lags[r.report_date])
        assert _rank_ok(lags[r.report_date], r.p50_est, 0.5)
        assert _rank_ok(lags[r.report_date], r.p95_est, 0.95)


def M_lag(reports):
    from casetide.operators import messages

    return messages.lag_hours(reports)


def test_logistic_fit_finds_a_planted_curve(spark):
    start = dt.date(2025, 1, 1)
    rows = [("Land", "A", "", start + dt.timedelta(days=t), int(round(1000 / (1 + math.exp(-(t - 30) / 5.0)))))
            for t in range(60)]
    facts = spark.createDataFrame(rows, "country string, state string, city string, report_date date, confirmed long")
    r = M.logistic_curve_fit(facts).first()
    assert r.final_size == pytest.approx(1000, rel=0.15)
    assert abs((r.midpoint - start).days - 30) <= 4
