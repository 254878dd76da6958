"""Queries without a SQL statement: round trips and planted signals (inputs made up)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from casetide.operators import analytics as A
from casetide.operators import models as M
from casetide.plans import feed
from table_rows import rows_of

START = dt.date(2025, 1, 1)


def test_location_series_round_trips_to_facts(spark, sf001):
    facts = feed.facts(spark, sf001)
    series = A.location_series(facts)
    back = series.select(
        "country", "state", "city", F.explode("confirmed").alias("report_date", "confirmed")
    )
    assert rows_of(back) == rows_of(facts.select("country", "state", "city", "report_date", "confirmed"))
    assert series.count() == facts.select("country", "state", "city").distinct().count()


def test_country_series_round_trips_to_totals(spark, sf001):
    totals = feed.country_daily_totals(spark, sf001)
    back = A.country_confirmed_series(totals).select("country", F.explode("confirmed").alias("report_date", "confirmed"))
    assert rows_of(back) == rows_of(totals.select("country", "report_date", "confirmed"))


def _totals(spark, rows):
    return spark.createDataFrame(
        rows, "country string, report_date date, places long, confirmed long, deaths long, recovered long, active long")


def test_sir_rates_recovered_from_planted_series(spark):
    beta, gamma = 0.3, 0.1
    i, r, c = 100.0, 0.0, 100.0
    rows = []
    for t in range(40):
        rows.append(("Land", START + dt.timedelta(days=t), 1, int(round(c)), 0, int(round(r)), None))
        new, rec = beta * i, gamma * i
        i, r, c = i + new - rec, r + rec, c + new
    out = M.sir_model_fit(_totals(spark, rows).withColumnRenamed("report_date", "day")).first()
    assert out.beta == pytest.approx(beta, rel=0.02)
    assert out.gamma == pytest.approx(gamma, rel=0.02)
    assert out.r0 == pytest.approx(3.0, rel=0.05)


def test_clusters_separate_curve_shapes(spark):
    rows = []
    for p in range(6):
        for t in range(30):
            early = 1000 if t > 3 else 100 * t
            late = 10 * t * t
            rows.append(("Land", f"E{p}", "", START + dt.timedelta(days=t), early + p))
            rows.append(("Land", f"L{p}", "", START + dt.timedelta(days=t), late + p))
    facts = spark.createDataFrame(rows, "country string, state string, city string, report_date date, confirmed long")
    got = {r.state: r.cluster for r in M.cluster_location_curves(facts, k=2).collect()}
    assert len({got[f"E{p}"] for p in range(6)}) == 1
    assert len({got[f"L{p}"] for p in range(6)}) == 1
    assert got["E0"] != got["L0"]


def test_anomaly_rules_flag_planted_reports(spark):
    rows = []
    value = 100
    for t in range(30):
        value += 10
        confirmed = value
        if t == 20:
            confirmed = value + 5000  # spike
        if t == 25:
            confirmed = value - 50  # downward revision
        rows.append(("Land", "A", "", START + dt.timedelta(days=t), confirmed, 1, 2, None))
    rows.append(("Land", "B", "", START, 5, 9, 0, None))  # deaths above confirmed
    facts = spark.createDataFrame(
        rows, "country string, state string, city string, report_date date, confirmed long, deaths long, "
              "recovered long, active long")
    flagged = {(r.state, (r.report_date - START).days): r.rule for r in M.anomalous_reports(facts).collect()}
    assert flagged[("A", 20)] == "spike"
    assert flagged[("A", 21)] == "downward_revision"
    assert flagged[("A", 25)] == "downward_revision"
    assert flagged[("B", 0)] == "deaths_above_confirmed"
    assert all(day in (20, 21, 25, 26) for state, day in flagged if state == "A")


def test_logistic_curves_of_many_places_are_fitted_together(spark, capsys):
    # Planted curves; places differ in their number of reports, and one has too few for a curve.
    sizes = {"A": (900.0, 20, 4.0, 60), "B": (5000.0, 35, 8.0, 60), "C": (700.0, 15, 3.0, 45), "D": (100.0, 5, 2.0, 4)}
    rows = [(p, "", "", START + dt.timedelta(days=d), round(k / (1 + math.exp((mid - d) / s)))) for p, (k, mid, s, n) in sizes.items() for d in range(n)]
    fits = M.logistic_curve_fit(spark.createDataFrame(rows, "country string, state string, city string, report_date date, confirmed bigint"))
    got = {r.country: r for r in fits.collect()}
    for p, (k, mid, s, n) in list(sizes.items())[:3]:
        assert got[p].points == n and got[p].final_size == pytest.approx(k, rel=0.01) and got[p].width_days == pytest.approx(s, rel=0.02)
        assert got[p].midpoint == START + dt.timedelta(days=mid)
    assert got["D"].points == 4 and got["D"].final_size is None and got["D"].midpoint is None
    fits.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan
