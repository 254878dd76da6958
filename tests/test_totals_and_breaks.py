"""Hand-written answers for huge counts, totals by level and breaks in growth. All rows are made up."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from casetide.operators import analytics as A
from casetide.operators import models as M

DAY = dt.date(2025, 1, 1)
FACTS = "country string, state string, city string, report_date date, confirmed long, deaths long, recovered long, active long"
HUGE = 2**63 - 1


def facts_of(spark, *rows):
    return spark.createDataFrame([("L", place, "", DAY + dt.timedelta(days=day), *counts) for place, day, *counts in rows], FACTS)


def test_huge_counts_give_defined_results(spark):
    facts = facts_of(spark, ("a", 0, -2, 1, 0, 0), ("a", 1, HUGE, 2, 0, -HUGE), ("b", 1, HUGE, 3, None, None), ("c", 0, HUGE // 2, 0, 0, 0), ("c", 1, HUGE, 0, 0, 0))
    new = {(r.state, r.report_date.day): r.new_confirmed for r in A.daily_new_counts(facts).collect()}
    assert new == {("a", 1): None, ("a", 2): None, ("b", 2): None, ("c", 1): None, ("c", 2): HUGE - HUGE // 2}
    assert [(r.report_date.day, r.confirmed, r.deaths) for r in A.country_daily_totals(facts).orderBy("report_date").collect()] == [(1, HUGE // 2 - 2, 1), (2, None, 5)]
    assert A.global_daily_totals(facts).where("confirmed is null").count() == 1
    assert [(r.state, r.doubling_days) for r in A.doubling_time(facts).orderBy("state").collect()] == [("a", 1), ("c", 1)]
    assert [r.new_sum_7d for r in A.rolling_new_confirmed_7d(facts).orderBy("day").collect()] == [0, HUGE - HUGE // 2]
    assert A.active_mismatch(facts).where("diff is null").count() == 1
    falling = facts_of(spark, ("a", 0, HUGE, 0, 0, 0), ("a", 1, -2, 0, 0, 0), ("a", 2, -3, 0, 0, 0))
    assert [r["drop"] for r in A.downward_revisions(falling).orderBy("report_date").collect()] == [None, 1]


def test_each_level_sums_the_next_finer_one(spark):
    facts = facts_of(spark, ("", 0, HUGE, None, 1, 0), ("a", 0, HUGE, None, 2, 0), ("a", 1, 5, 1, 1, 0)).union(
        spark.createDataFrame([("M", "a", "x", DAY, 1, None, None, 0), ("M", "a", "y", DAY, 2, None, None, 0)], FACTS))
    got = {(r.report_date.day, r.level, r.country, r.state, r.city): (r.places, r.confirmed, r.deaths, r.recovered) for r in A.totals_by_level(facts).collect()}
    assert got == {
        (1, "world", None, None, None): (4, 2 * HUGE + 3, None, 3), (2, "world", None, None, None): (1, 5, 1, 1),
        (1, "country", "L", None, None): (2, 2 * HUGE, None, 3), (1, "country", "M", None, None): (2, 3, None, None), (2, "country", "L", None, None): (1, 5, 1, 1),
        (1, "state", "L", "", None): (1, HUGE, None, 1), (1, "state", "L", "a", None): (1, HUGE, None, 2), (2, "state", "L", "a", None): (1, 5, 1, 1),
        (1, "state", "M", "a", None): (2, 3, None, None),
        (1, "place", "L", "", ""): (1, HUGE, None, 1), (1, "place", "L", "a", ""): (1, HUGE, None, 2), (2, "place", "L", "a", ""): (1, 5, 1, 1),
        (1, "place", "M", "a", "x"): (1, 1, None, None), (1, "place", "M", "a", "y"): (1, 2, None, None)}


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(3)
    for n in (2, 6, 13, 14, 20, 26):
        x, y = np.sort(rng.choice(60, n, False)).astype(float), np.cumsum(rng.normal(size=n))
        cuts = [[0, *c] for k in range(3) for c in combinations(range(7, n - 6), k) if all(b - a >= 7 for a, b in zip((0, *c), (*c, n), strict=True)) or not k]
        costs = [sum(1 + np.sum((np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b]) - y[a:b]) ** 2) for a, b in zip(c, [*c[1:], n], strict=True)) for c in cuts]
        cost, starts = M.cheapest_cut(x, y)
        assert abs(cost - min(costs)) < 1e-8 and abs(costs[cuts.index(starts)] - cost) < 1e-8


def test_series_are_cut_together_as_they_are_alone():
    rng = np.random.default_rng(4)
    for n in (2, 13, 30):
        x, y = np.sort([rng.choice(60, n, False) for _ in range(9)]).astype(float), np.cumsum(rng.normal(size=(9, n)), axis=1)
        costs, (series, starts, slopes) = M.cheapest_cuts(x, y)
        for i in range(9):
            cost, cut = M.cheapest_cut(x[i], y[i])
            assert (costs[i], starts[series == i].tolist()) == (cost, cut)
            assert np.allclose(slopes[series == i], [np.polyfit(x[i, a:b], y[i, a:b], 1)[0] for a, b in zip(cut, [*cut[1:], n], strict=True)])
    assert M.cheapest_cuts(x, np.full((9, 30), 0.1))[1][2].tolist() == [0.0] * 9


def test_planted_breaks_are_found(spark):
    steady = [("a", d, round(1000 * np.exp(0.1 * d))) for d in range(40)]
    slowed = [("b", d, round(1000 * np.exp(0.3 * min(d, 20) + 0.02 * max(d - 20, 0)))) for d in range(40)]
    facts = facts_of(spark, *[(*r, 0, 0, 0) for r in steady + slowed], ("c", 0, 5, 0, 0, 0), ("c", 1, 0, 0, 0, 0))
    got = {r.state: r for r in M.growth_breaks(facts).collect()}
    assert set(got) == {"a", "b"} and got["a"].breaks == [] and got["a"].points == 40
    assert [abs((d - DAY).days - 20) <= 1 for d in got["b"].breaks] == [True]
    assert np.allclose(got["b"].rates, [0.3, 0.02], atol=1e-3) and np.allclose(got["a"].rates, [0.1], atol=1e-3)
