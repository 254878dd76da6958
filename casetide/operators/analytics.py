"""Analytics over the facts table: totals, increases, ranks, gaps and growth.

Counts in the facts are cumulative per place, so they are summed across
places of one day, never across days. Per-place and per-country windows are
bounded by the number of calendar days, not by the data volume: a place has at
most one fact per day. Sums, counts and least-squares fits are plain
aggregates that Spark computes partially before each shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.operators.facts import latest_by
from casetide.schemas import COUNTS, PLACE, PLACE_DAY


# Counts may be any 64-bit numbers, so their sums are taken as decimals.
EXACT = "decimal(20,0)"


def _exact_sum(c: str) -> F.Column:
    # sum() skips NULLs and is NULL only when every value is NULL.
    return F.sum(F.col(c).cast(EXACT))


def _sum_or_null(c: str) -> F.Column:
    # A sum that no 64-bit number can hold is NULL.
    return _exact_sum(c).try_cast("bigint").alias(c)


def country_daily_totals(facts: DataFrame) -> DataFrame:
    """Per country and day: places reporting and the sum of each count."""
    return facts.groupBy("country", "report_date").agg(
        F.count(F.lit(1)).alias("places"), *[_sum_or_null(c) for c in COUNTS]
    )


def global_daily_totals(facts: DataFrame) -> DataFrame:
    """Per day: places, distinct countries and the sum of each count."""
    return facts.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("places"),
        F.count_distinct("country").alias("countries"),
        *[_sum_or_null(c) for c in COUNTS],
    )


def totals_by_level(facts: DataFrame) -> DataFrame:
    """Each day's totals of the world, every country, every state and every place, from one pass over the facts.

    ``country``, ``state`` and ``city`` name the group and are NULL on the levels that do
    not use them; '' is a name like any other. Sums are exact, whatever their size.
    """
    groups = [["report_date", *PLACE[:n]] for n in range(4)]
    level = F.grouping_id("report_date", *PLACE)
    names = F.when(level == 0, "place").when(level == 1, "state").when(level == 3, "country").otherwise("world")
    summed = facts.groupingSets(groups, "report_date", *PLACE).agg(
        names.alias("level"), F.count("*").alias("places"), *[_exact_sum(c).cast("decimal(38,0)").alias(c) for c in COUNTS])
    return summed.select("report_date", "level", *PLACE, "places", *COUNTS)


def _place_window() -> Window:
    return Window.partitionBy(*PLACE).orderBy("report_date")


def daily_new_counts(facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Increase of each count since the place's previous report day; ``keep`` names more columns to return.

    It may be negative, and is NULL where no 64-bit number can hold it.
    """
    w = _place_window()
    prev = {c: F.lag(c).over(w) for c in ("confirmed", "deaths", "recovered")}
    prev_date = F.lag("report_date").over(w)
    return facts.select(
        *PLACE,
        "report_date",
        prev_date.alias("prev_date"),
        F.datediff("report_date", prev_date).alias("gap_days"),
        *[F.try_subtract(F.col(c), prev[c]).alias("new_" + c) for c in ("confirmed", "deaths", "recovered")],
        prev["confirmed"].alias("prev_confirmed"),
        F.col("confirmed"),
        *keep,
    )


def downward_revisions(facts: DataFrame) -> DataFrame:
    """Place-days whose confirmed count fell below the previous report day's."""
    new = daily_new_counts(facts)
    return new.where(F.col("confirmed") < F.col("prev_confirmed")).select(
        *PLACE, "report_date", "prev_date", "prev_confirmed", "confirmed",
        F.try_subtract("prev_confirmed", "confirmed").alias("drop"),
    )


def each_day(rows: DataFrame, key: str) -> DataFrame:
    """Repeats each row for the days from its ``day`` to the one before its key's next row, as ``each``."""
    following = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    return rows.withColumn("_next", following).withColumn(
        "each", F.explode(F.sequence("day", F.coalesce(F.date_sub("_next", 1), F.col("day"))))
    ).drop("_next")


def country_known_totals(facts: DataFrame) -> DataFrame:
    """Per country and calendar day, the sum of its places' latest known counts.

    Each place's known count changes on a few days. The changes are summed per
    country and day, and running sums over the calendar turn them back into
    totals, so no place is repeated for the days on which it is silent.
    """
    counts = ("confirmed", "deaths", "recovered")
    w = _place_window()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    known = facts.select("*", *[F.last(c, ignorenulls=True).over(upto).alias("_" + c) for c in counts])
    changes = known.select(
        "country", F.col("report_date").alias("day"), F.lag("report_date").over(w).isNull().alias("first"),
        *[(F.col("_" + c).cast(EXACT) - F.coalesce(F.lag("_" + c).over(w), F.lit(0)).cast(EXACT)).alias(c) for c in counts],
        *[(F.col("_" + c).isNotNull() & F.lag("_" + c).over(w).isNull()).alias("first_" + c) for c in counts],
    )
    daily = changes.groupBy("country", "day").agg(
        F.count("*").alias("reporting"), F.count_if("first").alias("places"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        *[F.count_if("first_" + c).alias("first_" + c) for c in counts],
    )
    running = Window.partitionBy("country").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select(
        "country", "day", F.sum("places").over(running).alias("places"), "reporting",
        *[F.when(F.sum("first_" + c).over(running) > 0, F.sum(c).over(running)).cast("decimal(38,0)").alias(c) for c in counts],
    )
    return each_day(totals, "country").select(
        "country", F.col("each").alias("day"), "places",
        F.when(F.col("each") == F.col("day"), F.col("reporting")).otherwise(0).alias("reporting"), *counts,
    )


def rolling_new_confirmed_7d(facts: DataFrame) -> DataFrame:
    """Each country's new confirmed cases over the trailing seven calendar days.

    Days between a country's first and last report day that have no report
    count as 0; the calendar is generated per country with ``sequence``.
    """
    daily = (
        daily_new_counts(facts)
        .groupBy("country", F.col("report_date").alias("day"))
        .agg(F.coalesce(_exact_sum("new_confirmed"), F.lit(0)).alias("new_sum_1d"))
    )
    w = Window.partitionBy("country").orderBy("day")
    filled = each_day(daily, "country").select(
        "country", "each", F.when(F.col("each") == F.col("day"), F.col("new_sum_1d")).otherwise(0).alias("new_sum_1d")
    ).withColumnRenamed("each", "day")
    w = w.rowsBetween(-6, 0)
    return filled.select(
        "country", "day", F.col("new_sum_1d").try_cast("bigint").alias("new_sum_1d"),
        F.sum("new_sum_1d").over(w).try_cast("bigint").alias("new_sum_7d"),
    ).withColumn("avg_7d", F.col("new_sum_7d") / F.lit(7.0))


def top_locations_on_day(facts: DataFrame, day: str | dt.date, k: int = 10) -> DataFrame:
    """The ``k`` places with the most confirmed cases on ``day`` (a top-k report)."""
    d = F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))
    ranked = (
        facts.where((F.col("report_date") == d) & F.col("confirmed").isNotNull())
        .orderBy(F.desc("confirmed"), "country", "state", "city")
        .limit(k)
    )
    w = Window.orderBy(F.desc("confirmed"), "country", "state", "city")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), *PLACE, "confirmed", "deaths"
    )


def fatality_ratio_by_country(totals: DataFrame) -> DataFrame:
    """Deaths per confirmed case on each country's latest day with both known."""
    usable = totals.where((F.col("confirmed") > 0) & F.col("deaths").isNotNull())
    last = latest_by(usable, ["country"], ["report_date"], ["confirmed", "deaths"])
    return last.select(
        "country", F.col("report_date").alias("last_date"), "confirmed", "deaths",
        (F.col("deaths").cast("double") / F.col("confirmed").cast("double")).alias("ratio"),
    )


def location_first_last_seen(facts: DataFrame) -> DataFrame:
    """Per place: first and last report day, days reported, span and last confirmed."""
    out = facts.groupBy(*PLACE).agg(
        F.min("report_date").alias("first_date"),
        F.max(F.struct("report_date", "confirmed")).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )
    return out.select(
        *PLACE, "first_date",
        F.col("_last.report_date").alias("last_date"),
        "days",
        (F.datediff("_last.report_date", "first_date") + 1).alias("span_days"),
        F.col("_last.confirmed").alias("last_confirmed"),
    )


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Runs of days without a report between two reports of the same place."""
    w = _place_window()
    nxt = F.lead("report_date").over(w)
    pairs = facts.select(*PLACE, "report_date", nxt.alias("next_date"))
    return pairs.where(F.datediff("next_date", "report_date") > 1).select(
        *PLACE,
        F.date_add("report_date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "report_date") - 1).alias("missing_days"),
    )


def doubling_time(facts: DataFrame) -> DataFrame:
    """Days each place's confirmed count took to double up to its last report.

    L is the place's last day with confirmed >= 2 and C that count; the reference
    day is the latest earlier day whose confirmed is at most C / 2.
    """
    whole = Window.partitionBy(*PLACE)
    last = F.max(F.when(F.col("confirmed") >= 2, F.struct("report_date", "confirmed"))).over(whole)
    marked = facts.select(*PLACE, "report_date", "confirmed", last.alias("_last"))
    ref = (
        marked.where(
            F.col("_last").isNotNull()
            & (F.col("report_date") < F.col("_last.report_date"))
            & F.col("confirmed").isNotNull()
            & (F.col("confirmed") <= F.expr("_last.confirmed div 2"))
        )
        .groupBy(*PLACE, "_last")
        .agg(F.max("report_date").alias("ref_date"))
    )
    return ref.select(
        *PLACE,
        F.col("_last.report_date").alias("last_date"),
        F.col("_last.confirmed").alias("last_confirmed"),
        "ref_date",
        F.datediff("_last.report_date", "ref_date").alias("doubling_days"),
    )


def log_linear_fit(df: DataFrame, group: list[str], x: F.Column, y: F.Column) -> DataFrame:
    """Ordinary least squares of y on x per group: n, slope ``b``, intercept ``a`` and r2 (1 when all y are equal).

    Pairs with a null do not count. All but n are null for fewer than two different x.
    """
    x, y = x.cast("double"), y.cast("double")
    return df.groupBy(*group).agg(
        F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("b"), F.regr_intercept(y, x).alias("a"), F.regr_r2(y, x).alias("r2"),
    )


def growth_rate_fit(totals: DataFrame, window_days: int = 14, min_days: int = 5) -> DataFrame:
    """Daily growth rate of each country's confirmed over its last ``window_days``.

    Fits ln(confirmed) = a + b x days since the first day used; growth = b.
    """
    w = Window.partitionBy("country")
    recent = totals.select(
        "country", "report_date", "confirmed", F.max("report_date").over(w).alias("_last")
    ).where(
        (F.col("report_date") >= F.date_sub("_last", window_days - 1)) & (F.col("confirmed") > 0)
    )
    first = F.min("report_date").over(w)
    points = recent.select(
        "country",
        F.datediff("report_date", first).alias("x"),
        F.log(F.col("confirmed").cast("double")).alias("y"),
    )
    fit = log_linear_fit(points, ["country"], F.col("x"), F.col("y"))
    return fit.where(F.col("n") >= min_days).select(
        "country", F.col("n").cast("int").alias("n_days"),
        F.col("b").alias("growth"), "r2",
    )


def country_rank_changes(totals: DataFrame) -> DataFrame:
    """Countries ranked by confirmed each day, with the rank of the day before."""
    w = Window.partitionBy("report_date").orderBy(F.desc("confirmed"))
    ranked = totals.where(F.col("confirmed").isNotNull()).select(
        "country", "report_date", "confirmed", F.rank().over(w).cast("int").alias("rank")
    )
    days = Window.partitionBy("country").orderBy("report_date")
    day_before = F.lag("report_date").over(days) == F.date_sub("report_date", 1)
    return ranked.withColumn("prev_rank", F.when(day_before, F.lag("rank").over(days))).select(
        "country", "report_date", "confirmed", "rank", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("moved"),
    )


def active_mismatch(facts: DataFrame) -> DataFrame:
    """Facts whose active differs from confirmed - deaths - recovered (NULL as 0)."""
    confirmed, deaths, recovered, active = (F.col(c).cast(EXACT) for c in COUNTS)
    expected = confirmed - F.coalesce(deaths, F.lit(0)) - F.coalesce(recovered, F.lit(0))
    return facts.where(
        F.col("active").isNotNull() & F.col("confirmed").isNotNull() & (active != expected)
    ).select(
        *PLACE_DAY, "active", expected.try_cast("bigint").alias("expected"), (active - expected).try_cast("bigint").alias("diff")
    )


def location_series(facts: DataFrame) -> DataFrame:
    """Per place, a map from report day to each count (NULL counts kept).

    A place contributes at most one entry per calendar day, so each map is
    bounded by the length of the calendar, not by the input volume.
    """
    aggs = [
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("report_date", c)))).alias(c)
        for c in COUNTS
    ]
    return facts.groupBy(*PLACE).agg(F.first("location_key").alias("location_key"), *aggs).select(
        *PLACE, "location_key", *COUNTS
    )


def location_series_pivot(facts: DataFrame, days: list[str]) -> DataFrame:
    """Confirmed of each place on each listed day, one column d_yyyy_MM_dd per day."""
    dates = [dt.date.fromisoformat(d) for d in days]
    names = {d: "d_" + d.strftime("%Y_%m_%d") for d in dates}
    chosen = facts.where(F.col("report_date").isin(dates))
    wide = chosen.groupBy(*PLACE).pivot("report_date", dates).agg(F.first("confirmed"))
    return wide.select(*PLACE, *[F.col(f"`{d.isoformat()}`").alias(names[d]) for d in dates])


def approx_distinct_locations_per_day(reports: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct places reporting each day, from mergeable HLL sketches.

    Each place is hashed to 64 bits and fed to a DataSketches HLL sketch per
    day; map tasks build partial sketches and only sketches cross the shuffle,
    so memory per day is fixed (2^lg_config_k registers) however many lines
    arrive. Small days stay in the sketch's exact coupon mode.
    """
    place = F.xxhash64("country", "state", "city")
    return reports.groupBy("report_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(place, lg_config_k)).alias("places_est")
    )


def approx_country_confirmed_quantiles(seen: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of each country's places' latest confirmed counts, from a quantile sketch."""
    q = F.percentile_approx("last_confirmed", [0.25, 0.5, 0.75], accuracy)
    return (
        seen.where(F.col("last_confirmed").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("places"), q.alias("_q"))
        .select("country", "places", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25_est", "q50_est", "q75_est"])])
    )


def country_confirmed_series(totals: DataFrame) -> DataFrame:
    """Per country, a map from report day to its summed latest confirmed count.

    One entry per day the country reported; a country's map is bounded by the
    calendar length.
    """
    return totals.groupBy("country").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("report_date", "confirmed")))).alias("confirmed"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def reporting_coverage(facts: DataFrame) -> DataFrame:
    """Per report day: places reporting, places seen on or before it, and the share reporting.

    Places are counted once on their first day; a running sum over the days
    (one row per day, so the window is bounded by the calendar) gives the
    places known so far.
    """
    new = F.lag("report_date").over(_place_window()).isNull()
    days = facts.select("report_date", new.alias("new")).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("places"), F.count_if("new").alias("new_places")
    )
    running = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("new_places").over(running)
    return days.select(
        "report_date", "places", known.cast("bigint").alias("known_places"),
        (F.col("places") / known).alias("coverage"),
    )
