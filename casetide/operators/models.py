"""Epidemic curve models over the facts: forecasts, fits, clusters and anomalies.

Closed-form fits (log-linear growth, compartment rates) are partial sums that
Spark aggregates before the shuffle. The logistic fit is iterative, so it runs
in Python on batches of places: each has one daily series, bounded by the
calendar length whatever the data volume. Clustering uses MLlib's
distributed k-means over fixed-length curve features.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.operators.analytics import daily_new_counts, log_linear_fit
from casetide.schemas import PLACE
from casetide.session import checkpoint_root

# Functions of this module run inside Python tasks; pickling them by value lets
# executors run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forecast_confirmed_7d(totals: DataFrame, window_days: int = 14, min_days: int = 5, horizon: int = 7) -> DataFrame:
    """Each country's confirmed count for the next ``horizon`` days, from ``country_known_totals``.

    Fits ln(confirmed) = a + b x day over the country's last ``window_days``
    (days with confirmed above 0) and extrapolates from its last day. A country
    with fewer than ``min_days`` such days has rows without a forecast.
    """
    last = F.max("day").over(Window.partitionBy("country"))
    recent = totals.select("country", "day", "confirmed", last.alias("last_date")).where(
        F.col("day") >= F.date_sub("last_date", window_days - 1)
    )
    y = F.when(F.col("confirmed") > 0, F.log(F.col("confirmed").cast("double")))
    fit = log_linear_fit(recent, ["country", "last_date"], F.datediff("day", "last_date"), y)
    enough = F.col("n") >= min_days
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return ahead.select(
        "country",
        F.date_add("last_date", F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon"),
        F.when(enough, F.round(F.exp(F.col("a") + F.col("b") * F.col("horizon")))).try_cast("bigint").alias("confirmed_forecast"),
        F.when(enough, F.col("b")).alias("growth"),
        F.when(enough, F.col("r2")).alias("r2"),
    )


def sir_model_fit(totals: DataFrame, min_days: int = 5) -> DataFrame:
    """Transmission and recovery rates of a discrete SIR model per country, from ``country_known_totals``.

    With C = confirmed, R = deaths + recovered and I = C - R, a day brings
    beta x I x (1 - C / N) new cases and gamma x I removals. New cases per
    infected fall linearly in C: the line's intercept is beta, and where it
    meets zero lies N, the ``population`` that the epidemic can reach. Where the
    line does not fall, nothing limits the epidemic yet: N is null, and beta the
    mean of new cases per infected. r0 = beta / gamma. A country with fewer than
    ``min_days`` usable days has null rates.
    """
    w = Window.partitionBy("country").orderBy("day")
    removed = (F.coalesce("deaths", F.lit(0)) + F.coalesce("recovered", F.lit(0))).cast("double")
    known = totals.select("country", "day", F.col("confirmed").cast("double").alias("c"), removed.alias("r"))
    steps = known.select(
        "country", F.lag("c").over(w).alias("c0"), (F.lag("c").over(w) - F.lag("r").over(w)).alias("i0"),
        (F.col("c") - F.lag("c").over(w)).alias("dc"), (F.col("r") - F.lag("r").over(w)).alias("dr"),
    )
    usable = [F.when((F.col("i0") > 0) & F.col("dc").isNotNull(), F.col(c)).alias(c) for c in ("c0", "i0", "dc", "dr")]
    fit = steps.select("country", *usable).groupBy("country").agg(
        F.count("i0").alias("n"),
        F.regr_slope(F.col("dc") / F.col("i0"), F.col("c0")).alias("slope"),
        F.regr_intercept(F.col("dc") / F.col("i0"), F.col("c0")).alias("intercept"),
        F.try_divide(F.sum("dc"), F.sum("i0")).alias("mean_rate"),
        F.try_divide(F.sum("dr"), F.sum("i0")).alias("gamma"),
    )
    limited = (F.col("slope") < 0) & (F.col("intercept") > 0)
    rates = fit.select(
        "country", F.col("n").cast("int").alias("n_days"),
        F.when(limited, F.col("intercept")).otherwise(F.col("mean_rate")).alias("beta"), "gamma",
        F.when(limited, -F.col("intercept") / F.col("slope")).alias("population"),
    ).withColumn("r0", F.when(F.col("gamma") > 0, F.col("beta") / F.col("gamma")))
    enough = F.col("n_days") >= min_days
    return rates.select("country", "n_days", *[F.when(enough, F.col(c)).alias(c) for c in ("beta", "gamma", "r0", "population")])


LOGISTIC_SCHEMA = (
    "country string, state string, city string, points int, final_size double, "
    "midpoint double, width_days double, rmse double"
)


def _logistic_errors(t: np.ndarray, y: np.ndarray, grid: list[np.ndarray]) -> np.ndarray:
    """Mean squared errors of the curves K / (1 + exp(-(t - t0) / s)), for each place (a row) all combinations of its K, t0 and s."""
    sizes, mids, widths = grid
    slopes = 1.0 + np.exp(np.clip((mids[:, :, None, None] - t[:, None, None]) / widths[:, None, :, None], -500, 500))
    return np.mean((sizes[:, :, None, None, None] / slopes[:, None] - y[:, None, None, None]) ** 2, axis=-1)


def _fit_logistic(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The least-squares logistic curves of places with equally many counts: rows of size, midpoint, width and rmse."""
    # A coarse grid finds the region. Finer ones around the best point so far
    # follow it, also beyond the first grid's borders.
    places, top, span = np.arange(len(t)), np.maximum(y.max(axis=1), 1.0)[:, None], t.max(axis=1) + 30.0
    grid = [top * np.array([1.0, 1.25, 1.6, 2.0, 3.0, 5.0]), np.linspace(0.0, span, 24, axis=1), np.tile(2.0 ** np.arange(0, 6), (len(t), 1))]
    around, rounds = np.arange(-2, 3), 40
    # How often a place's best point lay inside its grid tells how fine the next one is.
    size_steps, width_steps = (np.array([(step ** 0.6**k) ** around for k in range(rounds + 1)]) for step in (1.3, 1.5))
    finer, mid_step = np.zeros(len(t), int), span / 23
    for _ in range(rounds):
        errors = _logistic_errors(t, y, grid)
        at = np.unravel_index(errors.reshape(len(t), -1).argmin(axis=1), errors.shape[1:])
        size, mid, width = (g[places, k][:, None] for g, k in zip(grid, at, strict=True))
        inner = np.all([(k > 0) & (k < g.shape[1] - 1) for g, k in zip(grid, at, strict=True)], axis=0)
        finer, mid_step = finer + inner, np.where(inner, mid_step * 0.6, mid_step)
        grid = [size * size_steps[finer], mid + mid_step[:, None] * around, width * width_steps[finer]]
    return np.column_stack([size, mid, width, np.sqrt(errors[places, *at])])


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Places with equally many counts are fitted together, as many as a processor's cache can hold.
    for batch in batches:
        series, counts = batch.column("days"), batch.column("counts")
        starts, days, values = series.offsets.to_numpy(), series.values.to_numpy(), counts.values.to_numpy()
        points = np.diff(starts)
        fits = np.full((len(points), 4), np.nan)
        for n in np.unique(points[points >= 5]):
            places = np.flatnonzero(points == n)
            for some in np.array_split(places, -(-len(places) * n // 2000)):
                at = starts[some][:, None] + np.arange(n)
                t = (days[at] - days[at[:, :1]]).astype(float)
                fits[some] = _fit_logistic(t, values[at])
                fits[some, 1] = days[at[:, 0]] + np.clip(np.round(fits[some, 1]), -36500, 36500)
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in PLACE], pa.array(points, pa.int32()), *[pa.array(f, pa.float64(), from_pandas=True) for f in fits.T]],
            [*PLACE, "points", "final_size", "midpoint", "width_days", "rmse"])


def logistic_curve_fit(facts: DataFrame) -> DataFrame:
    """Final size, midpoint and width of a logistic curve fitted to each place's confirmed series.

    Places with fewer than five counts have no curve. A place's series is bounded by the calendar.
    """
    point = F.when(F.col("confirmed").isNotNull(), F.struct(F.unix_date("report_date").alias("day"), F.col("confirmed").cast("double").alias("count")))
    series = facts.groupBy(*PLACE).agg(F.sort_array(F.collect_list(point)).alias("series"))
    fitted = series.select(*PLACE, F.col("series.day").alias("days"), F.col("series.count").alias("counts")).mapInArrow(_fit_batches, LOGISTIC_SCHEMA)
    return fitted.withColumn("midpoint", F.date_from_unix_date(F.col("midpoint").cast("int")))


def curve_features(facts: DataFrame, bins: int = 10) -> DataFrame:
    """Each place's confirmed curve scaled to its maximum, averaged over ``bins`` equal parts of its span.

    A part without a report keeps the value of the one before. A place that
    never reported a confirmed count has the curve null.
    """
    w = Window.partitionBy(*PLACE)
    counted = F.when(F.col("confirmed").isNotNull(), F.col("report_date"))
    first, last = F.min(counted).over(w), F.max(counted).over(w)
    top = F.max("confirmed").over(w)
    scaled = facts.select(
        *PLACE,
        F.floor(F.datediff(counted, first) * bins / (F.datediff(last, first) + 1)).cast("int").alias("bin"),
        F.when(counted.isNotNull(), F.when(top > 0, F.col("confirmed") / top).otherwise(F.lit(0.0))).alias("y"),
    )
    parts = scaled.groupBy(*PLACE).agg(*[F.avg(F.when(F.col("bin") == i, F.col("y"))).alias(f"y{i}") for i in range(bins)])
    filled = [F.coalesce(*[F.col(f"y{j}") for j in range(i, -1, -1)]) for i in range(bins)]
    return parts.select(*PLACE, F.when(F.col("y0").isNotNull(), F.array(*filled)).alias("curve"))


def cluster_location_curves(facts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Groups places by the shape of their normalised confirmed curves (k-means); places without a curve have no cluster."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    checkpoint_root(facts.sparkSession)
    curves = curve_features(facts).checkpoint()
    features = curves.where("curve is not null").withColumn("features", array_to_vector("curve"))
    if features.isEmpty():
        return curves.select(*PLACE, F.lit(None).cast("int").alias("cluster"), "curve")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    found = model.transform(features).select(*PLACE, F.col("cluster").cast("int").alias("cluster"), "curve")
    return found.unionByName(curves.where("curve is null").withColumn("cluster", F.lit(None).cast("int")))


def anomalous_reports(facts: DataFrame, z_limit: float = 4.0, history: int = 7) -> DataFrame:
    """Reports whose counts are implausible given the place's own history.

    Rules: a count revised downward; deaths or recovered above confirmed; a
    daily increase more than ``z_limit`` standard deviations above the mean of
    the place's previous ``history`` increases (and at least 10 cases).
    """
    joined = daily_new_counts(facts, keep=("deaths", "recovered"))
    w = Window.partitionBy(*PLACE).orderBy("report_date").rowsBetween(-history, -1)
    mean, std = F.avg("new_confirmed").over(w), F.stddev_samp("new_confirmed").over(w)
    scored = joined.select("*", mean.alias("mean_new"), std.alias("std_new"))
    spike = (
        (F.col("new_confirmed") >= 10)
        & F.col("std_new").isNotNull()
        & (F.col("new_confirmed") > F.col("mean_new") + F.lit(z_limit) * F.greatest(F.col("std_new"), F.lit(1.0)))
    )
    rule = (
        F.when(F.col("new_confirmed") < 0, F.lit("downward_revision"))
        .when(F.col("deaths") > F.col("confirmed"), F.lit("deaths_above_confirmed"))
        .when(F.col("recovered") > F.col("confirmed"), F.lit("recovered_above_confirmed"))
        .when(spike, F.lit("spike"))
    )
    return scored.select(*PLACE, "report_date", "confirmed", "new_confirmed", rule.alias("rule")).where(
        F.col("rule").isNotNull()
    )


def cheapest_cuts(x: np.ndarray, y: np.ndarray, least_points: int = 7, segment_cost: float = 1.0) -> tuple[np.ndarray, list[np.ndarray]]:
    """Cuts series of equally many points, one a row, into segments with a straight line each.

    The cost of a cut is the squared distance of all points from their lines plus ``segment_cost``
    for each segment. Segments have ``least_points`` points; a series too short for two is one.
    Returns the least cost of each series, and of all segments the series, the start and the slope, in order.
    """
    places, n = np.arange(len(x)), x.shape[1]
    x, y = x - x.mean(axis=1, keepdims=True), y - y.mean(axis=1, keepdims=True)
    sums = np.pad(np.cumsum([x, y, x * x, x * y, y * y], axis=2), ((0, 0), (0, 0), (1, 0)))
    starts = np.append(0, np.arange(least_points, n + 1))
    before, best, last = sums[:, :, starts], np.zeros((len(x), len(starts))), np.zeros((len(x), n + 1), np.int64)

    for end in range(min(n, least_points), n + 1):
        k = 1 + max(end - 2 * least_points + 1, 0)
        sx, sy, sxx, sxy, syy = sums[:, :, end, None] - before[:, :, :k]
        m = end - starts[:k]
        across, along = sxy - sx * sy / m, sxx - sx * sx / m
        costs = best[:, :k] + np.maximum(syy - sy * sy / m - across**2 / along, 0) + segment_cost
        at = costs.argmin(axis=1)
        last[:, end], cost = starts[at], costs[places, at]
        if end >= least_points:
            best[:, end - least_points + 1] = cost
    found, ends = [], np.full(len(x), n)
    while len(places):
        found.append((places, last[places, ends], ends))
        places, ends = places[found[-1][1] > 0], found[-1][1][found[-1][1] > 0]
    place, start, end = np.concatenate(found, axis=1)
    order = np.lexsort([start, place])
    place, start, end = place[order], start[order], end[order]
    # The segments follow each other. Their values are taken from their first, so that a flat one has no slope at all.
    at, m = place * n + start, end - start
    dx, dy = (v.ravel() - np.repeat(v.ravel()[at], m) for v in (x, y))
    dx -= np.repeat(np.add.reduceat(dx, at) / m, m)
    return cost, [place, start, np.add.reduceat(dx * dy, at) / np.add.reduceat(dx * dx, at)]


def cheapest_cut(x: np.ndarray, y: np.ndarray, least_points: int = 7, segment_cost: float = 1.0) -> tuple[float, list[int]]:
    """The least cost of one series, and where its segments start (see ``cheapest_cuts``)."""
    cost, (_, starts, _) = cheapest_cuts(x[None], y[None], least_points, segment_cost)
    return float(cost[0]), starts.tolist()


def growth_breaks(facts: DataFrame, least_points: int = 7) -> DataFrame:
    """The days on which the growth of each place's confirmed count changed pace.

    The logarithm of the count is cut into straight segments at the least cost
    (``cheapest_cuts``). ``rates`` are their slopes per day; each segment but the first starts on one of the
    ``breaks``. Days without a count above 0 are left out, and so are places with fewer than two others.
    A place's series is bounded by the calendar; places with equally many points are cut together.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series, logs = batch.column("days"), batch.column("logs")
            offsets, days, values = series.offsets.to_numpy(), series.values.to_numpy(), logs.values.to_numpy()
            points, costs, segments = np.diff(offsets), np.zeros(len(batch)), []
            for n in np.unique(points):
                places = np.flatnonzero(points == n)
                for some in np.array_split(places, -(-len(places) * n // 5000)):
                    at = offsets[some][:, None] + np.arange(n)
                    costs[some], (place, start, rate) = cheapest_cuts(days[at].astype(float), values[at], least_points)
                    segments.append((some[place], days[at[place, start]], start > 0, rate))
            place, day, later, rate = (np.concatenate(c) for c in zip(*segments, strict=True)) if segments else np.zeros((4, 0))
            order = np.argsort(place, kind="stable")
            place, day, later, rate = place[order], day[order], later[order].astype(bool), rate[order]

            def lists(of: np.ndarray, values: pa.Array) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(batch) + 1)), pa.int32()), values)

            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in PLACE], pa.array(points, pa.int32()), pa.array(costs),
                 lists(place[later], pa.array(day[later], pa.int32())), lists(place, pa.array(rate, pa.float64()))],
                [*PLACE, "points", "cost", "breaks", "rates"])

    point = F.struct(F.unix_date("report_date").alias("day"), F.log(F.col("confirmed").cast("double")).alias("log"))
    series = facts.where("confirmed > 0").groupBy(*PLACE).agg(F.sort_array(F.collect_list(point)).alias("series")).where(F.size("series") > 1)
    found = series.select(*PLACE, F.col("series.day").alias("days"), F.col("series.log").alias("logs")).mapInArrow(
        cut, "country string, state string, city string, points int, cost double, breaks array<int>, rates array<double>")
    return found.withColumn("breaks", F.transform("breaks", F.date_from_unix_date))
