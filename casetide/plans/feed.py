"""Jobs over the daily report files, each reading a folder of tables.

Every function takes a SparkSession and the folder holding the tables
(``report_lines.parquet`` and friends) and returns a DataFrame; nothing is
collected. Facts are the latest counts per place and day over all report
lines, exactly what the ingest job stores; analytics build on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import analytics as A
from casetide.operators import facts as FX
from casetide.operators import models as M
from casetide.operators import normalize as N
from casetide.operators import places as P
from casetide.operators import quality as Q
from casetide.schemas import FACT_COLUMNS
from casetide.sources.files import read_table, spread

PIVOT_DAYS = ["2025-03-01", "2025-04-01", "2025-05-01", "2025-06-01", "2025-07-01"]


def raw_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw file lines (path, line_no, line)."""
    return spread(read_table(spark, tables, "report_lines"))


def report_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered report lines without headers or empty lines."""
    return N.read_report_files(raw_lines(spark, tables))


def read_report_files(spark: SparkSession, tables: str) -> DataFrame:
    return report_lines(spark, tables)


def classify_layouts(spark: SparkSession, tables: str) -> DataFrame:
    return N.classify_layouts(report_lines(spark, tables)).select("path", "line_no", "layout")


def normalize_basic_reports(spark: SparkSession, tables: str) -> DataFrame:
    return N.normalize_basic_reports(report_lines(spark, tables))


def normalize_geo_reports(spark: SparkSession, tables: str) -> DataFrame:
    return N.normalize_geo_reports(report_lines(spark, tables))


def normalize_city_reports(spark: SparkSession, tables: str) -> DataFrame:
    return N.normalize_city_reports(report_lines(spark, tables))


def _records(spark: SparkSession, tables: str) -> DataFrame:
    recs = N.barrier(N.text_records(report_lines(spark, tables)))
    return recs.where(recs["layout"].isNotNull()).select("path", "line_no", *N.TEXT_FIELDS)


def normalize_dates(spark: SparkSession, tables: str) -> DataFrame:
    return N.normalize_dates(_records(spark, tables)).select("path", "line_no", "last_update", "report_date")


def cast_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return N.cast_metrics(_records(spark, tables)).select(
        "path", "line_no", *N.COUNT_FIELDS, "bad_count"
    )


def clean_countries(spark: SparkSession, tables: str) -> DataFrame:
    return N.clean_countries(_records(spark, tables))


def unify_reports(spark: SparkSession, tables: str) -> DataFrame:
    return N.unify_reports(report_lines(spark, tables))


def rejected_reports(spark: SparkSession, tables: str) -> DataFrame:
    return N.rejected_reports(report_lines(spark, tables))


def facts(spark: SparkSession, tables: str) -> DataFrame:
    """Latest counts per place and day over all report lines (fact columns)."""
    return FX.latest_reports(unify_reports(spark, tables), ("seq", "path")).select(*FACT_COLUMNS)


def country_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    return A.country_daily_totals(facts(spark, tables))


def global_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    return A.global_daily_totals(facts(spark, tables))


def daily_new_counts(spark: SparkSession, tables: str) -> DataFrame:
    return A.daily_new_counts(facts(spark, tables)).drop("prev_confirmed", "confirmed")


def rolling_new_confirmed_7d(spark: SparkSession, tables: str) -> DataFrame:
    return A.rolling_new_confirmed_7d(facts(spark, tables))


def top_locations_on_day(spark: SparkSession, tables: str, day: str = "2025-06-30", k: int = 10) -> DataFrame:
    return A.top_locations_on_day(facts(spark, tables), day, k)


def fatality_ratio_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return A.fatality_ratio_by_country(country_daily_totals(spark, tables))


def location_first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    return A.location_first_last_seen(facts(spark, tables))


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return A.reporting_gaps(facts(spark, tables))


def doubling_time(spark: SparkSession, tables: str) -> DataFrame:
    return A.doubling_time(facts(spark, tables))


def growth_rate_fit(spark: SparkSession, tables: str) -> DataFrame:
    return A.growth_rate_fit(country_daily_totals(spark, tables))


def country_rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    return A.country_rank_changes(country_daily_totals(spark, tables))


def downward_revisions(spark: SparkSession, tables: str) -> DataFrame:
    return A.downward_revisions(facts(spark, tables))


def active_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return A.active_mismatch(facts(spark, tables))


def late_corrections(spark: SparkSession, tables: str) -> DataFrame:
    return Q.late_corrections(unify_reports(spark, tables))


def location_series(spark: SparkSession, tables: str) -> DataFrame:
    return A.location_series(facts(spark, tables))


def location_series_pivot(spark: SparkSession, tables: str, days: list[str] | None = None) -> DataFrame:
    return A.location_series_pivot(facts(spark, tables), days or PIVOT_DAYS)


def snapshot_as_of(spark: SparkSession, tables: str, day: str = "2025-04-15") -> DataFrame:
    return FX.snapshot_as_of(facts(spark, tables), day)


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    lines = report_lines(spark, tables)
    return Q.reject_summary(N.rejected_reports(lines), lines)


def layout_census(spark: SparkSession, tables: str) -> DataFrame:
    raw = raw_lines(spark, tables)
    return Q.layout_census(raw, N.classify_layouts(N.read_report_files(raw)))


def file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return Q.file_inventory(read_table(spark, tables, "report_lines"))


def stamp_day_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return Q.stamp_day_mismatch(unify_reports(spark, tables))


def exact_repeat_lines(spark: SparkSession, tables: str) -> DataFrame:
    return Q.exact_repeat_lines(N.read_report_files(read_table(spark, tables, "report_lines")))


def location_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    return P.location_name_variants(P.key_locations(unify_reports(spark, tables)))


def similar_place_names(spark: SparkSession, tables: str) -> DataFrame:
    return P.similar_place_names(P.key_locations(unify_reports(spark, tables)))


def approx_distinct_locations_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return A.approx_distinct_locations_per_day(unify_reports(spark, tables))


def approx_country_confirmed_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return A.approx_country_confirmed_quantiles(location_first_last_seen(spark, tables))


def country_known_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Each country's epidemic curve, in which silent places keep their latest known counts."""
    return A.country_known_totals(facts(spark, tables))


def totals_by_level(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's totals of the world, every country, every state and every place."""
    return A.totals_by_level(facts(spark, tables))


def growth_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """The days on which the growth of each place's confirmed count changed pace."""
    return M.growth_breaks(facts(spark, tables))


def forecast_confirmed_7d(spark: SparkSession, tables: str) -> DataFrame:
    return M.forecast_confirmed_7d(country_known_totals(spark, tables))


def sir_model_fit(spark: SparkSession, tables: str) -> DataFrame:
    return M.sir_model_fit(country_known_totals(spark, tables))


def logistic_curve_fit(spark: SparkSession, tables: str) -> DataFrame:
    return M.logistic_curve_fit(facts(spark, tables))


def cluster_location_curves(spark: SparkSession, tables: str) -> DataFrame:
    return M.cluster_location_curves(facts(spark, tables))


def anomalous_reports(spark: SparkSession, tables: str) -> DataFrame:
    return M.anomalous_reports(facts(spark, tables))


def country_confirmed_series(spark: SparkSession, tables: str) -> DataFrame:
    return A.country_confirmed_series(country_daily_totals(spark, tables))


def reporting_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return A.reporting_coverage(facts(spark, tables))


def report_revision_history(spark: SparkSession, tables: str) -> DataFrame:
    return FX.report_revision_history(N.unify_reports(report_lines(spark, tables)))


def place_alias_map(spark: SparkSession, tables: str) -> DataFrame:
    """Facts with each place's listed name variants under one canonical place.

    Reports are reduced to the latest per place and day first, so the alias list
    meets few rows; places that become one are then reduced again.
    """
    latest = FX.latest_reports(N.unify_reports(report_lines(spark, tables)))
    return FX.latest_reports(P.map_place_aliases(latest, read_table(spark, tables, "place_aliases"))).select(*FACT_COLUMNS)


def place_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Every reported place with its last known coordinates and place code."""
    return P.place_directory(report_lines(spark, tables))
