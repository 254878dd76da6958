"""Report line normalization: numbering, layouts, fields, days, counts, rejects.

A report line is one of three CSV layouts: 6 fields (state, country, last
update, confirmed, deaths, recovered), 8 (the same plus latitude and
longitude) or 12 (place code, city, state, country, last update, latitude,
longitude, confirmed, deaths, recovered, active, place label). Every operator
is a DataFrame -> DataFrame transform built from native expressions and keeps
its input columns, so it serves file lines and topic messages, batch and
streaming alike. The line is split once per row; each layout then picks its
fields by position.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions import reports as R
from casetide.schemas import PLACE_DAY

# Zero-based field positions of the common text record, by layout.
CITY_LAYOUT_FIELDS = {
    "city": 1, "state": 2, "country": 3, "last_update": 4,
    "confirmed": 7, "deaths": 8, "recovered": 9, "active": 10,
}
SHORT_LAYOUT_FIELDS = {
    "state": 0, "country": 1, "last_update": 2,
    "confirmed": 3, "deaths": 4, "recovered": 5,
}
TEXT_FIELDS = ["country", "state", "city", "last_update", "confirmed", "deaths", "recovered", "active"]
COUNT_FIELDS = ["confirmed", "deaths", "recovered", "active"]


def read_report_files(raw: DataFrame) -> DataFrame:
    """Numbered report lines from raw file lines (path, line_no, line).

    Drops each file's line 0 (its header, byte-order mark and all) and lines
    equal to ''. ``seq`` orders arrivals: the file's day x 2^32 + line number.
    """
    return (
        raw.where((F.col("line_no") != 0) & (F.col("line") != ""))
        .select("path", "line_no", R.arrival_seq("path", "line_no").alias("seq"), "line")
    )


def classify_layouts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``layout``: 6, 8 or 12 by the count of commas outside quotes, else NULL."""
    widths = lines.withColumn("_width", R.csv_width(F.col(line)))
    return widths.withColumn("layout", R.layout_of(F.col("_width"))).drop("_width")


def barrier(df: DataFrame) -> DataFrame:
    """Keeps later filters above this point.

    Catalyst pushes a filter below projections by substituting each alias with
    its definition; over the parsing layers that multiplies one regex into
    dozens. A filter on generator output cannot move below the generator, so
    the parse runs once per line and is filtered afterwards.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def _field(name: str) -> Column:
    # The raw field ``name`` of the common record, picked by layout from _fields.
    long_pos = CITY_LAYOUT_FIELDS.get(name)
    short_pos = SHORT_LAYOUT_FIELDS.get(name)
    long_value = f"get(_fields, {long_pos})" if long_pos is not None else "CAST(NULL AS STRING)"
    if short_pos is not None:
        short_value = f"get(_fields, {short_pos})"
    elif name == "city":
        short_value = "''"
    else:
        short_value = "CAST(NULL AS STRING)"
    return F.expr(f"CASE WHEN layout = 12 THEN {long_value} WHEN layout IN (6, 8) THEN {short_value} END")


def text_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``layout`` and the eight text fields of the common record.

    Fields keep their text: no trimming and no cleaning; a missing field is NULL
    and a blank one ''. Lines of unknown layout get NULL fields. Each costly
    expression (width, split) is its own column, computed once per line.
    """
    base = lines.columns
    marked = lines.select(*base, R.quote_among_fields(F.col(line)).alias("_quoted"))
    split = marked.select(*base, "_quoted", R.leading_fields(F.col(line), "_quoted").alias("_fields"))
    widths = split.select(*base, "_quoted", R.width_of_fields(F.col(line), F.col("_fields")).alias("_width"), "_fields")
    shaped = widths.select(*base, R.layout_of(F.col("_width")).alias("layout"), R.unquote_fields("_fields", "_quoted").alias("_fields"))
    return shaped.select(*base, "layout", *[_field(name).alias(name) for name in TEXT_FIELDS])


def _layout_records(lines: DataFrame, layouts: tuple[int, ...]) -> DataFrame:
    keep = [c for c in ("path", "line_no") if c in lines.columns]
    return (
        barrier(text_records(lines))
        .where(F.col("layout").isin(*layouts))
        .select(*keep, *TEXT_FIELDS)
    )


def normalize_basic_reports(lines: DataFrame) -> DataFrame:
    """6-field lines as the common text record (city '', active NULL)."""
    return _layout_records(lines, (6,))


def normalize_geo_reports(lines: DataFrame) -> DataFrame:
    """8-field lines as the common text record; coordinates are dropped."""
    return _layout_records(lines, (8,))


def normalize_city_reports(lines: DataFrame) -> DataFrame:
    """12-field lines as the common text record, with city and active."""
    return _layout_records(lines, (12,))


def normalize_dates(records: DataFrame) -> DataFrame:
    """Adds ``report_date``: the stamp's calendar day, NULL when unreadable."""
    heads = records.withColumn("_head", R.stamp_head(F.col("last_update")))
    return heads.withColumn("report_date", R.day_of_head(F.col("_head"))).drop("_head")


def cast_metrics(records: DataFrame) -> DataFrame:
    """Replaces the four count texts with 64-bit numbers and adds ``bad_count``.

    Blank or NULL text is NULL; text that is not a signed 64-bit integer is NULL
    too and flags the record.
    """
    others = [c for c in records.columns if c not in COUNT_FIELDS]
    texts = [f"_{c}" for c in COUNT_FIELDS]
    counted = records.select(*others, *[F.col(c).alias(t) for c, t in zip(COUNT_FIELDS, texts, strict=True)],
                             *[R.count_of(c).alias(c) for c in COUNT_FIELDS])
    return counted.select(*others, *COUNT_FIELDS, _any_bad_count(texts).alias("bad_count"))


def _any_bad_count(texts: list[str]) -> Column:
    return functools.reduce(Column.__or__, [R.count_bad(t, c) for t, c in zip(texts, COUNT_FIELDS, strict=True)])


def clean_countries(records: DataFrame) -> DataFrame:
    """Each distinct raw country with its name cut at the first comma and its line count."""
    return (
        records.where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("raw_country", R.cut_country("raw_country").alias("country"), "lines")
    )


def parse_reports(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parses every line once and adds the typed record and a reject ``reason``.

    ``reason`` is the first failure: bad_layout (unknown shape, NULL or empty),
    bad_date (no readable day) or bad_count (a count that is not a number);
    NULL for accepted lines. Input columns are kept. The result ends in a
    ``barrier`` so that splitting it into accepted and rejected rows filters
    the parsed rows instead of re-running the parse inside the filter.
    """
    base = lines.columns
    recs = text_records(lines, line)
    texts = [f"_{c}" for c in COUNT_FIELDS]
    typed = recs.select(
        *base,
        "layout",
        R.cut_country("country").alias("country"),
        F.coalesce(F.col("state"), F.lit("")).alias("state"),
        F.coalesce(F.col("city"), F.lit("")).alias("city"),
        R.day_of_head(R.stamp_head("last_update")).alias("report_date"),
        *[F.col(c).alias(t) for c, t in zip(COUNT_FIELDS, texts, strict=True)],
        *[R.count_of(c).alias(c) for c in COUNT_FIELDS],
    )
    checked = typed.select(*base, "layout", *PLACE_DAY, *COUNT_FIELDS, _any_bad_count(texts).alias("bad_count"))
    reason = (
        F.when(F.col("layout").isNull(), F.lit("bad_layout"))
        .when(F.col("report_date").isNull(), F.lit("bad_date"))
        .when(F.col("bad_count"), F.lit("bad_count"))
    )
    out = checked.select(
        "*", reason.alias("reason"), R.location_key("country", "state", "city").alias("location_key")
    )
    return barrier(out)


REPORT_COLUMNS = [
    "location_key", "country", "state", "city", "report_date",
    "confirmed", "deaths", "recovered", "active",
]


def compact(parsed: DataFrame, *extra: str) -> DataFrame:
    """The columns ``accepted`` and ``rejected`` need, with line text only where rejected.

    Persisting this instead of the full parse keeps a cached batch close to
    the size of its typed values.
    """
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return parsed.select(*extra, *REPORT_COLUMNS, line, "reason")


def accepted(parsed: DataFrame, *extra: str) -> DataFrame:
    """Accepted rows of ``parse_reports`` as typed reports, plus ``extra`` columns."""
    return parsed.where(F.col("reason").isNull()).select(*extra, *REPORT_COLUMNS)


def rejected(parsed: DataFrame, *extra: str) -> DataFrame:
    """Rejected rows of ``parse_reports`` with their original line and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*extra, "line", "reason")


def unify_reports(lines: DataFrame) -> DataFrame:
    """Accepted report lines of all layouts as one typed record, repeats kept."""
    return accepted(parse_reports(lines), "path", "line_no", "seq").select(
        "path", "line_no", *REPORT_COLUMNS, "seq"
    )


def rejected_reports(lines: DataFrame) -> DataFrame:
    """Report lines that cannot be used, each with the first reason it fails."""
    return rejected(parse_reports(lines), "path", "line_no")
