"""Facts: the latest counts of each place on each report day, and views of them.

"Latest" means last in arrival order, not latest stamp: a line that arrives
later replaces the four counts of its place and day together, NULLs included.
The reduction is ``max(struct(order..., payload...))`` grouped by the key. A
struct max is an ordinary declarative aggregate, so Spark runs it partially
before the shuffle: every map task sends at most one row per key, whatever the
skew of the input, and the exchange carries only the reduced rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions import reports as R
from casetide.schemas import COUNTS, FACT_COLUMNS, PLACE, PLACE_DAY


def latest_by(df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (compared left to right).

    NULL order values rank lowest. Returns ``keys`` + ``order`` + ``payload``.
    """
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    # Spark sorts the rows for a maximum of structs. Hashes first: they tell nearly all keys apart at one comparison.
    return df.withColumn("_hash", F.xxhash64(*keys)).groupBy("_hash", *keys).agg(best).select(
        *keys, *[F.col("_best." + c).alias(c) for c in order + payload]
    )


def latest_reports(reports: DataFrame, order: tuple[str, ...] = ("seq", "path")) -> DataFrame:
    """Facts from typed reports: per place and day the last arrival wins.

    ``order`` names the arrival order columns present in ``reports``; for file
    lines that is ``seq`` then ``path`` (two sources may number a line alike).
    Output keeps the fact columns plus the order columns. A place's key follows
    from its names, so it is made afterwards and not sorted and sent with each report.
    """
    order_cols = [c for c in order if c in reports.columns]
    payload = [c for c in [*COUNTS, "seq"] if c not in order_cols]
    out = latest_by(reports, PLACE_DAY, order_cols, payload).withColumn("location_key", R.location_key(*PLACE))
    extra = [c for c in order_cols if c not in FACT_COLUMNS]
    return out.select(*FACT_COLUMNS, *extra)


def compact_facts(facts: DataFrame) -> DataFrame:
    """One row per place and day, the highest ``seq`` winning; columns unchanged."""
    payload = [c for c in FACT_COLUMNS if c not in PLACE_DAY and c != "seq"]
    return latest_by(facts, PLACE_DAY, ["seq"], payload).select(*FACT_COLUMNS)


def _as_date(day: str | dt.date) -> F.Column:
    return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))


def daily_snapshot(facts: DataFrame, day: str | dt.date) -> DataFrame:
    """Every place's row on exactly ``day``; nothing is carried forward.

    The day filter is a partition filter on a table partitioned by report_date.
    Rows repeated in the table appear once.
    """
    return facts.where(F.col("report_date") == _as_date(day)).select(*FACT_COLUMNS).dropDuplicates(PLACE_DAY)


def snapshot_as_of(facts: DataFrame, day: str | dt.date) -> DataFrame:
    """Each place's latest row on or before ``day``, with how many days it is old."""
    d = _as_date(day)
    latest = latest_by(
        facts.where(F.col("report_date") <= d), PLACE, ["report_date"], COUNTS
    )
    return latest.select(
        *PLACE,
        F.col("report_date").alias("as_of"),
        F.datediff(d, F.col("report_date")).alias("days_stale"),
        *COUNTS,
    )


def snapshot_documents(facts: DataFrame) -> DataFrame:
    """One search document per fact row (repeats once), named as the index expects.

    Spaces in names become '_'; dots stay inside a name because the place is
    read from its three columns, not split from the key.
    """
    return facts.dropDuplicates(PLACE_DAY).select(*_document_columns())


def _document_columns() -> list[F.Column]:
    return [
        F.date_format("report_date", "yyyy-MM-dd").alias("DATE"),
        R.key_part("country").alias("COUNTRY"),
        R.key_part("state").alias("STATE"),
        R.key_part("city").alias("CITY"),
        F.col("confirmed").alias("CONFIRMED"),
        F.col("deaths").alias("DEATH"),
        F.col("recovered").alias("RECOVERED"),
        F.col("active").alias("ACTIVE"),
    ]


def day_documents(facts: DataFrame, day: str | dt.date) -> DataFrame:
    """Search documents of one report day, one per place."""
    return daily_snapshot(facts, day).select(*_document_columns())


def document_id(*cols: str) -> F.Column:
    """A stable document id derived from place and day, so re-exports overwrite."""
    return F.sha2(F.concat_ws("\u001f", *[F.col(c) for c in cols]), 256)


def snapshot_view(facts: DataFrame, day: str | dt.date) -> DataFrame:
    """One day of facts as the five text columns the export queries: Rowkey and four counts."""
    snap = daily_snapshot(facts, day)
    return snap.select(
        F.col("location_key").alias("Rowkey"),
        F.col("confirmed").cast("string").alias("Confirmed"),
        F.col("deaths").cast("string").alias("Death"),
        F.col("recovered").cast("string").alias("Recovered"),
        F.col("active").cast("string").alias("Active"),
    )


def snapshot_sql(facts: DataFrame, day: str | dt.date, view: str, sql: str | None = None) -> DataFrame:
    """Registers one day's snapshot view under ``view`` and runs ``sql`` on it (default: all of it)."""
    snapshot_view(facts, day).createOrReplaceTempView(view)
    return facts.sparkSession.sql(sql or f"SELECT * FROM `{view}`")


def identified_documents(facts: DataFrame) -> DataFrame:
    """Search documents with an id from the exact place and day, so that names differing in a space stay apart."""
    return facts.dropDuplicates(PLACE_DAY).select(document_id(*PLACE_DAY).alias("doc_id"), *_document_columns())


def report_revision_history(reports: DataFrame) -> DataFrame:
    """Every version of each place's counts for a day, with the file days between which it stood.

    Reports are taken in arrival order. One whose four counts equal those just
    before it starts no version; counts that return to an older value do. The
    last version has no ``known_until``.
    """
    arrival = Window.partitionBy(*PLACE_DAY).orderBy("seq", "path")
    counts = F.struct(*COUNTS)
    starts = reports.withColumn("_same", counts.eqNullSafe(F.lag(counts).over(arrival))).where("not _same")
    known_from = R.file_day("path")
    return starts.select(
        *PLACE_DAY,
        F.row_number().over(arrival).alias("version"),
        known_from.alias("known_from"),
        F.lead(known_from).over(arrival).alias("known_until"),
        *COUNTS, "seq",
    )


def changed_by(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The facts of ``batch`` that are new to ``stored`` or change one of its counts, once merged.

    Both have one row per place and day, ``stored`` also equal copies. Of equal
    ``seq`` and ``path``, the batch's row wins; an older one changes nothing.
    """
    order, counts = ["seq", "path"], F.struct(*COUNTS)
    row = F.struct(F.struct(*order).alias("arrival"), counts.alias("counts"), "location_key")
    both = batch.select(*PLACE_DAY, row.alias("new"), F.lit(None).cast(stored.select(row).schema[0].dataType).alias("old")).unionByName(
        stored.select(*PLACE_DAY, F.lit(None).cast(batch.select(row).schema[0].dataType).alias("new"), row.alias("old")))
    met = both.groupBy(*PLACE_DAY).agg(F.max("new").alias("new"), F.max("old").alias("old")).where("new is not null")
    changed = F.col("old").isNull() | ((F.col("new.arrival") >= F.col("old.arrival")) & ~F.col("new.counts").eqNullSafe(F.col("old.counts")))
    return met.where(changed).select("new.location_key", *PLACE_DAY, "new.counts.*", "new.arrival.*")
