"""The search index of exported documents: duplicates, drift and re-export.

Documents of one (DATE, COUNTRY, STATE, CITY) are one place-day; an index
that received a day twice holds two documents for it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions import reports as R
from casetide.operators.facts import latest_by
from casetide.schemas import COUNTS, DOC_COLUMNS, PLACE, PLACE_DAY

DOC_KEY = ["DATE", "COUNTRY", "STATE", "CITY"]
DOC_COUNTS = ["CONFIRMED", "DEATH", "RECOVERED", "ACTIVE"]


def dedupe_index_documents(docs: DataFrame) -> DataFrame:
    """One document per place-day: the latest indexed, ties to the greater doc_id."""
    payload = [c for c in DOC_COLUMNS if c not in DOC_KEY]
    kept = latest_by(docs, DOC_KEY, ["indexed_at", "doc_id"], payload)
    return kept.select("doc_id", *DOC_KEY, *DOC_COUNTS, "indexed_at")


def index_vs_facts_drift(index_docs: DataFrame, fact_docs: DataFrame) -> DataFrame:
    """Differences between the index and the facts on the days the index holds.

    A left-semi join on the index's days keeps the facts side to those days
    before the full outer match, without collecting the day list.
    """
    idx = dedupe_index_documents(index_docs)
    days = idx.select("DATE").distinct()
    facts_on_days = fact_docs.join(days, "DATE", "left_semi")
    left = idx.select(*DOC_KEY, *[F.col(c).alias("i_" + c) for c in DOC_COUNTS], F.lit(True).alias("_i"))
    right = facts_on_days.select(*DOC_KEY, *[F.col(c).alias("f_" + c) for c in DOC_COUNTS], F.lit(True).alias("_f"))
    both = left.join(right, DOC_KEY, "full_outer")
    same = F.lit(True)
    for c in DOC_COUNTS:
        same = same & F.col("i_" + c).eqNullSafe(F.col("f_" + c))
    status = (
        F.when(F.col("_i").isNull(), F.lit("missing_in_index"))
        .when(F.col("_f").isNull(), F.lit("extra_in_index"))
        .when(~same, F.lit("stale"))
    )
    return both.select(
        *DOC_KEY, status.alias("status"),
        F.col("i_CONFIRMED").alias("index_confirmed"), F.col("f_CONFIRMED").alias("facts_confirmed"),
    ).where(F.col("status").isNotNull())


def replace_day(index_docs: DataFrame, fresh: DataFrame, day: str) -> DataFrame:
    """Index content after replacing one day's documents with a fresh export."""
    kept = index_docs.where(F.col("DATE") != F.lit(day)).select(*DOC_COLUMNS)
    return kept.unionByName(fresh.select(*DOC_COLUMNS))


def audit_documents(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Whether each document was right when it was indexed, and whether it still is.

    ``history`` has every version of each place's counts for a day (``report_revision_history``). They are
    gathered per place and day, at most one for each report, so a document meets them in one row. It is compared with the version
    known on the day it was indexed and with the last one: ``right`` if no count
    that both give differs, ``wrong`` if one does, ``unknown`` without a version.
    Names that differ only in a space and ``_`` give a document several places.
    """
    fields = dict(zip(("CONFIRMED", "DEATH", "RECOVERED", "ACTIVE"), COUNTS, strict=True))
    versions = (history.groupBy(*PLACE_DAY).agg(F.sort_array(F.collect_list(F.struct("version", "known_from", *COUNTS))).alias("versions"))
                .select(F.date_format("report_date", "yyyy-MM-dd").alias("DATE"), *[R.key_part(c).alias(c.upper()) for c in PLACE],
                        F.struct(*PLACE).alias("place"), "versions"))
    then = F.filter("versions", lambda v: v["known_from"] <= R.utc_day("indexed_at"))
    joined = docs.join(versions, ["DATE", "COUNTRY", "STATE", "CITY"], "left").select(
        "doc_id", *fields, F.col("place"), F.try_element_at(then, F.lit(-1)).alias("then"), F.try_element_at("versions", F.lit(-1)).alias("now"))

    def judged(version: str) -> Column:
        differs = reduce(or_, [F.coalesce(F.col(f) != F.col(f"{version}.{c}"), F.lit(False)) for f, c in fields.items()])
        return F.when(F.col(version).isNull(), "unknown").when(differs, "wrong").otherwise("right")

    return joined.select("doc_id", *[F.col(f"place.{c}").alias(c) for c in PLACE], F.col("then.version").alias("version"),
                         judged("then").alias("when_indexed"), judged("now").alias("today"))
