"""Batch jobs that load report lines into the facts table and export documents.

The facts table is Parquet partitioned by report_date. Next to the fact
columns it keeps ``path``, the file of the winning line, which settles ties of
equal ``seq`` between source folders the same way in every batch split.
Rejected lines go to their own table, partitioned by the file's day and keyed
by (path, line_no), so a rerun rewrites them instead of adding copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import reports as R
from casetide.operators import cells as C
from casetide.operators import normalize as N
from casetide.operators.facts import changed_by, day_documents, document_id, identified_documents, latest_reports
from casetide.operators.index import DOC_KEY, dedupe_index_documents, replace_day
from casetide.operators.places import places_by_key
from casetide.schemas import DOC_COLUMNS, FACT_COLUMNS, FACTS_DDL, PLACE_DAY
from casetide.session import checkpoint_root
from casetide.sources import store
from casetide.sources.files import read_report_text_files

FACTS_TABLE_DDL = FACTS_DDL + ", path string"
FACTS_TABLE_COLUMNS = FACT_COLUMNS + ["path"]
REJECTS_DDL = "path string, line_no int, line string, reason string, file_day date"
REJECTS_COLUMNS = ["path", "line_no", "line", "reason", "file_day"]


def upsert_lines(
    spark: SparkSession,
    raw: DataFrame,
    facts_location: str,
    rejects_location: str,
) -> list:
    """Parses a batch of raw file lines and merges it into facts and rejects.

    The batch is parsed once and written to the working folder, where both merges read
    it. A line that comes again replaces what was stored for it: its facts on
    equal order, and its reject also when it is accepted now. Files without a
    date in their name have their rejects in a partition of their own. Returns
    the report days rewritten.
    """
    with store.written(_parse(raw), "parsed") as parsed:
        return _merge_parsed(spark, parsed, _reports(parsed), facts_location, rejects_location)


def _parse(raw: DataFrame) -> DataFrame:
    return N.compact(N.parse_reports(N.read_report_files(raw)), "path", "line_no", "seq")


def _reports(parsed: DataFrame) -> DataFrame:
    return N.accepted(parsed, "path", "seq")


def _merge_parsed(spark: SparkSession, parsed: DataFrame, reports: DataFrame, facts_location: str, rejects_location: str) -> list:
    days = store.merge_partitions(
        spark, reports, facts_location, FACTS_TABLE_DDL, "report_date",
        PLACE_DAY, ["seq", "path"], FACTS_TABLE_COLUMNS,
    )
    rejects = N.rejected(parsed, "path", "line_no").withColumn("file_day", R.file_day("path"))
    store.merge_partitions(
        spark, rejects, rejects_location, REJECTS_DDL, "file_day", ["path", "line_no"], [], REJECTS_COLUMNS,
        replaced=parsed.select("path", "line_no", R.file_day("path").alias("file_day")),
    )
    return days


def ingest_report_files(
    spark: SparkSession,
    table: str | None,
    raw: DataFrame,
    facts_location: str,
    rejects_location: str,
) -> DataFrame:
    """Loads report lines into the facts table, creating the table if absent.

    Per place and day the line with the highest seq wins (ties to the greater
    path), replacing all four counts. Rerunning on the same files changes
    nothing; the result does not depend on how files are split into batches.
    """
    store.ensure_table(spark, table, facts_location, FACTS_TABLE_DDL)
    upsert_lines(spark, raw, facts_location, rejects_location)
    return store.ensure_table(spark, table, facts_location, FACTS_TABLE_DDL)


def insert_line(
    spark: SparkSession,
    path: str,
    line_no: int,
    line: str,
    facts_location: str,
    rejects_location: str,
) -> list:
    """Upserts one report line, as a one-row batch; returns the report days rewritten."""
    row = spark.createDataFrame([(path, line_no, line)], "path string, line_no int, line string")
    return upsert_lines(spark, row, facts_location, rejects_location)


def ingest_report_folder(
    spark: SparkSession,
    table: str | None,
    folder: str,
    facts_location: str,
    rejects_location: str,
) -> DataFrame:
    """Batch ingest of every daily report file under ``folder`` (``*/MM-dd-yyyy.csv``)."""
    raw = read_report_text_files(spark, f"{folder.rstrip('/')}/*/*.csv", base=folder)
    return ingest_report_files(spark, table, raw, facts_location, rejects_location)


def upsert_report_batch(
    spark: SparkSession,
    raw: DataFrame,
    facts_location: str,
    rejects_location: str,
) -> list:
    """Merges a batch of report files into an existing facts table.

    Stored rows keep their seq; on equal seq a batch row beats a stored row
    from another load (its path is NULL) and otherwise the greater path wins.
    Only the report days the batch touches are rewritten.
    """
    return upsert_lines(spark, raw, facts_location, rejects_location)


def rebuild_report_day(
    spark: SparkSession,
    raw: DataFrame,
    day: str | dt.date,
    facts_location: str,
) -> DataFrame:
    """Recomputes one report day from the full raw feed and replaces its partition.

    Any file may hold a line stamped with the day, so every line is parsed, but
    only the day's partition is written.
    """
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    reports = N.unify_reports(N.read_report_files(raw)).where(F.col("report_date") == F.lit(d))
    rebuilt = latest_reports(reports, ("seq", "path")).select(*FACTS_TABLE_COLUMNS)
    store.overwrite_partition(spark, rebuilt, facts_location, FACTS_TABLE_DDL, "report_date", d.isoformat())
    return rebuilt



def withdraw_report_file(spark: SparkSession, raw: DataFrame, path: str, facts_location: str, rejects_location: str) -> list:
    """Takes a faulty report file back out of facts and rejects.

    Where a line of the file had won, its place and day falls back to the winner
    among the other files of ``raw``, or goes if there is none. Only report days on
    which the file had won are rewritten; they are returned.
    """
    checkpoint_root(spark)
    of_file = F.col("path").eqNullSafe(F.lit(path))
    won = store.read_or_empty(spark, facts_location, FACTS_TABLE_DDL).where(of_file).select(*PLACE_DAY).checkpoint()
    # Most reports are of other days, and need not be sorted and sent to be compared with the file's.
    near = F.col("report_date").isin(store.touched_partitions(won, "report_date"))
    others = N.unify_reports(N.read_report_files(raw.where(~of_file))).where(near).join(won, PLACE_DAY, "left_semi")
    days = store.merge_partitions(
        spark, latest_reports(others, ("seq", "path")), facts_location, FACTS_TABLE_DDL, "report_date",
        PLACE_DAY, ["seq", "path"], FACTS_TABLE_COLUMNS, replaced=won,
    )
    rejects = store.read_or_empty(spark, rejects_location, REJECTS_DDL).where(of_file).checkpoint()
    store.merge_partitions(
        spark, rejects.limit(0), rejects_location, REJECTS_DDL, "file_day", ["path", "line_no"], [], REJECTS_COLUMNS,
        replaced=rejects.select("path", "line_no", "file_day"),
    )
    return days


SET_ASIDE_DDL = "row_key string, family string, qualifier string, value string, version timestamp, cell_id bigint"


def migrate_stored_table(spark: SparkSession, cells: DataFrame, reports: DataFrame, facts_location: str, set_aside_location: str) -> None:
    """Moves the whole key-value table into the facts table; running it again changes nothing.

    ``reports`` tells the real names behind the keys. Cells without a usable place
    or day are set aside in a table of their own.
    """
    with store.written(C.facts_from_cells(cells, places_by_key(reports)), "migrated") as facts:
        store.merge_partitions(
            spark, facts.withColumn("path", F.lit(None).cast("string")), facts_location, FACTS_TABLE_DDL, "report_date",
            ["location_key", *PLACE_DAY], ["seq", "path"], FACTS_TABLE_COLUMNS,
        )
        columns = ["row_key", "family", "qualifier", "value", "version"]
        left = C.cells_without_facts(cells.select(*columns), facts).withColumn("cell_id", F.xxhash64(*columns))
        store.append_new(spark, left, set_aside_location, SET_ASIDE_DDL, "family", ["cell_id"])


DOC_TABLE_DDL = (
    "doc_id string, DATE string, COUNTRY string, STATE string, CITY string, "
    "CONFIRMED bigint, DEATH bigint, RECOVERED bigint, ACTIVE bigint"
)
JSON_OPTIONS = {"ignoreNullFields": "false"}


def export_day_documents(
    spark: SparkSession,
    table: str | None,
    day: str | dt.date,
    index_location: str,
    fmt: str = "json",
) -> DataFrame:
    """Exports one report day of the facts table as one search document per place.

    The day filter prunes to one partition; the export replaces that day's
    folder of JSON documents (or, for a connector format, upserts by id). Each
    document's id is derived from place and day.
    """
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    facts = store.stored_table(spark, table)
    docs = day_documents(facts, d).withColumn("doc_id", document_id("DATE", "COUNTRY", "STATE", "CITY"))
    if fmt == "json":
        store.overwrite_partition(spark, docs, index_location, DOC_TABLE_DDL, "DATE", d.isoformat(),
                                  "json", JSON_OPTIONS)
    else:
        store.write_documents(docs.select("doc_id", *DOC_COLUMNS), index_location, fmt=fmt, id_col="doc_id")
    return docs.select(*DOC_COLUMNS)


def reindex_day_documents(
    spark: SparkSession,
    index_docs: DataFrame,
    facts: DataFrame,
    day: str,
    index_location: str,
) -> DataFrame:
    """Replaces one day's documents in the index with a fresh export.

    A static overwrite of the day's partition deletes its old documents, even
    when the fresh export is empty, and leaves every other day untouched.
    """
    fresh = day_documents(facts, day).withColumn("doc_id", document_id("DATE", "COUNTRY", "STATE", "CITY"))
    store.overwrite_partition(spark, fresh, index_location, DOC_TABLE_DDL, "DATE", day, "json", JSON_OPTIONS)
    return replace_day(index_docs, fresh, day)



def index_stored_day(spark: SparkSession, table: str | None, day: str, index: str, indexes_location: str) -> None:
    """Puts one day of the stored key-value table into the named search index, replacing that day's documents."""
    cells = store.stored_table(spark, table)
    docs = C.stored_documents(C.stored_day_view(cells, day), day).withColumn("doc_id", document_id("DATE", "row_key"))
    store.overwrite_partition(spark, docs, f"{indexes_location.rstrip('/')}/{index}", DOC_TABLE_DDL, "DATE", day, "json", JSON_OPTIONS)


def put_documents(spark: SparkSession, docs: DataFrame, index_location: str) -> None:
    """Puts documents into an index folder; one with the same ``doc_id`` is replaced, all others stay."""
    columns = ["doc_id", *DOC_COLUMNS]
    days = store.touched_partitions(docs, "DATE")
    if days:
        stored = store.read_or_empty(spark, index_location, DOC_TABLE_DDL, "json").where(F.col("DATE").isin(days))
        rows = stored.join(docs.select("doc_id"), "doc_id", "left_anti").select(*columns).unionByName(docs.select(*columns))
        with store.written(rows, "documents") as merged:
            store.write_documents(merged, index_location)


def index_batch_changes(spark: SparkSession, raw: DataFrame, facts_location: str, rejects_location: str, index_location: str) -> list:
    """Merges a batch of report files into the facts table, and sends the index only documents that this adds or changes.

    The documents go first. A job that ends before the merge finds the same
    changes when it runs again, and replaces their documents by themselves.
    Once the batch is merged, running it again sends nothing. Returns the report days rewritten.
    """
    store.finish_upsert(spark, facts_location, FACTS_TABLE_DDL, "report_date")
    with store.written(_parse(raw), "parsed") as parsed, store.written(latest_reports(_reports(parsed)), "batch") as batch:
        days = store.touched_partitions(batch, "report_date")
        stored = store.read_partitions(spark, facts_location, FACTS_TABLE_DDL, "report_date", days)
        changes = batch if stored is None else changed_by(batch, stored)
        with store.written(identified_documents(changes), "changes") as docs:
            put_documents(spark, docs, index_location)
        return _merge_parsed(spark, parsed, batch, facts_location, rejects_location)


INDEX_DDL = DOC_TABLE_DDL + ", indexed_at timestamp"
# Indexing times decide which document stays, so they are written to the microsecond.
INDEX_OPTIONS = JSON_OPTIONS | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def dedupe_index(spark: SparkSession, index_location: str) -> DataFrame:
    """Removes repeated exports from an index folder: one document per place and day.

    The kept document is the latest indexed (ties to the greater doc_id). Only
    days holding a repeat are rewritten; the kept rows are checkpointed first,
    so the rewrite does not read the files it replaces.
    """
    docs = spark.read.schema(INDEX_DDL).options(**INDEX_OPTIONS).json(index_location)
    kept = dedupe_index_documents(docs)
    repeated_days = docs.groupBy(*DOC_KEY).count().where(F.col("count") > 1).select("DATE").distinct()
    checkpoint_root(spark)
    rewrite = kept.join(repeated_days, "DATE", "left_semi").checkpoint(eager=True)
    (
        rewrite.select(*[c.split()[0] for c in INDEX_DDL.split(", ")])
        .hint("rebalance", "DATE")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**INDEX_OPTIONS)
        .partitionBy("DATE")
        .json(index_location)
    )
    return kept
