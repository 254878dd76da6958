"""End-to-end runs of the writing jobs over a folder of tables.

Each run writes into a new folder under the session's checkpoint root (the
shared folder the cluster names), runs the job to completion and returns what
the job stored, read back from storage. Streaming runs use an
``availableNow`` trigger: they process everything present and stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators import cells as C
from casetide.operators import messages as M
from casetide.operators import places as P
from casetide.operators.normalize import REPORT_COLUMNS
from casetide.plans import both_feeds as B
from casetide.plans import ingest as I
from casetide.plans.feed import raw_lines, unify_reports
from casetide.schemas import DOC_COLUMNS, FACT_COLUMNS
from casetide.session import work_dir
from casetide.sources import store
from casetide.sources.files import read_table
from casetide.sources.topic import read_landed_messages
from casetide.streaming import jobs as S

STORED_DOC_DDL = (
    "row_key string, DATE string, COUNTRY string, STATE string, CITY string, "
    "CONFIRMED bigint, DEATH bigint, RECOVERED bigint, ACTIVE bigint"
)


def unique_table_name(prefix: str = "covid19") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def topic_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic table of a folder, read as a stream of messages."""
    return read_landed_messages(spark, f"{tables.rstrip('/')}/{{topic_messages.parquet}}", streaming=True,
                                max_files_per_trigger=max_files_per_trigger)


def read_facts(spark: SparkSession, location: str, ddl: str = I.FACTS_TABLE_DDL) -> DataFrame:
    return store.read_or_empty(spark, location, ddl).select(*FACT_COLUMNS)


def ingest_report_files(spark: SparkSession, tables: str) -> DataFrame:
    """Batch ingest of all report lines into a new facts table; returns its rows."""
    work = work_dir(spark, "ingest")
    I.ingest_report_files(spark, unique_table_name(), raw_lines(spark, tables), f"{work}/facts", f"{work}/rejects")
    return read_facts(spark, f"{work}/facts")


def rebuild_report_day(spark: SparkSession, tables: str, day: str = "2025-04-02") -> DataFrame:
    """Rebuilds one report day's partition from the full raw feed; returns it."""
    work = work_dir(spark, "rebuild")
    I.rebuild_report_day(spark, raw_lines(spark, tables), day, f"{work}/facts")
    return read_facts(spark, f"{work}/facts").where(F.col("report_date") == F.lit(day).cast("date"))


def export_stored_day(spark: SparkSession, tables: str, day: str = "2025-06-01") -> DataFrame:
    """Exports one stored day as documents into a day folder; returns the folder's documents."""
    work = work_dir(spark, "export-stored")
    docs = C.stored_documents(C.stored_day_view(read_table(spark, tables, "stored_cells"), day), day)
    store.overwrite_partition(spark, docs, f"{work}/index", STORED_DOC_DDL, "DATE", day, "json", I.JSON_OPTIONS)
    return store.read_or_empty(spark, f"{work}/index", STORED_DOC_DDL, "json").where(F.col("DATE") == day).select(
        "row_key", *DOC_COLUMNS
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_topic_stream(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "topic-ingest")
    _run(S.ingest_topic_stream(spark, topic_stream(spark, tables), f"{work}/facts", f"{work}/rejects",
                               f"{work}/checkpoint", available_now=True))
    return read_facts(spark, f"{work}/facts", S.TOPIC_FACTS_DDL)


def stream_country_totals(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "topic-totals")
    _run(S.stream_country_totals(spark, topic_stream(spark, tables), f"{work}/facts", f"{work}/rejects",
                                 f"{work}/totals", f"{work}/checkpoint", available_now=True))
    return store.read_or_empty(spark, f"{work}/totals", S.TOTALS_DDL).select(
        "country", "report_date", "places", "confirmed", "deaths", "recovered", "active"
    )


def land_topic_messages(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "landing")
    _run(S.land_topic_messages(spark, topic_stream(spark, tables), f"{work}/landed", f"{work}/checkpoint",
                               available_now=True))
    return store.read_or_empty(spark, f"{work}/landed", S.LANDED_DDL).drop("msg_day")


def stream_hourly_message_counts(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "hourly")
    _run(S.stream_hourly_message_counts(spark, topic_stream(spark, tables), f"{work}/landed", f"{work}/counts",
                                        f"{work}/checkpoint", available_now=True))
    return store.read_or_empty(spark, f"{work}/counts", S.HOURLY_DDL).drop("msg_day")


def stream_reject_counts_hourly(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "reject-hourly")
    _run(S.stream_reject_counts_hourly(spark, topic_stream(spark, tables), f"{work}/landed", f"{work}/counts",
                                       f"{work}/checkpoint", available_now=True))
    return store.read_or_empty(spark, f"{work}/counts", S.REJECT_HOURLY_DDL).drop("msg_day")


def stream_late_reports(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "late")
    _run(S.stream_late_reports(spark, topic_stream(spark, tables), f"{work}/alerts", f"{work}/checkpoint",
                               available_now=True))
    return store.read_or_empty(spark, f"{work}/alerts", S.LATE_DDL).select(
        "partition", "offset", "msg_ts", "country", "state", "city", "report_date", "lag_days"
    )


WITHDRAWN_FILE = "daily_reports/source_000/04-02-2025.csv"


def withdraw_report_file(spark: SparkSession, tables: str, path: str = WITHDRAWN_FILE) -> DataFrame:
    """Ingests all report lines, then takes one file back out; returns the facts."""
    work = work_dir(spark, "withdraw")
    raw = raw_lines(spark, tables)
    I.upsert_lines(spark, raw, f"{work}/facts", f"{work}/rejects")
    I.withdraw_report_file(spark, raw, path, f"{work}/facts", f"{work}/rejects")
    return read_facts(spark, f"{work}/facts")


def migrate_stored_table(spark: SparkSession, tables: str) -> DataFrame:
    """Moves the stored key-value table into a new facts table; returns its rows."""
    work = work_dir(spark, "migrate")
    I.migrate_stored_table(spark, read_table(spark, tables, "stored_cells"), unify_reports(spark, tables),
                           f"{work}/facts", f"{work}/set_aside")
    return read_facts(spark, f"{work}/facts")


def index_topic_stream(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "topic-index")
    _run(S.index_topic_stream(spark, topic_stream(spark, tables), f"{work}/facts", f"{work}/rejects", f"{work}/index",
                              f"{work}/checkpoint", available_now=True))
    return store.read_or_empty(spark, f"{work}/index", I.DOC_TABLE_DDL, "json").select(*DOC_COLUMNS)


def topic_bursts(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "bursts")
    _run(S.stream_topic_bursts(spark, topic_stream(spark, tables), f"{work}/landed", f"{work}/bursts", f"{work}/checkpoint", available_now=True))
    return M.bursts(store.read_or_empty(spark, f"{work}/bursts", S.BURSTS_DDL))


def silent_place_alarms(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "silence")
    _run(S.stream_silence_alarms(spark, topic_stream(spark, tables), f"{work}/landed", f"{work}/heard", f"{work}/alarms",
                                 f"{work}/checkpoint", available_now=True))
    return store.read_or_empty(spark, f"{work}/alarms", S.ALARMS_DDL).drop("alarm_day")


def messages_confirmed_by_file(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "confirmations")
    files = spark.readStream.schema("path string, line_no int, line string").parquet(f"{tables.rstrip('/')}/{{report_lines.parquet}}")
    _run(S.stream_file_confirmations(spark, topic_stream(spark, tables), files, f"{work}/sent", f"{work}/filed", f"{work}/confirmed",
                                     f"{work}/checkpoint", available_now=True))
    return store.read_or_empty(spark, f"{work}/confirmed", S.CONFIRMED_DDL).drop("msg_day")


def load_both_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Loads the report files and the whole topic into one new facts table; returns its rows, each with its feed."""
    work = work_dir(spark, "both-feeds")
    B.load_files(spark, raw_lines(spark, tables), f"{work}/facts", f"{work}/rejected_lines")
    B.load_messages(spark, read_table(spark, tables, "topic_messages"), f"{work}/facts", f"{work}/rejected_messages")
    return store.read_or_empty(spark, f"{work}/facts", B.JOINT_FACTS_DDL).select(*REPORT_COLUMNS, "source", "arrived")


def shared_places_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Stores a summary of each report day's places, and compares all months by these summaries."""
    work = work_dir(spark, "places")
    P.places_by_day(unify_reports(spark, tables)).write.parquet(f"{work}/summaries")
    month = F.trunc("report_date", "month")
    shared = P.shared_places(store.read_or_empty(spark, f"{work}/summaries", "report_date date, places binary"), month)
    return shared.withColumnsRenamed({"period_a": "month_a", "period_b": "month_b"})
