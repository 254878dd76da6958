"""One facts table from report files and the live topic together.

A site can load its backlog from files and then go live, in either order and
any number of times: for each place and day the report that arrived last wins.
A day's files arrive after its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions import reports as R
from casetide.operators import messages as M
from casetide.operators import normalize as N
from casetide.plans.ingest import REJECTS_COLUMNS, REJECTS_DDL
from casetide.schemas import PLACE_DAY
from casetide.sources import store
from casetide.streaming.jobs import TOPIC_REJECTS_COLUMNS, TOPIC_REJECTS_DDL

# How reports of both feeds follow each other; what a feed does not have is NULL.
ARRIVAL = ["arrived", "from_file", "msg_ts", "partition", "seq", "path"]
JOINT_FACTS_DDL = (
    "location_key string, country string, state string, city string, report_date date, confirmed bigint, deaths bigint, recovered bigint, "
    "active bigint, source string, arrived date, from_file boolean, msg_ts timestamp, partition int, seq bigint, path string"
)
JOINT_FACTS_COLUMNS = [*N.REPORT_COLUMNS, "source", *ARRIVAL]


def _merge(spark: SparkSession, reports: DataFrame, facts_location: str) -> list:
    return store.merge_partitions(spark, reports, facts_location, JOINT_FACTS_DDL, "report_date", PLACE_DAY, ARRIVAL, JOINT_FACTS_COLUMNS)


def load_files(spark: SparkSession, raw: DataFrame, facts_location: str, rejects_location: str) -> list:
    """Merges raw report lines into the joint facts, and sets bad lines aside; returns the report days rewritten."""
    with store.written(N.compact(N.parse_reports(N.read_report_files(raw)), "path", "line_no", "seq"), "parsed") as parsed:
        reports = N.accepted(parsed, "path", "seq").select(
            "*", F.lit("file").alias("source"), R.file_day("path").alias("arrived"), F.lit(True).alias("from_file"),
            F.lit(None).cast("timestamp").alias("msg_ts"), F.lit(None).cast("int").alias("partition"))
        days = _merge(spark, reports, facts_location)
        rejects = N.rejected(parsed, "path", "line_no").withColumn("file_day", R.file_day("path"))
        store.merge_partitions(spark, rejects, rejects_location, REJECTS_DDL, "file_day", ["path", "line_no"], [], REJECTS_COLUMNS)
    return days


def load_messages(spark: SparkSession, messages: DataFrame, facts_location: str, rejects_location: str) -> list:
    """Merges topic messages into the joint facts, and sets bad ones aside; returns the report days rewritten."""
    parse = N.compact(M.parse_messages(M.message_lines(messages)), "topic", "partition", "offset", "msg_ts")
    with store.written(parse, "parsed") as parsed:
        reports = M.topic_reports(parsed).select(
            "*", F.lit("topic").alias("source"), R.utc_day("msg_ts").alias("arrived"), F.lit(False).alias("from_file"),
            F.lit(None).cast("string").alias("path"))
        days = _merge(spark, reports, facts_location)
        rejects = N.rejected(parsed, "topic", "partition", "offset", "msg_ts").withColumn("msg_day", R.utc_day("msg_ts"))
        store.merge_partitions(spark, rejects, rejects_location, TOPIC_REJECTS_DDL, "msg_day", M.MESSAGE_KEY, [], TOPIC_REJECTS_COLUMNS)
    return days
