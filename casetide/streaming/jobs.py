"""Structured Streaming jobs for report files and the report topic.

Each job is ``readStream`` -> ``foreachBatch`` -> idempotent writes. State
lives in tables, not in the stream: a micro-batch merges into the partitions
it touches (report days or message days) by a grouped struct max, so a batch
replayed after a failure rewrites the same rows, and a restart on the
checkpoint reads no source twice. There is no watermark: a late correction for
an old day still replaces that day, as the facts require.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casetide.functions import reports as R
from casetide.operators import analytics as A
from casetide.operators import feeds as FE
from casetide.operators import messages as M
from casetide.operators import normalize as N
from casetide.operators.facts import identified_documents
from casetide.plans.ingest import upsert_lines
from casetide.schemas import COUNTS, FACT_COLUMNS, FACTS_DDL, MESSAGE_SCHEMA, PLACE, PLACE_DAY
from casetide.sources import store

DEFAULT_TRIGGER = "2 seconds"
RAW_LINE = "struct<path:string,line_no:int,line:string>"

TOPIC_FACTS_DDL = FACTS_DDL + ", msg_ts timestamp, partition int"
TOPIC_FACTS_COLUMNS = FACT_COLUMNS + ["msg_ts", "partition"]
TOPIC_REJECTS_DDL = (
    "topic string, partition int, offset bigint, msg_ts timestamp, line string, reason string, msg_day date"
)
TOPIC_REJECTS_COLUMNS = ["topic", "partition", "offset", "msg_ts", "line", "reason", "msg_day"]
LANDED_DDL = MESSAGE_SCHEMA + ", msg_day date"
TOTALS_DDL = (
    "country string, report_date date, places bigint, confirmed bigint, deaths bigint, "
    "recovered bigint, active bigint"
)
HOURLY_DDL = "hour timestamp, messages bigint, keyed bigint, keyless bigint, msg_day date"
REJECT_HOURLY_DDL = "hour timestamp, reason string, rejects bigint, messages bigint, msg_day date"
BURSTS_DDL = "topic string, partition int, first_ts timestamp, last_ts timestamp, messages bigint, msg_day date"
HEARD_DDL = "accepted boolean, country string, state string, city string, first_ts timestamp, last_ts timestamp, msg_day date"
ALARMS_DDL = "country string, state string, city string, last_ts timestamp, alarm_ts timestamp, alarm_day date"
SENT_DDL = (
    "topic string, partition int, offset bigint, msg_ts timestamp, country string, state string, city string, report_date date, "
    "confirmed bigint, deaths bigint, recovered bigint, active bigint, msg_day date"
)
FILED_DDL = (
    "country string, state string, city string, report_date date, confirmed bigint, deaths bigint, recovered bigint, active bigint, "
    "line_id bigint, file_day date"
)
CONFIRMED_DDL = (
    "topic string, partition int, offset bigint, msg_ts timestamp, country string, state string, city string, report_date date, "
    "confirmed bigint, file_day date, msg_day date"
)
LATE_DDL = (
    "partition int, offset bigint, msg_ts timestamp, country string, state string, city string, "
    "report_date date, lag_days int"
)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: str | None, available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def _with_day(df: DataFrame, ts: str, name: str = "msg_day") -> DataFrame:
    return df.withColumn(name, R.utc_day(ts))


def upsert_topic_batch(spark: SparkSession, batch: DataFrame, facts_location: str, rejects_location: str) -> list:
    """Parses one batch of messages and merges it into topic facts and rejects.

    Facts keep the message latest in arrival order (msg_ts, partition, offset);
    rejects are keyed by (topic, partition, offset), so a redelivered or
    replayed message is stored once. Returns the report days rewritten.
    """
    parse = N.compact(M.parse_messages(M.message_lines(batch)), "topic", "partition", "offset", "msg_ts")
    with store.written(parse, "parsed") as parsed:
        days = store.merge_partitions(
            spark, M.topic_reports(parsed), facts_location, TOPIC_FACTS_DDL, "report_date",
            PLACE_DAY, ["msg_ts", "partition", "seq"], TOPIC_FACTS_COLUMNS,
        )
        rejects = _with_day(N.rejected(parsed, "topic", "partition", "offset", "msg_ts"), "msg_ts")
        store.merge_partitions(
            spark, rejects, rejects_location, TOPIC_REJECTS_DDL, "msg_day",
            M.MESSAGE_KEY, [], TOPIC_REJECTS_COLUMNS,
        )
    return days


def ingest_topic_stream(spark: SparkSession, messages: DataFrame, facts_location: str, rejects_location: str,
                        checkpoint: str, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                        name: str | None = None) -> StreamingQuery:
    """Keeps the latest counts per place and day current as messages arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_topic_batch(spark, batch, facts_location, rejects_location)

    return _start(messages, handle, checkpoint, trigger, available_now, name)


def stream_country_totals(spark: SparkSession, messages: DataFrame, facts_location: str, rejects_location: str,
                          totals_location: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                          available_now: bool = False) -> StreamingQuery:
    """Keeps per-country daily sums of the latest counts current as messages arrive.

    After each batch's facts merge, the totals of exactly the touched report
    days are recomputed from those facts partitions and replace their own
    partitions, so a correction updates its day's totals in place.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = upsert_topic_batch(spark, batch, facts_location, rejects_location)
        if not days:
            return
        day_facts = store.read_partitions(spark, facts_location, TOPIC_FACTS_DDL, "report_date", days)
        totals = A.country_daily_totals(day_facts)
        (
            totals.hint("rebalance", "report_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(totals_location)
        )

    return _start(messages, handle, checkpoint, trigger, available_now, None)



def index_topic_stream(spark: SparkSession, messages: DataFrame, facts_location: str, rejects_location: str,
                       index_location: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                       available_now: bool = False) -> StreamingQuery:
    """Keeps the search index current from the topic, one document per place and day.

    After each batch's facts merge, the documents of the touched report days are
    written anew, so a correction replaces its document and a replay changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = upsert_topic_batch(spark, batch, facts_location, rejects_location)
        if days:
            facts = store.read_partitions(spark, facts_location, TOPIC_FACTS_DDL, "report_date", days)
            store.write_documents(identified_documents(facts), index_location)

    return _start(messages, handle, checkpoint, trigger, available_now, None)


def land_messages(spark: SparkSession, batch: DataFrame, landing_location: str) -> None:
    """Appends messages not yet landed (by topic, partition, offset)."""
    store.append_new(
        spark, _with_day(batch.select(*[c.split()[0] for c in MESSAGE_SCHEMA.split(", ")]), "timestamp"),
        landing_location, LANDED_DDL, "msg_day", M.MESSAGE_KEY,
    )


def land_topic_messages(spark: SparkSession, messages: DataFrame, landing_location: str, checkpoint: str,
                        trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Lands the raw topic as a table partitioned by message day, each message once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_messages(spark, batch, landing_location)

    return _start(messages, handle, checkpoint, trigger, available_now, None)


def _recount_days(spark: SparkSession, landing_location: str, days: list, out_location: str,
                  count: Callable[[DataFrame], DataFrame], ts: str = "hour") -> None:
    landed = store.read_partitions(spark, landing_location, LANDED_DDL, "msg_day", days)
    if landed is None:
        return
    counts = count(landed)
    (
        counts.withColumn("msg_day", R.utc_day(ts)).hint("rebalance", "msg_day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("msg_day").parquet(out_location)
    )


def stream_hourly_message_counts(spark: SparkSession, messages: DataFrame, landing_location: str,
                                 counts_location: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                                 available_now: bool = False) -> StreamingQuery:
    """Counts messages per UTC hour, keyed and keyless, each message once.

    New messages are landed first (deduplicated against the landing table);
    then the hours of the touched days are recounted from the landing table,
    so a replayed batch never counts twice and late messages are never dropped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch's own days, not those of newly landed rows: if a crash came
        # between landing and counting, the replayed batch lands nothing new.
        land_messages(spark, batch, landing_location)
        days = store.touched_partitions(_with_day(batch, "timestamp"), "msg_day")
        if days:
            _recount_days(
                spark, landing_location, days, counts_location,
                lambda landed: M.hourly_message_counts(landed.withColumnRenamed("timestamp", "msg_ts")),
            )

    return _start(messages, handle, checkpoint, trigger, available_now, None)


def stream_reject_counts_hourly(spark: SparkSession, messages: DataFrame, landing_location: str,
                                counts_location: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                                available_now: bool = False) -> StreamingQuery:
    """Counts rejected messages per UTC hour and reason, with all messages of the hour."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch's own days, not those of newly landed rows: if a crash came
        # between landing and counting, the replayed batch lands nothing new.
        land_messages(spark, batch, landing_location)
        days = store.touched_partitions(_with_day(batch, "timestamp"), "msg_day")
        if days:
            _recount_days(
                spark, landing_location, days, counts_location,
                lambda landed: M.hourly_reject_counts(M.parse_messages(M.message_lines(landed))),
            )

    return _start(messages, handle, checkpoint, trigger, available_now, None)


def stream_topic_bursts(spark: SparkSession, messages: DataFrame, landing_location: str, bursts_location: str, checkpoint: str,
                        trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False, pause: str = "10 minutes") -> StreamingQuery:
    """Finds bursts of messages on each topic partition; ``messages.bursts`` joins the stored ones across days.

    A late message only has its own day's bursts found again, from the landed messages.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_messages(spark, batch, landing_location)
        days = store.touched_partitions(_with_day(batch, "timestamp"), "msg_day")
        if days:
            _recount_days(spark, landing_location, days, bursts_location, lambda landed: M.day_bursts(landed, pause), "first_ts")

    return _start(messages, handle, checkpoint, trigger, available_now, None)


def _update_alarms(spark: SparkSession, alarms: DataFrame, location: str) -> None:
    """Stores new alarms and takes back those that are none any more; the others stay untouched."""
    keys = [*PLACE, "last_ts", "alarm_ts", "alarm_day"]
    now = alarms.withColumn("alarm_day", R.utc_day("alarm_ts")).persist()
    before = store.read_or_empty(spark, location, ALARMS_DDL).select(*keys)
    fresh, disproved = now.select(*keys).exceptAll(before), before.exceptAll(now.select(*keys))
    changed = fresh.union(disproved).persist()
    if not changed.isEmpty():
        current = changed.join(now.select(*keys), keys, "left_semi")
        store.merge_partitions(spark, current, location, ALARMS_DDL, "alarm_day", keys, [], keys, replaced=changed)
    changed.unpersist()
    now.unpersist()


def stream_silence_alarms(spark: SparkSession, messages: DataFrame, landing_location: str, heard_location: str, alarms_location: str,
                          checkpoint: str, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False, span_days: int = 14) -> StreamingQuery:
    """Raises an alarm when a place that has been reporting falls silent for more than ``span_days``.

    Timers with a watermark would drop a late message that disproves an alarm. So
    the job keeps the first and last time of each place and day, and takes such an alarm back.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_messages(spark, batch, landing_location)
        days = store.touched_partitions(_with_day(batch, "timestamp"), "msg_day")
        if days:
            _recount_days(spark, landing_location, days, heard_location,
                          lambda landed: M.places_heard(M.parse_messages(M.message_lines(landed))), "first_ts")
            _update_alarms(spark, M.silences(store.read_or_empty(spark, heard_location, HEARD_DDL), span_days), alarms_location)

    return _start(messages, handle, checkpoint, trigger, available_now, None)


def stream_file_confirmations(spark: SparkSession, messages: DataFrame, files: DataFrame, sent_location: str, filed_location: str,
                              confirmed_location: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                              available_now: bool = False, within_days: int = 3) -> StreamingQuery:
    """Tells which messages a report file confirmed within some days, whichever of the two streams runs ahead.

    ``files`` is a stream of raw file lines. Both feeds go through one query, so
    there is one checkpoint and one writer. A batch's reports are stored by their
    day; then the messages within reach of the touched days are compared again.
    """
    sent = messages.select(F.struct(*[c.split()[0] for c in MESSAGE_SCHEMA.split(", ")]).alias("message"), F.lit(None).cast(RAW_LINE).alias("line"))
    filed = files.select(F.lit(None).cast(f"struct<{MESSAGE_SCHEMA.replace(' ', ':').replace(',:', ',')}>").alias("message"),
                         F.struct("path", "line_no", "line").cast(RAW_LINE).alias("line"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports = M.topic_reports(M.parse_messages(M.message_lines(batch.where("message is not null").select("message.*"))))
        new_messages = _with_day(reports, "msg_ts").select(*[c.split()[0] for c in SENT_DDL.split(", ")])
        lines = N.unify_reports(N.read_report_files(batch.where("line is not null").select("line.*"))).withColumn("file_day", R.file_day("path"))
        new_lines = lines.where("file_day is not null").withColumn("line_id", F.xxhash64(*COUNTS)).select(*[c.split()[0] for c in FILED_DDL.split(", ")])
        with store.written(new_messages, "sent") as new_messages, store.written(new_lines, "filed") as new_lines:
            store.append_new(spark, new_messages, sent_location, SENT_DDL, "msg_day", M.MESSAGE_KEY)
            store.append_new(spark, new_lines, filed_location, FILED_DDL, "file_day", [*PLACE_DAY, "line_id", "file_day"])
            near = range(-within_days, within_days + 1)
            file_days = store.touched_partitions(new_lines, "file_day")
            days = {*store.touched_partitions(new_messages, "msg_day"), *(d + dt.timedelta(days=k) for d in file_days for k in near)}
        if days:
            kept = store.read_or_empty(spark, sent_location, SENT_DDL).where(F.col("msg_day").isin(sorted(days)))
            given = store.read_or_empty(spark, filed_location, FILED_DDL).where(F.col("file_day").isin(sorted({d + dt.timedelta(days=k) for d in days for k in near})))
            store.replace_partitions(_with_day(FE.confirmed_by_file(kept, given, within_days), "msg_ts"), confirmed_location, "msg_day")

    return _start(sent.unionByName(filed), handle, checkpoint, trigger, available_now, None)


def stream_late_reports(spark: SparkSession, messages: DataFrame, alerts_location: str, checkpoint: str,
                        trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Writes accepted messages sent two or more days after their report day to an alert table.

    Alerts are appended as they arrive, keyed by (partition, offset) against
    the alert partitions of the same report days, so a replay adds nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports = M.topic_reports(M.parse_messages(M.message_lines(batch)))
        late = M.late_reports(reports)
        store.append_new(spark, late, alerts_location, LATE_DDL, "report_date", ["partition", "offset"])

    return _start(messages, handle, checkpoint, trigger, available_now, None)


def ingest_report_folder_stream(spark: SparkSession, files: DataFrame, facts_location: str, rejects_location: str,
                                checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                                available_now: bool = False) -> StreamingQuery:
    """Keeps the facts table current as new daily report files land in a folder.

    ``files`` is a streaming DataFrame of raw file lines (path, line_no, line),
    for example from ``read_report_text_files(..., streaming=True)``. Each
    micro-batch is upserted exactly as the batch ingest does, so the final
    table equals a batch ingest of all files, whatever the batch boundaries.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_lines(spark, batch, facts_location, rejects_location)

    return _start(files, handle, checkpoint, trigger, available_now, None)


def start_topic_ingest(spark: SparkSession, table: str | None, topic: str, servers: str, base_location: str,
                       trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Subscribes to ``topic`` and keeps table ``table`` current, every ``trigger``.

    The table (default name when empty) is created under ``base_location`` if
    absent; rejects and the stream's checkpoint live beside it.
    """
    from casetide.sources.topic import read_topic

    name = store.table_name(table)
    facts = f"{base_location.rstrip('/')}/{name}"
    store.ensure_table(spark, name, facts, TOPIC_FACTS_DDL)
    messages = read_topic(spark, servers, topic, starting_offsets="earliest")
    return ingest_topic_stream(spark, messages, facts, f"{facts}_rejects", f"{facts}_checkpoint", trigger)


def start_topic_landing(spark: SparkSession, topic: str, servers: str, landing_location: str, checkpoint: str,
                        trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Lands the whole topic, from its earliest offset, as a table of messages each stored once."""
    from casetide.sources.topic import read_topic

    messages = read_topic(spark, servers, topic, starting_offsets="earliest")
    return land_topic_messages(spark, messages, landing_location, checkpoint, trigger)
