"""The report topic: message lines, redeliveries, partition profiles and lag.

A message is identified by (topic, partition, offset). Landing can deliver a
message twice as identical rows; every operator here counts it once. Arrival
order among messages is (msg_ts, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions import reports as R
from casetide.operators import normalize as N
from casetide.operators.facts import latest_by
from casetide.schemas import FACT_COLUMNS, PLACE, PLACE_DAY

MESSAGE_KEY = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a message are identical."""
    return messages.dropDuplicates(MESSAGE_KEY)


def decode_value(value: F.Column) -> F.Column:
    """Message bytes as UTF-8 text, invalid bytes becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def message_lines(messages: DataFrame, keep_key: bool = False) -> DataFrame:
    """The topic as report lines: topic, partition, offset, msg_ts, line."""
    cols = [
        "topic", "partition", "offset",
        F.col("timestamp").alias("msg_ts"),
        decode_value(F.col("value")).alias("line"),
    ]
    if keep_key:
        cols.append(F.col("key"))
    return distinct_messages(messages).select(*cols)


def parse_messages(lines: DataFrame) -> DataFrame:
    """Parses message lines as report lines; NULL or empty lines are bad_layout."""
    return N.parse_reports(lines)


def topic_reports(parsed: DataFrame) -> DataFrame:
    """Accepted messages as typed reports with ``seq`` = offset and arrival columns."""
    return N.accepted(parsed, "topic", "partition", "offset", "msg_ts").withColumn("seq", F.col("offset"))


def topic_facts(reports: DataFrame) -> DataFrame:
    """Latest counts per place and day; the message latest in arrival order wins."""
    payload = [c for c in FACT_COLUMNS if c not in PLACE_DAY and c != "seq"]
    return latest_by(reports, PLACE_DAY, ["msg_ts", "partition", "seq"], payload).select(
        *FACT_COLUMNS, "msg_ts", "partition"
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages present more than once, and whether all their copies are equal."""
    everything = F.struct(*[F.col(c) for c in messages.columns])
    return (
        messages.groupBy(*MESSAGE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(everything).alias("_lo"), F.max(everything).alias("_hi"))
        .where(F.col("copies") > 1)
        .select(*MESSAGE_KEY, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def topic_partition_profile(lines: DataFrame) -> DataFrame:
    """Per topic partition: messages, offsets, gaps, keyless and empty messages, times."""
    out = lines.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("line").isNull() | (F.col("line") == ""), 1)).alias("empty_values"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    return out.select(
        "topic", "partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        "null_keys", "empty_values", "first_ts", "last_ts",
    )


def lag_hours(reports: DataFrame) -> DataFrame:
    """Hours from the start (UTC midnight) of the report day to the message time."""
    micros = F.unix_micros("msg_ts") - F.unix_date("report_date").cast("bigint") * F.lit(86_400_000_000)
    return reports.select("report_date", (micros.cast("double") / F.lit(3_600_000_000.0)).alias("lag_hours"))


def message_latency(reports: DataFrame) -> DataFrame:
    """Per report day: accepted messages and their min, max and mean lag in hours."""
    return lag_hours(reports).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("lag_hours").alias("min_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.avg("lag_hours").alias("mean_lag_hours"),
    )


def approx_latency_percentiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of lag per report day, from a quantile sketch.

    ``percentile_approx`` merges bounded-size sketches, so a day with billions of
    messages costs the same memory as a small one; the rank error is 1/accuracy.
    """
    q = F.percentile_approx("lag_hours", [0.5, 0.95], accuracy)
    return lag_hours(reports).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q")
    ).select("report_date", "messages", F.col("_q")[0].alias("p50_est"), F.col("_q")[1].alias("p95_est"))


def late_reports(reports: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Accepted messages sent two or more days after their report day."""
    lag = F.datediff(R.utc_day("msg_ts"), F.col("report_date"))
    return reports.where(lag >= min_lag_days).select(
        "partition", "offset", "msg_ts", "country", "state", "city", "report_date",
        lag.alias("lag_days"),
    )


def hourly_message_counts(lines: DataFrame) -> DataFrame:
    """Messages per UTC hour of message time, split into keyed and keyless."""
    return lines.groupBy(R.utc_hour("msg_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("key").isNotNull(), 1)).alias("keyed"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("keyless"),
    )


def hourly_reject_counts(parsed: DataFrame) -> DataFrame:
    """Rejected messages per hour and reason, with all messages of that hour.

    One aggregation by (hour, reason), accepted messages under a NULL reason;
    the hour's total is a window sum over its few reason rows, so the parsed
    messages are read once.
    """
    counted = parsed.groupBy(R.utc_hour("msg_ts").alias("hour"), "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("hour"))
    return counted.select("hour", "reason", F.col("n").alias("rejects"), total.alias("messages")).where(
        F.col("reason").isNotNull()
    )


def day_bursts(messages: DataFrame, pause: str = "10 minutes") -> DataFrame:
    """Each partition's messages of single days, joined where less than ``pause`` lies between two; lone ones too."""
    # Session windows also join what lies exactly their gap apart.
    by_day = [*MESSAGE_KEY[:2], R.utc_day("timestamp").alias("msg_day"), F.session_window("timestamp", f"{pause} -1 microseconds")]
    return messages.groupBy(*by_day).agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count("*").alias("messages")).drop("session_window")


def bursts(pieces: DataFrame, pause: str = "10 minutes") -> DataFrame:
    """Bursts of two or more messages from ``day_bursts``, which may end one day and go on the next."""
    own = Window.partitionBy("topic", "partition").orderBy("first_ts")
    begins = F.coalesce(F.col("first_ts") >= F.lag("last_ts").over(own) + F.expr(f"INTERVAL {pause}"), F.lit(True))
    numbered = pieces.withColumn("begins", begins).withColumn("burst", F.count_if("begins").over(own))
    return (numbered.groupBy("topic", "partition", "burst")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("messages").alias("messages"))
            .where("messages > 1").drop("burst"))


def places_heard(parsed: DataFrame) -> DataFrame:
    """The first and last time each place reported on a day of message time; rejected messages count for no place."""
    accepted = F.col("reason").isNull()
    return parsed.groupBy(accepted.alias("accepted"), *[F.when(accepted, F.col(c)).alias(c) for c in PLACE], R.utc_day("msg_ts").alias("msg_day")).agg(
        F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts"))


def silences(heard: DataFrame, span_days: int = 14) -> DataFrame:
    """Every stretch of more than ``span_days`` times 24 hours, one at least, in which a place did not report again.

    ``heard`` comes from ``places_heard``. The last message of all tells the present.
    """
    present = F.lit(heard.agg(F.max("last_ts")).first()[0]).cast("timestamp")
    resumed = F.lead("first_ts").over(Window.partitionBy(*PLACE).orderBy("first_ts"))
    ends = heard.where("accepted").select(*PLACE, "last_ts", resumed.alias("resumed"))
    alarm = F.col("last_ts") + F.expr(f"INTERVAL {24 * span_days} HOURS")
    return ends.withColumn("alarm_ts", alarm).where(F.coalesce("resumed", present) > F.col("alarm_ts")).select(*PLACE, "last_ts", "alarm_ts")
