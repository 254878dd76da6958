"""Jobs over the landed report topic (``topic_messages``)."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators import feeds as FE
from casetide.operators import messages as M
from casetide.plans import feed
from casetide.plans.feed_sql import UNIFY_REPORTS_SQL, parse_chain
from casetide.schemas import FACT_COLUMNS, PLACE_DAY
from casetide.sources.files import read_table, spread


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "topic_messages"))


def message_lines(spark: SparkSession, tables: str) -> DataFrame:
    return M.message_lines(messages(spark, tables))


def parsed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each message once, parsed as a report line, with its reject reason."""
    return M.parse_messages(M.message_lines(messages(spark, tables), keep_key=True))


def topic_reports(spark: SparkSession, tables: str) -> DataFrame:
    return M.topic_reports(parsed_messages(spark, tables))


def topic_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Latest counts per place and day over the whole topic (fact columns)."""
    return M.topic_facts(topic_reports(spark, tables)).select(*FACT_COLUMNS)


def topic_vs_file_facts_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Place-days that both feeds cover and on which a count known to both differs."""
    counts = ("confirmed", "deaths", "recovered", "active")
    sides = [rows.select(*PLACE_DAY, *[F.col(c).alias(f"{side}_{c}") for c in counts])
             for side, rows in (("topic", topic_facts(spark, tables)), ("file", feed.facts(spark, tables)))]
    differs = reduce(or_, [F.coalesce(F.col(f"topic_{c}") != F.col(f"file_{c}"), F.lit(False)) for c in counts])
    both = sides[0].join(sides[1], PLACE_DAY).where(differs)
    return both.select(*PLACE_DAY, *[f"{side}_{c}" for c in counts for side in ("topic", "file")])


def redelivered_messages(spark: SparkSession, tables: str) -> DataFrame:
    return M.redelivered_messages(read_table(spark, tables, "topic_messages"))


def topic_partition_profile(spark: SparkSession, tables: str) -> DataFrame:
    return M.topic_partition_profile(M.message_lines(messages(spark, tables), keep_key=True))


def message_latency(spark: SparkSession, tables: str) -> DataFrame:
    return M.message_latency(topic_reports(spark, tables))


def approx_latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return M.approx_latency_percentiles(topic_reports(spark, tables))


def known_when_sent(spark: SparkSession, tables: str) -> DataFrame:
    """What the report files had said about each message's place by the day it was sent."""
    return FE.known_when_sent(topic_reports(spark, tables), feed.unify_reports(spark, tables))


# DuckDB statements stating what the topic queries return (tests compare them).
_MESSAGES = (
    'SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages'
)
_TOPIC_LINES = f"""
lines AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS msg_ts, "offset" AS seq,
    CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS line
  FROM ({_MESSAGES})
),
"""
_TOPIC_IDS = 'topic, "partition", "offset", msg_ts, seq'
_TOPIC_ORDER = 'msg_ts DESC, "partition" DESC, "offset" DESC'
_TOPIC_CTES = parse_chain(_TOPIC_LINES, _TOPIC_IDS, _TOPIC_ORDER)

MESSAGE_LINES_SQL = f"WITH {_TOPIC_CTES} SELECT topic, \"partition\", \"offset\", msg_ts, line FROM lines"

REDELIVERED_MESSAGES_SQL = (
    'SELECT topic, "partition", "offset", count(*) AS copies, '
    'count(DISTINCT {k: key, v: value, t: "timestamp", y: timestampType}) = 1 AS identical '
    'FROM topic_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1'
)

TOPIC_PARTITION_PROFILE_SQL = (
    'SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset, '
    'max("offset") - min("offset") + 1 - count(*) AS gaps, count(*) FILTER (WHERE key IS NULL) AS null_keys, '
    'count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty_values, '
    "min(timezone('UTC', \"timestamp\")) AS first_ts, max(timezone('UTC', \"timestamp\")) AS last_ts "
    f"FROM ({_MESSAGES}) GROUP BY topic, \"partition\""
)

_LAG = "(epoch_us(msg_ts) - CAST(date_diff('day', DATE '1970-01-01', report_date) AS BIGINT) * 86400000000) / 3600000000.0"

MESSAGE_LATENCY_SQL = (
    f"WITH {_TOPIC_CTES} SELECT report_date, count(*) AS messages, min({_LAG}) AS min_lag_hours, "
    f"max({_LAG}) AS max_lag_hours, avg({_LAG}) AS mean_lag_hours FROM reports GROUP BY report_date"
)

INGEST_TOPIC_STREAM_SQL = (
    f"WITH {_TOPIC_CTES} SELECT location_key, country, state, city, report_date, confirmed, deaths, "
    "recovered, active, seq FROM facts"
)

TOPIC_FACTS_SQL = INGEST_TOPIC_STREAM_SQL

STREAM_COUNTRY_TOTALS_SQL = f"WITH {_TOPIC_CTES} SELECT * FROM totals"

STREAM_LATE_REPORTS_SQL = (
    f"WITH {_TOPIC_CTES} SELECT \"partition\", \"offset\", msg_ts, country, state, city, report_date, "
    "CAST(date_diff('day', report_date, CAST(msg_ts AS DATE)) AS INT) AS lag_days FROM reports "
    "WHERE date_diff('day', report_date, CAST(msg_ts AS DATE)) >= 2"
)

STREAM_REJECT_COUNTS_HOURLY_SQL = (
    f"WITH {_TOPIC_CTES}, hourly AS (SELECT date_trunc('hour', msg_ts) AS hour, count(*) AS messages FROM lines GROUP BY 1) "
    "SELECT date_trunc('hour', msg_ts) AS hour, reason, count(*) AS rejects, h.messages FROM judged "
    "JOIN hourly h ON h.hour = date_trunc('hour', msg_ts) WHERE reason IS NOT NULL GROUP BY 1, 2, h.messages"
)

STREAM_HOURLY_MESSAGE_COUNTS_SQL = (
    "SELECT date_trunc('hour', timezone('UTC', \"timestamp\")) AS hour, count(*) AS messages, "
    "count(*) FILTER (WHERE key IS NOT NULL) AS keyed, count(*) FILTER (WHERE key IS NULL) AS keyless "
    f"FROM ({_MESSAGES}) GROUP BY 1"
)

LAND_TOPIC_MESSAGES_SQL = (
    'SELECT key, value, topic, "partition", "offset", timezone(\'UTC\', "timestamp") AS "timestamp", timestampType '
    f"FROM ({_MESSAGES})"
)
INDEX_TOPIC_STREAM_SQL = (
    "SELECT strftime(report_date, '%Y-%m-%d') AS \"DATE\", replace(country, ' ', '_') AS \"COUNTRY\", "
    "replace(state, ' ', '_') AS \"STATE\", replace(city, ' ', '_') AS \"CITY\", confirmed AS \"CONFIRMED\", "
    f"deaths AS \"DEATH\", recovered AS \"RECOVERED\", active AS \"ACTIVE\" FROM ({INGEST_TOPIC_STREAM_SQL})"
)

TOPIC_BURSTS_SQL = (
    'SELECT topic, "partition", min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages FROM ('
    'SELECT *, sum(fresh) OVER (PARTITION BY topic, "partition" ORDER BY ts, "offset") AS burst FROM ('
    'SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY ts, "offset") < INTERVAL 10 MINUTES THEN 0 ELSE 1 END AS fresh '
    f"FROM (SELECT *, timezone('UTC', \"timestamp\") AS ts FROM ({_MESSAGES})))) GROUP BY topic, \"partition\", burst HAVING count(*) > 1"
)
SILENT_PLACE_ALARMS_SQL = (
    f"WITH {_TOPIC_CTES} SELECT country, state, city, msg_ts AS last_ts, msg_ts + INTERVAL 14 DAYS AS alarm_ts FROM ("
    "SELECT *, lead(msg_ts) OVER (PARTITION BY country, state, city ORDER BY msg_ts) AS resumed FROM reports) "
    "WHERE coalesce(resumed, (SELECT max(msg_ts) FROM lines)) > msg_ts + INTERVAL 14 DAYS"
)
_FILED = f"SELECT *, CAST(strptime(right(path, 14)[1:10], '%m-%d-%Y') AS DATE) AS file_day FROM ({UNIFY_REPORTS_SQL})"
_SENT = 'r.topic, r."partition", r."offset", r.msg_ts, r.country, r.state, r.city, r.report_date, r.confirmed'
MESSAGES_CONFIRMED_BY_FILE_SQL = (
    f"WITH {_TOPIC_CTES} SELECT {_SENT}, min(f.file_day) AS file_day FROM reports r LEFT JOIN ({_FILED}) f ON r.country = f.country AND r.state = f.state "
    "AND r.city = f.city AND r.report_date = f.report_date AND r.confirmed = f.confirmed AND coalesce(r.deaths = f.deaths, true) "
    "AND coalesce(r.recovered = f.recovered, true) AND coalesce(r.active = f.active, true) "
    "AND abs(date_diff('day', CAST(r.msg_ts AS DATE), f.file_day)) <= 3 GROUP BY ALL"
)
KNOWN_WHEN_SENT_SQL = (
    f"WITH {_TOPIC_CTES} SELECT {_SENT}, f.report_date AS known_date, f.confirmed AS known_confirmed, f.deaths AS known_deaths, "
    f"f.recovered AS known_recovered, f.active AS known_active FROM reports r LEFT JOIN ({_FILED}) f ON r.country = f.country AND r.state = f.state "
    "AND r.city = f.city AND f.file_day <= CAST(r.msg_ts AS DATE) QUALIFY row_number() OVER "
    '(PARTITION BY r.topic, r."partition", r."offset" ORDER BY f.report_date DESC NULLS LAST, f.seq DESC, f.path DESC) = 1'
)
_REPORT = "location_key, country, state, city, report_date, confirmed, deaths, recovered, active"
LOAD_BOTH_FEEDS_SQL = (
    f"WITH {_TOPIC_CTES}, arrivals AS (SELECT {_REPORT}, 'topic' AS source, CAST(msg_ts AS DATE) AS arrived, msg_ts, \"partition\", seq, '' AS path FROM reports "
    f"UNION ALL SELECT {_REPORT}, 'file', file_day, NULL, NULL, seq, path FROM ({_FILED})) "
    f"SELECT {_REPORT}, source, arrived FROM arrivals QUALIFY row_number() OVER (PARTITION BY country, state, city, report_date "
    "ORDER BY arrived DESC, source, msg_ts DESC, \"partition\" DESC, seq DESC, path DESC) = 1"
)
