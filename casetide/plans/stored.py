"""Jobs over the stored tables: key-value cells, an existing facts table and
the search index of exported documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetide.operators import cells as C
from casetide.operators import facts as FX
from casetide.operators import index as IX
from casetide.operators import places as P
from casetide.plans import feed
from casetide.plans.feed_sql import REPORT_REVISION_HISTORY_SQL, UNIFY_REPORTS_SQL
from casetide.sources.files import read_table

STORED_DAY = "2025-06-01"
FACTS_DAY = "2025-03-12"


def daily_facts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "daily_facts")


def stored_cells(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_cells")


def index_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "index_documents")


def compact_facts(spark: SparkSession, tables: str) -> DataFrame:
    return FX.compact_facts(daily_facts(spark, tables))


def daily_snapshot(spark: SparkSession, tables: str, day: str = FACTS_DAY) -> DataFrame:
    return FX.daily_snapshot(daily_facts(spark, tables), day)


def snapshot_documents(spark: SparkSession, tables: str) -> DataFrame:
    return FX.snapshot_documents(daily_facts(spark, tables))


def expand_location_keys(spark: SparkSession, tables: str) -> DataFrame:
    return P.expand_location_keys(stored_cells(spark, tables))


def dotted_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return P.dotted_key_collisions(stored_cells(spark, tables))


def stored_day_view(spark: SparkSession, tables: str, day: str = STORED_DAY, table: str = "covid19") -> DataFrame:
    """One stored day as the five-column snapshot view, registered under ``table``."""
    view = C.stored_day_view(stored_cells(spark, tables), day)
    view.createOrReplaceTempView(table)
    return spark.sql(f"SELECT * FROM `{table}`")


def stored_series_from_cells(spark: SparkSession, tables: str) -> DataFrame:
    return C.stored_series_from_cells(stored_cells(spark, tables))


def stored_vs_facts_drift(spark: SparkSession, tables: str) -> DataFrame:
    return C.stored_vs_facts_drift(stored_cells(spark, tables), FX.compact_facts(daily_facts(spark, tables)))


def dedupe_index_documents(spark: SparkSession, tables: str) -> DataFrame:
    return IX.dedupe_index_documents(index_documents(spark, tables))


def index_vs_facts_drift(spark: SparkSession, tables: str) -> DataFrame:
    return IX.index_vs_facts_drift(index_documents(spark, tables), FX.snapshot_documents(daily_facts(spark, tables)))


def index_documents_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each document in the search index was right when it was indexed, and whether it still is."""
    return IX.audit_documents(index_documents(spark, tables), feed.report_revision_history(spark, tables))


# DuckDB statements stating what these queries return (tests compare them).
_FACT_COLS = "location_key, country, state, city, report_date, confirmed, deaths, recovered, active, seq"
_DISTINCT_FACTS = f"SELECT DISTINCT {_FACT_COLS} FROM daily_facts"
_DOCS = (
    "strftime(report_date, '%Y-%m-%d') AS \"DATE\", replace(country, ' ', '_') AS \"COUNTRY\", "
    "replace(state, ' ', '_') AS \"STATE\", replace(city, ' ', '_') AS \"CITY\", confirmed AS \"CONFIRMED\", "
    "deaths AS \"DEATH\", recovered AS \"RECOVERED\", active AS \"ACTIVE\""
)

COMPACT_FACTS_SQL = (
    f"SELECT {_FACT_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY country, state, city, report_date "
    f"ORDER BY seq DESC) AS rn FROM ({_DISTINCT_FACTS})) WHERE rn = 1"
)
DAILY_SNAPSHOT_SQL = f"SELECT * FROM ({_DISTINCT_FACTS}) WHERE report_date = DATE '{FACTS_DAY}'"
SNAPSHOT_DOCUMENTS_SQL = f"SELECT {_DOCS} FROM ({_DISTINCT_FACTS})"
EXPORT_DAY_DOCUMENTS_SQL = f"SELECT {_DOCS} FROM ({_DISTINCT_FACTS}) WHERE report_date = DATE '{FACTS_DAY}'"
ENSURE_TABLE_SQL = f"SELECT {_FACT_COLS} FROM daily_facts"
REINDEX_DAY_DOCUMENTS_SQL = (
    "SELECT \"DATE\", \"COUNTRY\", \"STATE\", \"CITY\", \"CONFIRMED\", \"DEATH\", \"RECOVERED\", \"ACTIVE\" "
    f"FROM index_documents WHERE \"DATE\" <> '{FACTS_DAY}' UNION ALL {EXPORT_DAY_DOCUMENTS_SQL}"
)

EXPAND_LOCATION_KEYS_SQL = (
    "SELECT row_key, coalesce(p[1], '') AS country, coalesce(p[2], '') AS state, coalesce(p[3], '') AS city, "
    "CAST(len(p) AS INT) AS parts FROM (SELECT DISTINCT row_key, string_split(row_key, '.') AS p FROM stored_cells)"
)
DOTTED_KEY_COLLISIONS_SQL = (
    "SELECT row_key, CAST(len(string_split(row_key, '.')) AS INT) AS parts, count(*) AS cells FROM stored_cells "
    "GROUP BY row_key HAVING len(string_split(row_key, '.')) <> 3"
)

_CURRENT = (
    "SELECT row_key, family, qualifier, value FROM (SELECT *, row_number() OVER "
    "(PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn FROM stored_cells) WHERE rn = 1"
)
_DAY_VIEW = (
    "SELECT row_key AS \"Rowkey\", "
    "max(value) FILTER (WHERE family = 'Confirmed') AS \"Confirmed\", max(value) FILTER (WHERE family = 'Death') AS \"Death\", "
    "max(value) FILTER (WHERE family = 'Recovered') AS \"Recovered\", max(value) FILTER (WHERE family = 'Active') AS \"Active\" "
    f"FROM ({_CURRENT}) WHERE qualifier = '{STORED_DAY}' GROUP BY row_key"
)
STORED_DAY_VIEW_SQL = _DAY_VIEW


def _number(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


EXPORT_STORED_DAY_SQL = (
    f"SELECT \"Rowkey\" AS row_key, '{STORED_DAY}' AS \"DATE\", coalesce(p[1], '') AS \"COUNTRY\", "
    "coalesce(p[2], '') AS \"STATE\", coalesce(p[3], '') AS \"CITY\", "
    f"{_number('\"Confirmed\"')} AS \"CONFIRMED\", {_number('\"Death\"')} AS \"DEATH\", "
    f"{_number('\"Recovered\"')} AS \"RECOVERED\", {_number('\"Active\"')} AS \"ACTIVE\" "
    f"FROM (SELECT *, string_split(\"Rowkey\", '.') AS p FROM ({_DAY_VIEW}))"
)

_STORED_CONFIRMED = (
    f"SELECT row_key, CAST(qualifier AS DATE) AS day, {_number('value')} AS confirmed FROM ({_CURRENT}) "
    "WHERE family = 'Confirmed' AND regexp_full_match(qualifier, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND TRY_CAST(qualifier AS DATE) IS NOT NULL"
)
STORED_VS_FACTS_DRIFT_SQL = (
    "SELECT coalesce(s.row_key, f.location_key) AS location_key, coalesce(s.day, f.report_date) AS day, "
    "s.confirmed AS stored_confirmed, f.confirmed AS facts_confirmed, "
    "CASE WHEN f.location_key IS NULL THEN 'stored_only' WHEN s.row_key IS NULL THEN 'facts_only' ELSE 'different' END AS side "
    f"FROM ({_STORED_CONFIRMED}) s FULL OUTER JOIN ({COMPACT_FACTS_SQL}) f "
    "ON s.row_key = f.location_key AND s.day = f.report_date "
    "WHERE s.row_key IS NULL OR f.location_key IS NULL OR s.confirmed IS DISTINCT FROM f.confirmed"
)

DEDUPE_INDEX_DOCUMENTS_SQL = (
    "SELECT doc_id, \"DATE\", \"COUNTRY\", \"STATE\", \"CITY\", \"CONFIRMED\", \"DEATH\", \"RECOVERED\", \"ACTIVE\", "
    "timezone('UTC', indexed_at) AS indexed_at FROM (SELECT *, row_number() OVER (PARTITION BY \"DATE\", \"COUNTRY\", "
    "\"STATE\", \"CITY\" ORDER BY indexed_at DESC, doc_id DESC) AS rn FROM index_documents) WHERE rn = 1"
)
INDEX_VS_FACTS_DRIFT_SQL = (
    f"WITH i AS ({DEDUPE_INDEX_DOCUMENTS_SQL}), f AS ({SNAPSHOT_DOCUMENTS_SQL} "
    ") , fd AS (SELECT * FROM f WHERE \"DATE\" IN (SELECT \"DATE\" FROM index_documents)) "
    "SELECT coalesce(i.\"DATE\", fd.\"DATE\") AS \"DATE\", coalesce(i.\"COUNTRY\", fd.\"COUNTRY\") AS \"COUNTRY\", "
    "coalesce(i.\"STATE\", fd.\"STATE\") AS \"STATE\", coalesce(i.\"CITY\", fd.\"CITY\") AS \"CITY\", "
    "CASE WHEN i.doc_id IS NULL THEN 'missing_in_index' WHEN fd.\"DATE\" IS NULL THEN 'extra_in_index' ELSE 'stale' END AS status, "
    "i.\"CONFIRMED\" AS index_confirmed, fd.\"CONFIRMED\" AS facts_confirmed "
    "FROM i FULL OUTER JOIN fd ON i.\"DATE\" = fd.\"DATE\" AND i.\"COUNTRY\" = fd.\"COUNTRY\" "
    "AND i.\"STATE\" = fd.\"STATE\" AND i.\"CITY\" = fd.\"CITY\" "
    "WHERE i.doc_id IS NULL OR fd.\"DATE\" IS NULL OR i.\"CONFIRMED\" IS DISTINCT FROM fd.\"CONFIRMED\" "
    "OR i.\"DEATH\" IS DISTINCT FROM fd.\"DEATH\" OR i.\"RECOVERED\" IS DISTINCT FROM fd.\"RECOVERED\" "
    "OR i.\"ACTIVE\" IS DISTINCT FROM fd.\"ACTIVE\""
)
MIGRATE_STORED_TABLE_SQL = (
    "WITH places AS (SELECT location_key, min(country) AS country, min(state) AS state, min(city) AS city FROM "
    f"(SELECT DISTINCT location_key, country, state, city FROM ({UNIFY_REPORTS_SQL})) GROUP BY location_key HAVING count(*) = 1), "
    "current AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn FROM stored_cells "
    "WHERE family IN ('Confirmed', 'Death', 'Recovered', 'Active')), "
    "days AS (SELECT row_key, string_split(row_key, '.') AS p, try_strptime(qualifier, '%Y-%m-%d') AS day, "
    "try_cast(CASE WHEN regexp_full_match(trim(max(value) FILTER (WHERE family = 'Confirmed')), '[+-]?[0-9]+') "
    "THEN trim(max(value) FILTER (WHERE family = 'Confirmed')) END AS BIGINT) AS confirmed, "
    "try_cast(CASE WHEN regexp_full_match(trim(max(value) FILTER (WHERE family = 'Death')), '[+-]?[0-9]+') "
    "THEN trim(max(value) FILTER (WHERE family = 'Death')) END AS BIGINT) AS deaths, "
    "try_cast(CASE WHEN regexp_full_match(trim(max(value) FILTER (WHERE family = 'Recovered')), '[+-]?[0-9]+') "
    "THEN trim(max(value) FILTER (WHERE family = 'Recovered')) END AS BIGINT) AS recovered, "
    "try_cast(CASE WHEN regexp_full_match(trim(max(value) FILTER (WHERE family = 'Active')), '[+-]?[0-9]+') "
    "THEN trim(max(value) FILTER (WHERE family = 'Active')) END AS BIGINT) AS active, "
    "max(version) AS version FROM current WHERE rn = 1 AND regexp_full_match(qualifier, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "GROUP BY row_key, qualifier) "
    "SELECT row_key AS location_key, coalesce(l.country, replace(p[1], '_', ' ')) AS country, "
    "coalesce(l.state, replace(p[2], '_', ' ')) AS state, coalesce(l.city, replace(p[3], '_', ' ')) AS city, "
    "CAST(day AS DATE) AS report_date, confirmed, deaths, recovered, active, "
    "CAST(floor(epoch(version) / 86400) AS BIGINT) * 4294967296 AS seq "
    "FROM days LEFT JOIN places l ON l.location_key = row_key WHERE day IS NOT NULL AND (l.location_key IS NOT NULL OR len(p) = 3)"
)
_DIFFERS = " OR ".join(f'coalesce(d."{f}" <> {{v}}.{c}, false)' for f, c in (("CONFIRMED", "confirmed"), ("DEATH", "deaths"), ("RECOVERED", "recovered"), ("ACTIVE", "active")))
_JUDGED = "CASE WHEN {v}.version IS NULL THEN 'unknown' WHEN " + _DIFFERS + " THEN 'wrong' ELSE 'right' END"
_SAME_PLACE = " AND ".join(f"d.place_{c} = {{v}}.{c}" for c in ("country", "state", "city")) + " AND d.report_date = {v}.report_date"
INDEX_DOCUMENTS_AUDIT_SQL = (
    f"WITH history AS ({REPORT_REVISION_HISTORY_SQL}), latest AS (SELECT * FROM history QUALIFY row_number() OVER "
    "(PARTITION BY country, state, city, report_date ORDER BY version DESC) = 1), places AS ("
    "SELECT doc_id, indexed_at, d.\"CONFIRMED\", \"DEATH\", d.\"RECOVERED\", d.\"ACTIVE\", n.country AS place_country, n.state AS place_state, "
    "n.city AS place_city, n.report_date FROM index_documents d LEFT JOIN latest n ON d.\"COUNTRY\" = replace(n.country, ' ', '_') "
    "AND d.\"STATE\" = replace(n.state, ' ', '_') AND d.\"CITY\" = replace(n.city, ' ', '_') AND d.\"DATE\" = strftime(n.report_date, '%Y-%m-%d')) "
    f"SELECT doc_id, place_country AS country, place_state AS state, place_city AS city, h.version, {_JUDGED.format(v='h')} AS when_indexed, "
    f"{_JUDGED.format(v='n')} AS today FROM places d LEFT JOIN latest n ON {_SAME_PLACE.format(v='n')} "
    f"LEFT JOIN history h ON {_SAME_PLACE.format(v='h')} AND h.known_from <= CAST(timezone('UTC', d.indexed_at) AS DATE) "
    "QUALIFY row_number() OVER (PARTITION BY doc_id, place_country, place_state, place_city ORDER BY h.version DESC NULLS LAST) = 1"
)
