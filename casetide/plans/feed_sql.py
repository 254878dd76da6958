"""DuckDB SQL stating what the report-file jobs return, over the same tables.

These statements are a second, independent formulation used by the tests:
they split lines by alternating quote segments with DuckDB list functions
instead of a field regex, read days by explicit calendar checks and keep the
latest arrival with ``row_number``. Each constant is one statement over the
tables registered as views under their own names.
"""

from __future__ import annotations


def _unquote(f: str) -> str:
    # Pieces between quotes alternate outside/inside; an empty outside piece
    # between two quotes is a doubled quote.
    return (
        f"(CASE WHEN {f} IS NULL THEN NULL WHEN position('\"' IN {f}) = 0 THEN {f} ELSE "
        f"array_to_string(list_transform(string_split({f}, '\"'), lambda s, i: CASE WHEN i % 2 = 1 AND s = '' "
        f"AND i > 1 AND i < len(string_split({f}, '\"')) THEN '\"' ELSE s END), '') END)"
    )


def _valid_day(y: str, m: str, d: str) -> str:
    return (
        f"(CASE WHEN {m} BETWEEN 1 AND 12 AND {d} >= 1 "
        f"AND {d} <= day(last_day(make_date({y}, greatest(least({m}, 12), 1), 1))) "
        f"THEN make_date({y}, {m}, {d}) END)"
    )


def _day_of_head(h: str) -> str:
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    usl = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    uss = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"

    def g(p: str, i: int) -> str:
        return f"CAST(regexp_extract({h}, '{p}', {i}) AS BIGINT)"

    return (
        f"(CASE WHEN regexp_matches({h}, '{iso}') THEN {_valid_day(g(iso, 1), g(iso, 2), g(iso, 3))} "
        f"WHEN regexp_matches({h}, '{usl}') THEN {_valid_day(g(usl, 3), g(usl, 1), g(usl, 2))} "
        f"WHEN regexp_matches({h}, '{uss}') THEN {_valid_day('2000 + ' + g(uss, 3), g(uss, 1), g(uss, 2))} END)"
    )


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _count(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _count_bad(t: str) -> str:
    return (
        f"coalesce({t} <> '' AND (NOT regexp_full_match({t}, '[+-]?[0-9]+') "
        f"OR TRY_CAST({t} AS BIGINT) IS NULL), false)"
    )


_FILE_DAY = (
    "make_date(CAST(regexp_extract(path, '([0-9]{2})-([0-9]{2})-([0-9]{4})\\.csv$', 3) AS BIGINT), "
    "CAST(regexp_extract(path, '([0-9]{2})-([0-9]{2})-([0-9]{4})\\.csv$', 1) AS BIGINT), "
    "CAST(regexp_extract(path, '([0-9]{2})-([0-9]{2})-([0-9]{4})\\.csv$', 2) AS BIGINT))"
)

_SHORT = {"state": 1, "country": 2, "last_update": 3, "confirmed": 4, "deaths": 5, "recovered": 6}
_LONG = {"city": 2, "state": 3, "country": 4, "last_update": 5, "confirmed": 8, "deaths": 9, "recovered": 10, "active": 11}
_TEXT = ["country", "state", "city", "last_update", "confirmed", "deaths", "recovered", "active"]


def _pick(name: str) -> str:
    long_v = f"raw[{_LONG[name]}]" if name in _LONG else "NULL"
    short_v = f"raw[{_SHORT[name]}]" if name in _SHORT else ("''" if name == "city" else "NULL")
    return f"(CASE WHEN layout = 12 THEN {long_v} WHEN layout IN (6, 8) THEN {short_v} END)"


FEED_LINES = f"""
lines AS (
  SELECT path, line_no, CAST((date_diff('day', DATE '1970-01-01', {_FILE_DAY})) AS BIGINT) * 4294967296 + line_no AS seq, line
  FROM report_lines WHERE line_no <> 0 AND line <> ''
),
"""
FEED_IDS = "path, line_no, seq"
FEED_ORDER = "seq DESC, path DESC"


def parse_chain(lines_cte: str, ids: str, order: str) -> str:
    """CTEs from a ``lines`` CTE to text records, parsed reports, facts and totals.

    ``ids`` are the identifying columns carried through and ``order`` ranks
    arrivals, latest first, when keeping one row per place and day.
    """
    return lines_cte + f"""shaped AS (
  SELECT *,
    length(regexp_replace(line, '"[^"]*"', '', 'g')) - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS width,
    string_split(array_to_string(list_transform(string_split(line, '"'),
      lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', chr(31)) ELSE s END), '"'), chr(31)) AS raw
  FROM lines
),
laid AS (
  SELECT *, CASE WHEN width = 6 THEN 6 WHEN width = 8 THEN 8 WHEN width >= 12 THEN 12 END AS layout FROM shaped
),
picked AS (
  SELECT {ids}, line, layout, {", ".join(_pick(n) + " AS " + n for n in _TEXT)} FROM laid
),
records AS (
  SELECT {ids}, line, layout, {", ".join(_unquote(n) + " AS " + n for n in _TEXT)} FROM picked
),
trimmed AS (
  SELECT {ids}, line, layout, country, state, city, last_update,
    regexp_extract(last_update, '^([^ T]*)', 1) AS head,
    {", ".join(_trim(c) + " AS t_" + c for c in ["confirmed", "deaths", "recovered", "active"])}
  FROM records
),
parsed AS (
  SELECT {ids}, line, layout,
    split_part(country, ',', 1) AS country, coalesce(state, '') AS state, coalesce(city, '') AS city,
    {_day_of_head("head")} AS report_date,
    {", ".join(_count("t_" + c) + " AS " + c for c in ["confirmed", "deaths", "recovered", "active"])},
    ({" OR ".join(_count_bad("t_" + c) for c in ["confirmed", "deaths", "recovered", "active"])}) AS bad_count
  FROM trimmed
),
judged AS (
  SELECT *,
    CASE WHEN layout IS NULL THEN 'bad_layout' WHEN report_date IS NULL THEN 'bad_date' WHEN bad_count THEN 'bad_count' END AS reason,
    replace(coalesce(country, ''), ' ', '_') || '.' || replace(state, ' ', '_') || '.' || replace(city, ' ', '_') AS location_key
  FROM parsed
),
reports AS (
  SELECT {ids}, location_key, country, state, city, report_date, confirmed, deaths, recovered, active
  FROM judged WHERE reason IS NULL
),
facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country, state, city, report_date ORDER BY {order}) AS rn
    FROM reports) WHERE rn = 1
),
totals AS (
  SELECT country, report_date, count(*) AS places, CAST(sum(confirmed) AS BIGINT) AS confirmed,
    CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered, CAST(sum(active) AS BIGINT) AS active
  FROM facts GROUP BY country, report_date
),
news AS (
  SELECT country, state, city, report_date, confirmed,
    lag(report_date) OVER w AS prev_date,
    lag(confirmed) OVER w AS prev_confirmed,
    confirmed - lag(confirmed) OVER w AS new_confirmed,
    deaths - lag(deaths) OVER w AS new_deaths,
    recovered - lag(recovered) OVER w AS new_recovered
  FROM facts WINDOW w AS (PARTITION BY country, state, city ORDER BY report_date)
),
seen AS (
  SELECT country, state, city, min(report_date) AS first_date, max(report_date) AS last_date, CAST(count(*) AS INT) AS days,
    CAST(date_diff('day', min(report_date), max(report_date)) + 1 AS INT) AS span_days
  FROM facts GROUP BY country, state, city
)
"""


_CTES = parse_chain(FEED_LINES, FEED_IDS, FEED_ORDER)

_FACT_COLS = "location_key, country, state, city, report_date, confirmed, deaths, recovered, active, seq"


def _with(body: str) -> str:
    return f"WITH {_CTES}\n{body}"


READ_REPORT_FILES_SQL = _with("SELECT path, line_no, seq, line FROM lines")

CLASSIFY_LAYOUTS_SQL = _with("SELECT path, line_no, layout FROM laid")

_TEXT_COLS = "path, line_no, country, state, city, last_update, confirmed, deaths, recovered, active"
NORMALIZE_BASIC_REPORTS_SQL = _with(f"SELECT {_TEXT_COLS} FROM records WHERE layout = 6")
NORMALIZE_GEO_REPORTS_SQL = _with(f"SELECT {_TEXT_COLS} FROM records WHERE layout = 8")
NORMALIZE_CITY_REPORTS_SQL = _with(f"SELECT {_TEXT_COLS} FROM records WHERE layout = 12")

NORMALIZE_DATES_SQL = _with(
    "SELECT t.path, t.line_no, t.last_update, p.report_date FROM trimmed t JOIN parsed p USING (path, line_no) "
    "WHERE t.layout IS NOT NULL"
)

CAST_METRICS_SQL = _with(
    "SELECT path, line_no, confirmed, deaths, recovered, active, bad_count FROM parsed WHERE layout IS NOT NULL"
)

CLEAN_COUNTRIES_SQL = _with(
    "SELECT country AS raw_country, split_part(country, ',', 1) AS country, count(*) AS lines "
    "FROM records WHERE layout IS NOT NULL AND country IS NOT NULL GROUP BY 1"
)

UNIFY_REPORTS_SQL = _with(
    "SELECT path, line_no, location_key, country, state, city, report_date, confirmed, deaths, recovered, active, seq "
    "FROM reports"
)

REJECTED_REPORTS_SQL = _with("SELECT path, line_no, line, reason FROM judged WHERE reason IS NOT NULL")

INGEST_REPORT_FILES_SQL = _with(f"SELECT {_FACT_COLS} FROM facts")

REBUILD_REPORT_DAY_SQL = _with(f"SELECT {_FACT_COLS} FROM facts WHERE report_date = DATE '2025-04-02'")

COUNTRY_DAILY_TOTALS_SQL = _with("SELECT * FROM totals")

GLOBAL_DAILY_TOTALS_SQL = _with(
    "SELECT report_date, count(*) AS places, count(DISTINCT country) AS countries, "
    "CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths, "
    "CAST(sum(recovered) AS BIGINT) AS recovered, CAST(sum(active) AS BIGINT) AS active "
    "FROM facts GROUP BY report_date"
)

DAILY_NEW_COUNTS_SQL = _with(
    "SELECT country, state, city, report_date, prev_date, CAST(date_diff('day', prev_date, report_date) AS INT) AS gap_days, "
    "new_confirmed, new_deaths, new_recovered FROM news"
)

DOWNWARD_REVISIONS_SQL = _with(
    "SELECT country, state, city, report_date, prev_date, prev_confirmed, confirmed, -new_confirmed AS \"drop\" "
    "FROM news WHERE new_confirmed < 0"
)

ROLLING_NEW_CONFIRMED_7D_SQL = _with("""
, d1 AS (SELECT country, report_date AS day, CAST(coalesce(sum(new_confirmed), 0) AS BIGINT) AS s FROM news GROUP BY 1, 2),
cal AS (SELECT country, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d1 GROUP BY country),
filled AS (SELECT c.country, c.day, coalesce(d1.s, 0) AS new_sum_1d FROM cal c LEFT JOIN d1 USING (country, day))
SELECT country, day, new_sum_1d,
  CAST(sum(new_sum_1d) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS new_sum_7d,
  sum(new_sum_1d) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM filled""")

TOP_LOCATIONS_ON_DAY_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY confirmed DESC, country, state, city) AS INT) AS rank, "
    "country, state, city, confirmed, deaths FROM facts "
    "WHERE report_date = DATE '2025-06-30' AND confirmed IS NOT NULL "
    "ORDER BY confirmed DESC, country, state, city LIMIT 10"
)

FATALITY_RATIO_BY_COUNTRY_SQL = _with(
    "SELECT country, report_date AS last_date, confirmed, deaths, CAST(deaths AS DOUBLE) / confirmed AS ratio FROM ("
    "SELECT *, row_number() OVER (PARTITION BY country ORDER BY report_date DESC) AS rn FROM totals "
    "WHERE confirmed > 0 AND deaths IS NOT NULL) WHERE rn = 1"
)

LOCATION_FIRST_LAST_SEEN_SQL = _with(
    "SELECT s.country, s.state, s.city, s.first_date, s.last_date, s.days, s.span_days, f.confirmed AS last_confirmed "
    "FROM seen s JOIN facts f ON f.country = s.country AND f.state = s.state AND f.city = s.city "
    "AND f.report_date = s.last_date"
)

REPORTING_GAPS_SQL = _with(
    "SELECT country, state, city, CAST(report_date + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end, "
    "CAST(date_diff('day', report_date, next_date) - 1 AS INT) AS missing_days FROM ("
    "SELECT country, state, city, report_date, lead(report_date) OVER (PARTITION BY country, state, city ORDER BY report_date) AS next_date "
    "FROM facts) WHERE date_diff('day', report_date, next_date) > 1"
)

DOUBLING_TIME_SQL = _with(
    ", last_ok AS (SELECT country, state, city, report_date AS last_date, confirmed AS last_confirmed FROM ("
    "SELECT *, row_number() OVER (PARTITION BY country, state, city ORDER BY report_date DESC) AS rn FROM facts "
    "WHERE confirmed >= 2) WHERE rn = 1) "
    "SELECT l.country, l.state, l.city, l.last_date, l.last_confirmed, max(f.report_date) AS ref_date, "
    "CAST(date_diff('day', max(f.report_date), l.last_date) AS INT) AS doubling_days "
    "FROM last_ok l JOIN facts f ON f.country = l.country AND f.state = l.state AND f.city = l.city "
    "WHERE f.report_date < l.last_date AND f.confirmed IS NOT NULL AND f.confirmed * 2 <= l.last_confirmed "
    "GROUP BY l.country, l.state, l.city, l.last_date, l.last_confirmed"
)

COUNTRY_RANK_CHANGES_SQL = _with(
    ", ranked AS (SELECT country, report_date, confirmed, "
    "CAST(rank() OVER (PARTITION BY report_date ORDER BY confirmed DESC) AS INT) AS rank FROM totals WHERE confirmed IS NOT NULL) "
    "SELECT r.country, r.report_date, r.confirmed, r.rank, p.rank AS prev_rank, CAST(p.rank - r.rank AS INT) AS moved "
    "FROM ranked r LEFT JOIN ranked p ON p.country = r.country AND p.report_date = r.report_date - 1"
)

ACTIVE_MISMATCH_SQL = _with(
    "SELECT country, state, city, report_date, active, "
    "confirmed - coalesce(deaths, 0) - coalesce(recovered, 0) AS expected, "
    "active - (confirmed - coalesce(deaths, 0) - coalesce(recovered, 0)) AS diff FROM facts "
    "WHERE active IS NOT NULL AND confirmed IS NOT NULL "
    "AND active <> confirmed - coalesce(deaths, 0) - coalesce(recovered, 0)"
)

LATE_CORRECTIONS_SQL = _with(
    ", low AS (SELECT country, state, city, report_date, min(seq) AS min_seq FROM reports GROUP BY ALL) "
    "SELECT f.country, f.state, f.city, f.report_date, f.path, "
    "CAST(date_diff('day', f.report_date, " + _FILE_DAY.replace("path", "f.path") + ") AS INT) AS lag_days, "
    "low.min_seq < f.seq AS replaced FROM facts f JOIN low USING (country, state, city, report_date) "
    "WHERE date_diff('day', f.report_date, " + _FILE_DAY.replace("path", "f.path") + ") >= 2"
)

SNAPSHOT_AS_OF_SQL = _with(
    "SELECT country, state, city, report_date AS as_of, CAST(date_diff('day', report_date, DATE '2025-04-15') AS INT) AS days_stale, "
    "confirmed, deaths, recovered, active FROM ("
    "SELECT *, row_number() OVER (PARTITION BY country, state, city ORDER BY report_date DESC) AS rn FROM facts "
    "WHERE report_date <= DATE '2025-04-15') WHERE rn = 1"
)

LOCATION_SERIES_PIVOT_SQL = _with(
    "SELECT country, state, city, "
    "max(confirmed) FILTER (WHERE report_date = DATE '2025-03-01') AS d_2025_03_01, "
    "max(confirmed) FILTER (WHERE report_date = DATE '2025-04-01') AS d_2025_04_01, "
    "max(confirmed) FILTER (WHERE report_date = DATE '2025-05-01') AS d_2025_05_01, "
    "max(confirmed) FILTER (WHERE report_date = DATE '2025-06-01') AS d_2025_06_01, "
    "max(confirmed) FILTER (WHERE report_date = DATE '2025-07-01') AS d_2025_07_01 "
    "FROM facts WHERE report_date IN (DATE '2025-03-01', DATE '2025-04-01', DATE '2025-05-01', DATE '2025-06-01', DATE '2025-07-01') "
    "GROUP BY country, state, city"
)

REJECT_SUMMARY_SQL = _with(
    ", per_file AS (SELECT path, count(*) AS lines FROM lines GROUP BY path) "
    "SELECT j.path, j.reason, count(*) AS rejects, p.lines, CAST(count(*) AS DOUBLE) / p.lines AS share "
    "FROM judged j JOIN per_file p USING (path) WHERE j.reason IS NOT NULL GROUP BY j.path, j.reason, p.lines"
)

LAYOUT_CENSUS_SQL = _with(
    ", headers AS (SELECT path, CASE WHEN w = 6 THEN 6 WHEN w = 8 THEN 8 WHEN w >= 12 THEN 12 END AS header_layout FROM ("
    "SELECT path, length(regexp_replace(line, '\"[^\"]*\"', '', 'g')) - "
    "length(replace(regexp_replace(line, '\"[^\"]*\"', '', 'g'), ',', '')) + 1 AS w FROM report_lines WHERE line_no = 0)) "
    "SELECT l.path, l.layout, count(*) AS lines, h.header_layout FROM laid l LEFT JOIN headers h USING (path) "
    "GROUP BY l.path, l.layout, h.header_layout"
)

FILE_INVENTORY_SQL = (
    "SELECT path, " + _FILE_DAY + " AS file_day, count(*) AS lines, "
    "count(*) FILTER (WHERE line = '') AS empty_lines, "
    "coalesce(starts_with(max(line) FILTER (WHERE line_no = 0), chr(65279)), false) AS has_bom, "
    "CASE WHEN starts_with(max(line) FILTER (WHERE line_no = 0), chr(65279)) "
    "THEN substr(max(line) FILTER (WHERE line_no = 0), 2) ELSE max(line) FILTER (WHERE line_no = 0) END AS header, "
    "CAST(max(length(line)) AS INT) AS max_line_chars FROM report_lines GROUP BY path"
)

STAMP_DAY_MISMATCH_SQL = _with(
    "SELECT path, count(*) AS accepted, "
    "count(*) FILTER (WHERE date_diff('day', report_date, " + _FILE_DAY + ") = 0) AS same_day, "
    "count(*) FILTER (WHERE date_diff('day', report_date, " + _FILE_DAY + ") = 1) AS day_before, "
    "count(*) FILTER (WHERE date_diff('day', report_date, " + _FILE_DAY + ") >= 2) AS older, "
    "count(*) FILTER (WHERE date_diff('day', report_date, " + _FILE_DAY + ") < 0) AS later "
    "FROM reports GROUP BY path"
)

EXACT_REPEAT_LINES_SQL = _with(
    "SELECT line, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT path) AS files "
    "FROM lines GROUP BY line HAVING count(*) > 1"
)

UPSERT_REPORT_BATCH_SQL = _with(
    ", stored AS (SELECT DISTINCT " + _FACT_COLS + " FROM daily_facts), "
    "merged AS (SELECT " + _FACT_COLS + ", 0 AS batch, NULL AS path FROM stored "
    "UNION ALL SELECT " + _FACT_COLS + ", 1 AS batch, path FROM reports) "
    "SELECT " + _FACT_COLS + " FROM (SELECT *, row_number() OVER (PARTITION BY country, state, city, report_date "
    "ORDER BY seq DESC, batch DESC, path DESC) AS rn FROM merged) WHERE rn = 1"
)

SIMILAR_PLACE_NAMES_SQL = _with(
    ", names AS (SELECT DISTINCT country, state FROM reports WHERE state <> '') "
    "SELECT a.country, a.state AS state_a, b.state AS state_b FROM names a JOIN names b "
    "ON a.country = b.country AND a.state < b.state "
    "WHERE abs(length(a.state) - length(b.state)) <= 1 AND levenshtein(a.state, b.state) = 1"
)

REPORTING_COVERAGE_SQL = _with(
    ", firsts AS (SELECT min(report_date) AS report_date FROM facts GROUP BY country, state, city), "
    "news_per_day AS (SELECT report_date, count(*) AS n FROM firsts GROUP BY report_date), "
    "per_day AS (SELECT report_date, count(*) AS places FROM facts GROUP BY report_date) "
    "SELECT p.report_date, p.places, "
    "CAST(sum(coalesce(n.n, 0)) OVER (ORDER BY p.report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS known_places, "
    "p.places / sum(coalesce(n.n, 0)) OVER (ORDER BY p.report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS coverage "
    "FROM per_day p LEFT JOIN news_per_day n USING (report_date)"
)

_LATEST = (
    "SELECT location_key, country, state, city, report_date, confirmed, deaths, recovered, active, seq FROM (SELECT *, row_number() OVER (PARTITION BY country, state, city, report_date "
    "ORDER BY seq DESC, path DESC) AS rn FROM ({rows})) WHERE rn = 1"
)
WITHDRAW_REPORT_FILE_SQL = _LATEST.format(
    rows=f"SELECT * FROM ({UNIFY_REPORTS_SQL}) WHERE path <> 'daily_reports/source_000/04-02-2025.csv'")
PLACE_ALIAS_MAP_SQL = _LATEST.format(rows=(
    "SELECT * REPLACE (replace(country || '.' || state || '.' || city, ' ', '_') AS location_key) FROM ("
    "SELECT u.* REPLACE (coalesce(a.country, u.country) AS country, coalesce(a.state, u.state) AS state, "
    f"coalesce(a.city, u.city) AS city) FROM ({UNIFY_REPORTS_SQL}) u LEFT JOIN place_aliases a ON "
    "u.country = a.variant_country AND u.state = a.variant_state AND u.city = a.variant_city)"))
REPORT_REVISION_HISTORY_SQL = (
    "SELECT country, state, city, report_date, CAST(row_number() OVER w AS INT) AS version, known_from, "
    "lead(known_from) OVER w AS known_until, confirmed, deaths, recovered, active, seq FROM ("
    "SELECT *, CAST(strptime(right(path, 14)[1:10], '%m-%d-%Y') AS DATE) AS known_from, row_number() OVER v AS n, "
    + " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER v" for c in ("confirmed", "deaths", "recovered", "active"))
    + f" AS same FROM ({UNIFY_REPORTS_SQL}) WINDOW v AS (PARTITION BY country, state, city, report_date ORDER BY seq, path)) "
    "WHERE n = 1 OR NOT same WINDOW w AS (PARTITION BY country, state, city, report_date ORDER BY seq, path)"
)

TOTALS_BY_LEVEL_SQL = _with(
    "SELECT report_date, CASE GROUPING(country, state, city) WHEN 0 THEN 'place' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'world' END AS level, "
    "country, state, city, count(*) AS places, sum(confirmed) AS confirmed, sum(deaths) AS deaths, sum(recovered) AS recovered, sum(active) AS active "
    "FROM facts GROUP BY GROUPING SETS ((report_date), (report_date, country), (report_date, country, state), (report_date, country, state, city))"
)
