"""Column expressions for report lines: CSV shape, fields, days, counts, keys.

Every function here returns a native Spark ``Column``; nothing runs in Python
per row, so the expressions stay inside whole-stage code generation and work
the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field starts at the line start or right after a comma and is a run of closed
# quoted spans and characters other than comma and quote, optionally ended by an
# unclosed quote that runs to the end of the line. Possessive quantifiers keep
# the Java matcher linear on long labels.
_FIELD_PATTERN = r'(?<=^|,)((?:"[^"]*+"|[^,"]++)*+(?:"[^"]*+$)?)'

# The start of a line whose first eleven fields hold no quote.
_ELEVEN_PLAIN_FIELDS = r'^(?:[^,"]*+,){11}'

# A closed quoted span: from a double quote to the next double quote.
_QUOTED_SPAN = r'"[^"]*+"'

# Day formats of the last-update stamp, after cutting at the first space or T.
_ISO_DAY = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})$"
_US_DAY_LONG = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_US_DAY_SHORT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"

# A count: optional sign and decimal digits, surrounding white space ignored.
_COUNT_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Report file names end in MM-dd-yyyy.csv: 14 characters, and a line break of up to two.
_FILE_DAY = r"([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_width(line: Column | str) -> Column:
    """1 + the number of commas outside closed quoted spans (NULL for NULL)."""
    outside = F.regexp_replace(_col(line), _QUOTED_SPAN, "")
    return (F.regexp_count(outside, F.lit(",")) + 1).cast("int")


def layout_of(width: Column) -> Column:
    """Layout 6, 8 or 12 (12 or more fields) from a width, else NULL."""
    return (
        F.when(width == 6, F.lit(6))
        .when(width == 8, F.lit(8))
        .when(width >= 12, F.lit(12))
        .cast("int")
    )


# A closed quoted section; inside it a doubled quote stands for one quote.
_QUOTED_SECTION = '"((?:[^"]|"")*+)"'

# Unquoting as one SQL expression over a column {c}: drop section quotes and
# undouble; with an odd number of quotes the last one is unclosed, its section
# runs to the end of the field and the quote itself is dropped.
_UNQUOTE_SQL = (
    "CASE WHEN instr({c}, '\"') = 0 THEN {c} "
    "WHEN (length({c}) - length(replace({c}, '\"', ''))) % 2 = 0 "
    "THEN replace(regexp_replace({c}, '" + _QUOTED_SECTION + "', '$1'), '\"\"', '\"') "
    "ELSE concat("
    "replace(regexp_replace(substring({c}, 1, length({c}) - instr(reverse({c}), '\"')), '" + _QUOTED_SECTION + "', '$1'), "
    "'\"\"', '\"'), "
    "CASE WHEN endswith(substring({c}, 1, length({c}) - instr(reverse({c}), '\"')), '\"') THEN '\"' ELSE '' END, "
    "substring({c}, length({c}) - instr(reverse({c}), '\"') + 2)) END"
)


def unquote(name: str) -> Column:
    """Text of column ``name`` without its CSV quoting, read as a CSV reader reads it.

    A quote opens a quoted section and the next quote closes it, unless that
    quote is doubled, which stands for one literal quote. An odd number of
    quotes leaves the last one unclosed: its section runs to the end of the
    field and the quote itself is dropped. Built as one SQL expression of
    plain string functions, so it compiles with the rest of the stage.
    """
    return F.expr(_UNQUOTE_SQL.format(c=f"`{name}`"))


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def csv_fields(line: Column | str) -> Column:
    """A line's raw fields, split at commas outside double quotes (quotes kept).

    Blank fields are ''. An unclosed quote makes its field run to the end of
    the line, so no later field exists (``get`` past the end gives NULL).
    Fields are unquoted with ``unquote`` once picked. Lines without quotes,
    most of them, take a plain split instead of the field regex.
    """
    c = _col(line)
    return F.when(F.instr(c, '"') == 0, F.split(c, ",", -1)).otherwise(
        F.regexp_extract_all(c, F.lit(_FIELD_PATTERN), 1)
    )


def leading_fields(line: Column | str, quoted: Column | str | None = None) -> Column:
    """Fields for picking a report's values: exact up to field 10 (the last one read).

    Like ``csv_fields``, except that a line without a quote among its first
    eleven fields is split at its first eleven commas only: it has 12 or more
    fields whatever follows, so the field regex is needed only for lines that
    are ``quoted`` (see ``quote_among_fields``).
    """
    c = _col(line)
    quoted = quote_among_fields(c) if quoted is None else _col(quoted)
    return F.when(quoted, F.regexp_extract_all(c, F.lit(_FIELD_PATTERN), 1)).otherwise(F.split(c, ",", 12))


def quote_among_fields(line: Column | str) -> Column:
    """Whether there is a quote before the line's eleventh comma, so in a field that is read."""
    return F.contains(_col(line), F.lit('"')) & ~_col(line).rlike(_ELEVEN_PLAIN_FIELDS)


def unquote_fields(name: str, quoted: Column | str) -> Column:
    """The ``leading_fields`` in column ``name``, each without its CSV quoting (see ``unquote``) if the line is ``quoted``."""
    return F.when(_col(quoted), F.expr(f"transform(`{name}`, field -> {_UNQUOTE_SQL.format(c='field')})")).otherwise(F.col(name))


def width_of_fields(line: Column | str, fields: Column | str) -> Column:
    """``csv_width`` from a line's split fields, without another pass over the line.

    The fields are separated by the commas outside closed quoted spans. After
    an unclosed quote (the line's last quote) every comma still counts for the
    width, so those commas are added back. The result is exact below 12 and at
    least 12 otherwise, which is all a layout needs.
    """
    c, f = _col(line), _col(fields)
    after_unclosed = F.substring_index(c, '"', -1)
    unclosed = (F.size(f) < 12) & F.contains(c, F.lit('"')) & (_quote_count(c) % 2 == 1)
    extra = F.when(unclosed, F.length(after_unclosed) - F.length(F.replace(after_unclosed, F.lit(","), F.lit(""))))
    return (F.size(f) + F.coalesce(extra, F.lit(0))).cast("int")


def stamp_head(last_update: Column | str) -> Column:
    """The part of a last-update stamp before its first space or letter T."""
    return F.substring_index(F.substring_index(_col(last_update), " ", 1), "T", 1)


def day_of_head(head: Column | str) -> Column:
    """A calendar day from a stamp head, or NULL when it names no real day.

    The head must read as yyyy-MM-dd, M/d/yyyy or M/d/yy (year 2000 + yy), month
    and day with one or two digits. Impossible days such as 2025-02-30 give NULL.
    """
    us = F.regexp_replace(F.regexp_replace(_col(head), _US_DAY_LONG, "$3-$1-$2"), _US_DAY_SHORT, "20$3-$1-$2")
    iso = F.when(F.contains(_col(head), F.lit("/")), us).otherwise(_col(head))
    return F.regexp_extract(iso, _ISO_DAY, 1).try_cast("date")


def count_of(text: Column | str) -> Column:
    """A count text as a 64-bit integer; NULL for NULL, blank or unreadable."""
    t = _col(text)
    return F.when(t.rlike(_COUNT_TEXT), t.try_cast("bigint"))


def count_bad(text: Column | str, count: Column | str) -> Column:
    """True when a text without a ``count`` (see ``count_of``) is not blank."""
    return _col(text).isNotNull() & _col(count).isNull() & ~_col(text).rlike(r"^\s*\z")


def cut_country(raw: Column | str) -> Column:
    """A country name cut at its first comma ("Ostra, Republic of" -> "Ostra")."""
    return F.substring_index(_col(raw), ",", 1)


def key_part(part: Column | str) -> Column:
    """A location part as it appears in the key: spaces become underscores."""
    return F.replace(F.coalesce(_col(part), F.lit("")), F.lit(" "), F.lit("_"))


def location_key(country: Column | str, state: Column | str, city: Column | str) -> Column:
    """country.state.city with each space turned into '_'; empty parts kept."""
    return F.concat_ws(".", key_part(country), key_part(state), key_part(city))


def file_day(path: Column | str) -> Column:
    """The day named by a report file (MM-dd-yyyy.csv at the end of its path)."""
    day = F.regexp_extract(F.substring(_col(path), -16, 16), _FILE_DAY, 1)
    return F.concat_ws("-", F.substring(day, 7, 4), F.substring(day, 1, 5)).try_cast("date")


def arrival_seq(path: Column | str, line_no: Column | str) -> Column:
    """Arrival order of a file line: days since 1970 of the file's day x 2^32 + line."""
    return F.unix_date(file_day(path)).cast("bigint") * F.lit(1 << 32) + _col(line_no).cast("bigint")


def key_parts(key: Column | str) -> Column:
    """A stored key split at every literal dot, empty parts kept."""
    return F.split(_col(key), r"\.", -1)


def part_or_empty(parts: Column, i: int) -> Column:
    return F.coalesce(F.get(parts, i), F.lit(""))


def decimal_value(text: Column | str) -> Column:
    """Stored cell text as a number: only plain decimal digits count."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("bigint"))
