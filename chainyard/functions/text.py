"""Text patterns and parsers for feed lines, UUIDs and ISO 8601 times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: a dollar sign would also match before a final line break.

# A UUID in canonical 8-4-4-4-12 hex form, any letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# An ISO 8601 date-time: YYYY-MM-DD, 'T' or a space, HH:MM:SS, an optional
# fraction and an optional offset (Z, +HH:MM, -HH:MM). No offset means UTC.
TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
)

# A calendar date, optionally followed by the time part of a date-time.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"

# A daily feed file name: YYYY-MM-DD.jsonl and nothing else.
DAILY_FILE_PATTERN = r"^\d{4}-\d{2}-\d{2}\.jsonl\z"

# White space removed from both ends of a feed line: ASCII and Unicode
# separators (the set Python's str.strip removes).
_WS = r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode separators included."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def parse_iso_timestamp(text: Column) -> Column:
    """Instant of an ISO 8601 date-time text, or NULL if it is not one.

    The pattern guard rejects texts Spark's lenient parser would accept
    ('now', a bare clock time, single-digit fields); the parser then rejects
    impossible calendar values such as February 30.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(text))


def parse_iso_date(text: Column) -> Column:
    """Calendar date of a YYYY-MM-DD text (a trailing time part is ignored)."""
    return F.when(
        text.rlike(DATE_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def single_json_value(text: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    Spark's JSON parsers stop after the first value, so the text is wrapped
    twice: as the only element of an array and as the first of two. Any tail
    that closes or continues the array changes one of the two counts.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))
