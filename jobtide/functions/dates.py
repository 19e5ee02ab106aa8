"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# Regex rewrites that convert ISO 8601 basic format to extended and pad missing minutes or seconds.
_ISO_FORMAT_REWRITES = {
    r"^(\d{4})(\d\d)(\d\d)T": "$1-$2-$3T",
    r"T(\d\d)(\d\d)(\d\d)": "T$1:$2:$3",
    r"([T ]\d\d):?(\d\d)(?=[Z+-]|\z)": "$1:$2:00",
    r"(T\d\d)(?=[Z+-]|\z)": "$1:00:00",
    ",": ".",
}
_LOCAL_DATE_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from `start` to `end`, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for other input.

    A plain cast would also accept a bare year, a bare time and named time zones.
    """
    normalized = text
    for pattern, replacement in _ISO_FORMAT_REWRITES.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    with_offset = (
        F.when(text.rlike(rf"{_LOCAL_DATE_TIME}{_OFFSET}\z"), text)
        .when(normalized.rlike(rf"{_LOCAL_DATE_TIME}{_OFFSET}\z"), normalized)
        .when(
            normalized.rlike(rf"{_LOCAL_DATE_TIME}\z"), F.concat(normalized, F.lit("Z"))
        )
    )
    return with_offset.try_cast("timestamp")
