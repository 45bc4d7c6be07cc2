"""Wall-clock date and time arithmetic that is independent of the session time zone.

Trip timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
convert them through the session time zone, which shifts values that fall in a daylight-saving gap.
To avoid this, timestamps are converted to epoch seconds once and then handled as integers.
"""

from __future__ import annotations

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MINUTES_PER_DAY = DAY // MINUTE

# Maps each time-of-day bucket to its last hour (inclusive).
TIME_BUCKETS = {
    "LateNight": 4,
    "Morning": 11,
    "Afternoon": 16,
    "Evening": 20,
    "Night": 23,
}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: str) -> str:
    """Strictly parse ``YYYY-MM-DD HH:MM:SS``; return null for malformed or invalid timestamps."""
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def from_seconds(seconds: str) -> str:
    """Convert epoch seconds to a wall-clock timestamp."""
    return f"({_EPOCH} + INTERVAL '1' SECOND * ({seconds}))"


def to_epoch_seconds(timestamp: str) -> str:
    """Convert a wall-clock timestamp to epoch seconds, dropping fractional seconds."""
    # Both branches truncate toward their origin. unix_timestamp is much faster, but would round
    # pre-epoch timestamps up.
    from_year_zero = (
        f"BIGINT({timestamp} - TIMESTAMP_NTZ '0000-01-01 00:00:00') - {719_528 * DAY}"
    )
    return f"IF({timestamp} >= {_EPOCH}, unix_timestamp({timestamp}), {from_year_zero})"


def floor_to(seconds: str, step: int) -> str:
    """Round epoch seconds down to a multiple of ``step``, such as a minute or an hour."""
    return f"(({seconds}) - pmod({seconds}, {step}))"


def date_from_seconds(seconds: str) -> str:
    return f"date_from_unix_date(INT({floor_to(seconds, DAY)} div {DAY}))"


def hour_from_seconds(seconds: str) -> str:
    return f"INT(pmod({seconds}, {DAY}) div {HOUR})"


def time_key(seconds: str) -> str:
    """Return the minute of the day, from 0 to 1439."""
    return f"INT(pmod({seconds}, {DAY}) div {MINUTE})"


def date_key(date_expr: str) -> str:
    """Convert a date to a yyyymmdd integer key, which sorts chronologically."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def date_from_key(key: str) -> str:
    return f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)"


def month_key(date_expr: str) -> str:
    """Convert a date or timestamp to a yyyymm integer key."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def month_label(date_expr: str) -> str:
    """Format a date as ``YYYY-MM``. Formatting is slow, so apply it after aggregating."""
    return f"format_string('%04d-%02d', year({date_expr}), month({date_expr}))"


def is_weekend(date_expr: str) -> str:
    return f"(weekday({date_expr}) >= 5)"


def time_bucket(hour: str) -> str:
    """Map an hour to the name of its time-of-day bucket."""
    branches = (
        f"WHEN {hour} <= {last_hour} THEN '{name}'"
        for name, last_hour in TIME_BUCKETS.items()
    )
    return f"CASE {' '.join(branches)} END"
