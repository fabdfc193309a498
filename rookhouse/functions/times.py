"""Date and time arithmetic with microsecond precision.

Raw tables store *instants* (``TIMESTAMP``). Models store UTC *timestamps* (``TIMESTAMP_NTZ``), whose
operations are independent of the session time zone. *Durations* are day-time intervals, converted
to decimal seconds for output.
"""

from __future__ import annotations

from datetime import datetime, timezone

from rookhouse.functions.logic import conditional
from rookhouse.functions.text import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ZERO_DURATION = "INTERVAL '0 00:00:00' DAY TO SECOND"
MAX_DURATION = "INTERVAL '106751991 04:00:54.775807' DAY TO SECOND"
"""The maximum representable duration, used in place of a sum that overflows."""
MICROSECOND = "INTERVAL '0.000001' SECOND"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Midnight on a Monday at the start of the valid range, so period numbers are never negative.
_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
# Valid range of epoch seconds, covering the years 1 to 9999.
_EPOCH_RANGE = "-62135596800 AND 253402300799"

TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
_DATETIME_PATTERN = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{TIME_OF_DAY_PATTERN})?"


def timestamp_literal(dt: datetime) -> str:
    """Convert a Python datetime to a UTC timestamp literal. Naive datetimes are assumed to be UTC."""
    utc_dt = dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt
    return f"TIMESTAMP_NTZ'{utc_dt.isoformat(' ')}'"


def duration(seconds: str | float) -> str:
    """Convert seconds to a duration."""
    return f"(INTERVAL '1' SECOND * ({seconds}))"


def try_duration(seconds: str) -> str:
    """Convert unvalidated seconds to a duration, returning null on overflow."""
    return f"try_multiply(INTERVAL '1' SECOND, {seconds})"


def duration_to_seconds(interval: str) -> str:
    """Convert a duration to decimal seconds, returning null on overflow (the limit is over 30,000 years)."""
    return f"try_cast({interval} AS DECIMAL(18,6))"


def seconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in signed decimal seconds."""
    return duration_to_seconds(f"try_subtract({end}, {start})")


def add_seconds(timestamp: str, seconds: str | float) -> str:
    """Add seconds, which may be negative or fractional, to a timestamp."""
    return f"({timestamp} + {duration(seconds)})"


def utc_timestamp(instant: str) -> str:
    """Convert an instant (``TIMESTAMP``) to a UTC timestamp (``TIMESTAMP_NTZ``)."""
    return f"({_EPOCH} + {MICROSECOND} * unix_micros({instant}))"


def utc_instant(timestamp: str) -> str:
    """Convert a UTC timestamp (``TIMESTAMP_NTZ``) to an instant (``TIMESTAMP``)."""
    return f"timestamp_micros(({timestamp} - {_EPOCH}) div {MICROSECOND})"


def utc_date(instant: str) -> str:
    """Return the UTC date of an instant."""
    return f"CAST({utc_timestamp(instant)} AS DATE)"


def shift_instant(instant: str, seconds: int) -> str:
    """Shift an instant by a whole number of elapsed seconds."""
    return f"timestamp_micros(unix_micros({instant}) + {seconds * 1_000_000}L)"


def epoch_to_timestamp(value: str) -> str:
    """Convert numeric or string epoch seconds to a timestamp, or null if invalid or out of range."""
    seconds = f"try_cast({value} AS DECIMAL(18,6))"
    return conditional(
        f"{seconds} BETWEEN {_EPOCH_RANGE}", add_seconds(_EPOCH, seconds)
    )


def parse_datetime(text: str) -> str:
    """Parse epoch seconds (digits only) or an ISO date with an optional time. Return null for other formats."""
    return (
        f"CASE WHEN {matches(text, '[0-9]+')} THEN {epoch_to_timestamp(text)}"
        f" WHEN {matches(text, _DATETIME_PATTERN)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def parse_date(text: str) -> str:
    """Parse a date with :func:`parse_datetime`. ``20240301`` is read as epoch seconds, giving a date in 1970."""
    return f"CAST({parse_datetime(text)} AS DATE)"


def iso_utc(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 (``2024-03-01T12:00:30+00:00``), with six-digit microseconds if non-zero."""
    iso_string = f"replace(CAST({timestamp} AS STRING), ' ', 'T')"
    return f"concat(IF(contains({iso_string}, '.'), rpad({iso_string}, 26, '0'), {iso_string}), '+00:00')"


def period_number(timestamp: str, period_seconds: str | float) -> str:
    """Return the index of the fixed-length period containing the timestamp. Hours and days align with UTC."""
    return f"(({timestamp} - {_ORIGIN}) div {duration(period_seconds)})"


def period_start(period_index: str, period_seconds: str | float) -> str:
    """Return the start timestamp for a period index from :func:`period_number`."""
    return f"({_ORIGIN} + {duration(period_seconds)} * ({period_index}))"
