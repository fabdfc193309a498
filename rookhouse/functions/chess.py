"""Parsing and formatting of chess site data: clocks, time controls, results and archive URLs."""

from __future__ import annotations

from rookhouse.functions.logic import conditional
from rookhouse.functions.text import matches
from rookhouse.functions.times import (
    DAY,
    HOUR,
    ZERO_DURATION,
    TIME_OF_DAY_PATTERN,
    duration,
    duration_to_seconds,
)

CLOCK_PATTERN = r"[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
# Fast path: clocks under ten hours have fixed field offsets, so no delimiter search is needed.
_SHORT_CLOCK_PATTERN = r"[0-9]:[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"


def _parse_clock(text: str) -> str:
    """Parse a well-formed ``H:MM:SS[.f]`` string as a duration, returning null if the hours overflow."""
    hours = f"try_cast(substring_index({text}, ':', 1) AS INT)"
    minutes = f"CAST(substr(substring_index({text}, ':', 2), -2) AS INT)"
    seconds = f"CAST(substring_index({text}, ':', -1) AS DECIMAL(18,6))"
    return f"make_dt_interval(0, {hours}, {minutes}, {seconds})"


def clock_to_duration(clock: str) -> str:
    """Convert a clock such as ``0:02:55.5`` or ``71:00:00`` to a duration, or null if it is malformed."""
    interval_args = f"ascii({clock}) - 48, CAST(substr({clock}, 3, 2) AS INT), CAST(substr({clock}, 6) AS DECIMAL(18,6))"
    fallback = conditional(matches(clock, CLOCK_PATTERN), _parse_clock(clock))
    return conditional(
        matches(clock, _SHORT_CLOCK_PATTERN),
        f"make_dt_interval(0, {interval_args})",
        fallback,
    )


def clock_to_seconds(clock: str) -> str:
    """Convert a clock to decimal seconds, or null if it is malformed."""
    return duration_to_seconds(clock_to_duration(clock))


def seconds_to_clock(seconds: str) -> str:
    """Format decimal seconds as ``[-]HH:MM:SS[.f]`` and drop the first character.

    This normally removes the leading zero, which site clocks omit. For negative values it removes the
    sign, so use the seconds column for calculations.
    """
    whole_seconds = f"CAST(abs({seconds}) AS BIGINT)"
    sign = conditional(f"{seconds} < 0", "'-'", "''")
    padded_fraction = f"right(CAST(CAST({seconds} AS DECIMAL(18,6)) AS STRING), 7)"
    fraction = f"regexp_replace({padded_fraction}, '[.]?0+$', '')"
    hh_mm_ss = f"format_string('%02d:%02d:%02d', {whole_seconds} div {HOUR}, {whole_seconds} div 60 % 60, {whole_seconds} % 60)"
    return f"substr(concat({sign}, {hh_mm_ss}, {fraction}), 2)"


def time_control_seconds(time_control: str) -> str:
    """Extract the base time from ``600`` or ``180+2``, or the time per move from ``1/86400``; otherwise null."""
    base_time = f"substring_index(substring_index({time_control}, '/', -1), '+', 1)"
    return conditional(
        matches(time_control, "[0-9]+([/+][0-9]+)?"), f"try_cast({base_time} AS BIGINT)"
    )


def time_control_increment(time_control: str) -> str:
    """Extract the increment in seconds from a time control such as ``180+2``. Return 0 for other formats."""
    increment = f"try_cast(substring_index({time_control}, '+', -1) AS BIGINT)"
    return conditional(matches(time_control, "[0-9]+[+][0-9]+"), increment, "0L")


def infer_start(start: str, end: str, time_of_day: str) -> str:
    """Return ``start``, falling back to ``time_of_day`` on the end date.

    If the start hour is later than the end hour, the game crossed midnight and the previous date is used.
    """
    overnight_offset = conditional(
        f"hour({end}) < CAST(left({time_of_day}, 2) AS INT)",
        duration(DAY),
        ZERO_DURATION,
    )
    inferred_start = f"CAST(CAST({end} AS DATE) AS TIMESTAMP_NTZ) + ({_parse_clock(time_of_day)} - {overnight_offset})"
    return f"coalesce({start}, {conditional(matches(time_of_day, TIME_OF_DAY_PATTERN), inferred_start)})"


def white_score(result: str) -> str:
    """Map a game result to White's score, or null if the result is unfinished or unknown."""
    return f"CASE {result} WHEN '1-0' THEN 1D WHEN '0-1' THEN 0D WHEN '1/2-1/2' THEN 0.5D END"


def archive_month(url: str) -> str:
    """Return the first day of the month if the URL suffix after the first ``games/`` is ``YYYY/M``, else null."""
    year_month = f"get(split({url}, 'games/', 2), 1)"
    first_day = f"make_date(CAST(left({year_month}, 4) AS INT), CAST(substr({year_month}, 6) AS INT), 1)"
    return conditional(
        matches(year_month, "(?!0000)[0-9]{4}/(0?[1-9]|1[0-2])"), first_day
    )
