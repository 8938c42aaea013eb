"""Date parts and durations for TIMESTAMP_NTZ values.

``timestampdiff`` and ``date_trunc`` convert TIMESTAMP_NTZ values through the session time zone, which shifts
them at daylight saving transitions. The functions used here avoid that conversion.
"""

from __future__ import annotations

from farelane.functions.sql import is_in

# Morning and evening peak pickup hours, and the day-of-week numbers for Sunday and Saturday.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
WEEKEND_DAYS = (0, 6)


def day_of_week(timestamp: str) -> str:
    """Extract the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return f"(dayofweek({timestamp}) - 1)"


def is_weekend(timestamp: str) -> str:
    return is_in(day_of_week(timestamp), WEEKEND_DAYS)


def is_rush_hour(timestamp: str) -> str:
    return is_in(f"hour({timestamp})", RUSH_HOURS)


def month_number(timestamp: str) -> str:
    """Encode the year and month as a YYYYMM integer, such as 202509."""
    return f"(year({timestamp}) * 100 + month({timestamp}))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"CAST(to_date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"


def microseconds_between(start: str, end: str) -> str:
    # Given a format, ``to_timestamp_ltz`` interprets a TIMESTAMP_NTZ as UTC. This subtracts two longs,
    # whereas ``end - start`` would allocate two date-time objects per row.
    epoch_micros = "unix_micros(to_timestamp_ltz({}, 'yyyy-MM-dd HH:mm:ss'))"
    return f"({epoch_micros.format(end)} - {epoch_micros.format(start)})"


def minutes_between(start: str, end: str) -> str:
    return f"({microseconds_between(start, end)} / 6e7)"


def hours_between(start: str, end: str) -> str:
    return f"({microseconds_between(start, end)} / 3.6e9)"
