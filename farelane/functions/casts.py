"""Safe casts that return null for invalid values, regardless of the session's ANSI mode and time zone."""

from __future__ import annotations

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def is_finite(expr: str) -> str:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return f"abs({expr}) < double('inf')"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN {is_finite(expr)} THEN {expr} END"


def fits_int(expr: str) -> str:
    """Check whether the value fits in a 32-bit integer after truncation toward zero."""
    return f"({expr} > {INT_MIN - 1} AND {expr} < {INT_MAX + 1})"


def truncate_to_int(expr: str) -> str:
    """Truncate toward zero. NaN, infinite and out-of-range values become null."""
    return f"CASE WHEN {fits_int(expr)} THEN CAST({expr} AS INT) END"


def round_to_int(expr: str) -> str:
    """Round to the nearest integer, with ties to even. NaN, infinite and out-of-range values become null."""
    return truncate_to_int(f"rint({expr})")


def parse_integer(expr: str) -> str:
    """Parse a signed decimal integer, ignoring surrounding spaces. Any other string becomes null."""
    return f"try_cast(nullif(regexp_extract({expr}, r'^ *([+-]?[0-9]+) *\\z', 1), '') AS BIGINT)"


def parse_timestamp(expr: str) -> str:
    """Parse an ISO 8601 string as TIMESTAMP_NTZ, ignoring its offset. Invalid dates become null."""
    # The cast would interpret a bare number as a year, and it is slow to reject invalid strings or validate offsets.
    return f"CASE WHEN substr({expr}, 5, 1) = '-' THEN try_cast(substring_index({expr}, '+', 1) AS TIMESTAMP_NTZ) END"


def cast_to_warehouse_type(column: str, from_type: str, to_type: str) -> str:
    """Cast a source column to its warehouse type. TIMESTAMP is converted to TIMESTAMP_NTZ in UTC."""
    if from_type == to_type:
        return column
    if to_type == "int":
        return truncate_to_int(f"try_cast({column} AS DOUBLE)")
    if (from_type, to_type) == ("timestamp", "timestamp_ntz"):
        return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"try_cast({column} AS {to_type})"
