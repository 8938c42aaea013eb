"""Helpers for building Spark SQL expression strings.

Rules and formulas are SQL strings so that batch jobs, streaming jobs and ``spark.sql`` can share them,
and so that a fifty-column projection takes one JVM call instead of thousands.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from numbers import Integral, Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[\w .,:+/=-]*", re.ASCII)


def literal(value: str | int | float | datetime | None) -> str:
    """Render an exact SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    raise TypeError(f"no SQL literal for {value!r}")


def array_of(values: Iterable[str | int | float]) -> str:
    return f"array({', '.join(map(literal, values))})"


def identifier(name: str) -> str:
    """Quote a column or table name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expr: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expr} IN ({in_list})" if in_list else "false"


def matches_any(columns: Sequence[str], keys: Iterable[Sequence]) -> str:
    """Build a predicate matching ``columns`` to any of ``keys`` that supports partition and row group pruning."""
    first_column, *remaining_columns = columns
    if not remaining_columns:
        return is_in(first_column, sorted({key[0] for key in keys}))
    subkeys = defaultdict(list)
    for prefix, *subkey in keys:
        subkeys[prefix].append(subkey)
    predicates = [
        f"({first_column} = {literal(prefix)} AND {matches_any(remaining_columns, subkeys[prefix])})"
        for prefix in sorted(subkeys)
    ]
    return f"({' OR '.join(predicates)})" if predicates else "false"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` and ``agg``, using each keyword as the alias."""
    return [
        F.expr(f"{expr} AS {identifier(name)}") for name, expr in expressions.items()
    ]


def select_expressions(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Select only the given expressions, using each keyword as the alias."""
    return rows.selectExpr(
        *(f"{expr} AS {identifier(name)}" for name, expr in expressions.items())
    )


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
