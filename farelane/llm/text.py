"""Word tokenization and other SQL expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from farelane.functions.sql import literal

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def collapse_whitespace(text: str) -> str:
    """Collapse each whitespace run within a line to one space. A cheap pre-check skips the slow regex if possible."""
    needs_collapse = " OR ".join(
        f"contains({text}, {literal(whitespace)})" for whitespace in ("  ", *"\t\v\f\r")
    )
    return (
        rf"if({needs_collapse}, regexp_replace({text}, r'[ \t\x0B\f\r]+', ' '), {text})"
    )


def split_words(text: str) -> str:
    """Split ``text`` into words on ASCII whitespace, preserving order. Null text gives an empty array."""
    return rf"array_remove(split(replace(coalesce({collapse_whitespace(text)}, ''), '\n', ' '), ' '), '')"


def word_count(text: str) -> str:
    return f"bigint(size({split_words(text)}))"


def remove_characters(text: str, char_class: str) -> str:
    """Remove from ``text`` all characters in a regex character class, given without its brackets."""
    return f"regexp_replace({text}, {literal(f'[{char_class}]+')}, '')"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so ``value`` is evaluated once even if a lambda reads it repeatedly."""
    return f"transform(array({value}), {name} -> {body})[0]"


def ascending_sequence(first: str | int, last: str | int) -> str:
    """Build the inclusive range ``first`` to ``last``. Empty if ``last < first``, where ``sequence`` counts down."""
    return f"if({last} >= {first}, sequence({first}, {last}), array())"


def long_array(values: Iterable[int]) -> str:
    """Build a large bigint array literal, encoded as a single string that Spark parses once during planning."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<bigint>)"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
