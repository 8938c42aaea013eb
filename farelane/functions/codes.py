"""Label lookups for vendor, rate and payment codes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from farelane.functions.sql import literal

UNKNOWN = "Unknown"
OTHER = "Other"


@dataclass(frozen=True)
class CodeBook:
    """Code-to-label mapping for one column, with a fallback label for null or unmapped codes."""

    column: str
    labels: Mapping[int, str]
    fallback: str

    def label(self, code_expr: str | None = None) -> str:
        """Build a CASE expression that maps ``code_expr`` (default: ``self.column``) to its label."""
        cases = " ".join(
            f"WHEN {code} THEN {literal(label)}" for code, label in self.labels.items()
        )
        return (
            f"CASE {code_expr or self.column} {cases} ELSE {literal(self.fallback)} END"
        )


# Published code definitions for trip records, keyed by label column name.
CODE_BOOKS: Mapping[str, CodeBook] = {
    "vendor_name": CodeBook(
        "vendor_id",
        {
            1: "Creative Mobile Technologies",
            2: "VeriFone Inc",
            6: "Vendor 6",
            7: "Vendor 7",
        },
        UNKNOWN,
    ),
    "rate_code_desc": CodeBook(
        "rate_code_id",
        {
            1: "Standard rate",
            2: "JFK",
            3: "Newark",
            4: "Nassau or Westchester",
            5: "Negotiated fare",
            6: "Group ride",
            99: "Unknown",
        },
        OTHER,
    ),
    "payment_type_desc": CodeBook(
        "payment_type",
        {
            1: "Credit card",
            2: "Cash",
            3: "No charge",
            4: "Dispute",
            5: "Unknown",
            6: "Voided trip",
        },
        UNKNOWN,
    ),
}


def text_or_unknown(expr: str) -> str:
    """Cast a code or name to a string, replacing null with 'Unknown'."""
    return f"coalesce(CAST({expr} AS STRING), {literal(UNKNOWN)})"
