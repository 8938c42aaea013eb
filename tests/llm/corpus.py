"""Small test corpora. The languages and all texts written in them are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "ka": ("ka", "to", "mi", "ru", "sen", "ko", "na", "shi", "yo", "ta"),
    "ör": ("ör", "sch", "ung", "lei", "ber", "zw", "eit", "pf", "äh", "dr"),
    "лю": ("лю", "ра", "ство", "ни", "ко", "ж", "ем", "по", "да", "ый"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !?",
    "\n\n  two words stay\x1cjoined\x85 \r\n",
    "İSTANBUL ǅ ß ΣΑΣ é \U0001f695 \x00 � \U000e0001",
    "漢字だけの文章には空白がない",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate sentences in which about a third of the words are single syllables, mimicking function words."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    tokens = [
        "".join(rng.choices(syllables, k=rng.choice((1, 3, 4))))
        for _ in range(num_words)
    ]
    return " ".join(
        {0: word.title(), 11: f"{word}."}.get(i % 12, word)
        for i, word in enumerate(tokens)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new tokens."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"new{seed}x{i}"
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    conflicting_columns: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, adding ``conflicting_columns`` as dummy columns."""
    padded_rows = [(*row, *("ka", "web")[len(row) - 2 :]) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).select(
        "*", *(F.lit("clash").alias(name) for name in conflicting_columns)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
