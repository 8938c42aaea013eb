"""Tests for the base quality metrics and for filtering clean and synthetic low-quality text."""

from collections import Counter

import numpy as np
import pytest
from pytest import approx

from farelane.llm.quality import BASE_MEASURES, jensen_shannon, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    words,
)

CLEAN_DOCS = [
    (generate_text(seed, 12 + 9 * seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(40)
]
LOW_QUALITY_CASES = {
    generate_text(50, 200).upper(): "odd_characters",
    generate_text(51, 200).replace(" ", "$$$ "): "odd_characters",
    " ".join(str(number**3) for number in range(100)): "odd_characters",
    generate_text(52, 600, "ör"): "odd_words",
    f"{generate_text(53, 30)} " * 2: "repetitive",
    generate_text(54, 9): "too_short",
}
NO_BASELINE_DOCS = [
    ("A$ B$ C$ D$ E$ F$ G$ H$ I$ J$", "ka"),
    (generate_text(55, 200).upper(), "rare"),
]
TEXT_AT_THRESHOLD = " ".join(["a b c d e", generate_text(56, 40), "a b c d e"])
REPETITIVE_TEXTS = ("x\n \nx\n \nx \nx\r\nx", "a " * 6, "a b " * 4, TEXT_AT_THRESHOLD)
EDGE_CASE_DOCS = [
    (text, None)
    for text in (*EDGE_CASE_TEXTS, *REPETITIVE_TEXTS, generate_text(57, 60_000))
]
ROWS = [
    (doc_id, *row)
    for doc_id, row in enumerate(
        [
            *CLEAN_DOCS,
            *((text, "ka") for text in LOW_QUALITY_CASES),
            *NO_BASELINE_DOCS,
            *EDGE_CASE_DOCS,
        ]
    )
]


def compute_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = evaluate_quality(
        create_documents_df(
            spark, [*ROWS, ROWS[0], (None, "no id")], ["kept", "tokens", "space"]
        )
    ).collect()
    assert len(rows) == len(ROWS) + 2
    return {ROWS[row.doc_id][1]: row for row in rows if row.doc_id is not None}


def test_base_metrics_match_reference_implementation(verdicts):
    for text, row in verdicts.items():
        assert [row[name] for name in BASE_MEASURES] == compute_base_metrics(text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert not verdicts[TEXT_AT_THRESHOLD].base_failed


def test_keeps_clean_text_and_rejects_low_quality_text(verdicts):
    assert all(verdicts[text].kept for text, _ in CLEAN_DOCS)
    assert [
        (verdicts[text].kept, verdicts[text].reason) for text in LOW_QUALITY_CASES
    ] == [(False, reason) for reason in LOW_QUALITY_CASES.values()]


def test_skips_distance_checks_for_short_texts_and_rare_languages(verdicts):
    for text, _ in NO_BASELINE_DOCS:
        assert (
            verdicts[text].kept,
            verdicts[text].char_distance,
            verdicts[text].word_distance,
        ) == (True, None, None)


@pytest.mark.parametrize(
    "counts, shares",
    [((3, 0, 1), (0.2, 0.3, 0.5)), ((4, 0), (0.0, 1.0)), ((1, 3), (0.25, 0.75))],
)
def test_jensen_shannon_distance_matches_entropy_definition(spark, counts, shares):
    def entropy(probs):
        return -sum(p * np.log2(p) for p in probs if p)

    doc_probs = np.array(counts) / 4
    expected = np.sqrt(
        entropy((doc_probs + shares) / 2) - (entropy(doc_probs) + entropy(shares)) / 2
    )
    assert spark.sql(
        f"SELECT {jensen_shannon(f'array{counts}', '4', f'array{shares}')}"
    ).first()[0] == approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
