"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from farelane.llm import line_dedup
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    words,
)


def generate_line_variants(seed):
    """Generate documents of shuffled near-duplicate lines by adding and dropping words in base lines of 1 to 100 words."""
    rng, lines = random.Random(seed), []
    for size in [*range(1, 45), *range(45, 101, 5)]:
        base = rng.sample(range(8 + 4 * size), size)
        for _ in range(6):
            num_edits = rng.randint(0, size // 3 + 1)
            num_dropped = rng.randint(0, num_edits)
            line = rng.sample(base, max(size - num_dropped, 1)) + rng.sample(
                range(900), num_edits - num_dropped
            )
            lines.append(rng.choice(" \t").join(f"w{word}" for word in line))
    rng.shuffle(lines)
    return ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]


def deduplicate_brute_force(rows, threshold):
    seen, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines, removed = (text or "").split("\n"), []
        for line_no, word_set in enumerate(set(words(line)) for line in lines):
            if word_set and any(
                Fraction(len(word_set & other), len(word_set | other)) >= threshold
                for other in seen
            ):
                removed.append(line_no)
            seen.append(word_set)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id] = (doc_id, None if text is None else deduped_text, removed)
    return sort_rows(results[doc_id] for doc_id, _ in rows)


@pytest.mark.parametrize("threshold", ["0.8", "0.35"])
def test_deduplication_matches_brute_force(spark, threshold):
    long_line = " ".join(f"long{i}" for i in range(20_000))
    text_at_threshold = "a b c d\n\na b c d e\n \na a b c d\n"
    texts = [
        *generate_line_variants(threshold),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        long_line,
        replace_random_words(long_line, 900, 1),
    ]
    rows = [*enumerate(texts, -5), (0, texts[5]), (None, texts[9].split("\n")[0])]
    docs_df = create_documents_df(
        spark, rows, ["lines", "kept", "row", "removed_lines", "a.b"]
    )
    deduped_df = line_dedup.deduplicate_lines(docs_df, float(threshold))
    assert deduped_df.columns == docs_df.columns and "Python" not in get_physical_plan(
        deduped_df
    )
    actual = deduped_df.select("doc_id", "text", "removed_lines").collect()
    assert sort_rows(actual) == deduplicate_brute_force(rows, Fraction(threshold))


def test_many_near_duplicates_produce_few_candidate_pairs(spark, monkeypatch):
    original_verify = line_dedup._verified
    pair_counts = []

    def count_and_verify(candidates_df, *args):
        pair_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    docs_df = create_documents_df(
        spark,
        [(i, replace_random_words(generate_text(0, 40), 1, i)) for i in range(1500)],
    )
    assert line_dedup.deduplicate_lines(docs_df).filter("text != ''").select(
        "doc_id"
    ).collect() == [(0,)]
    assert sum(pair_counts) < 1500 * 30


def test_keep_empty_false_drops_blank_documents(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a b c"), (2, "a b c\n \n"), (3, None), (4, " \t"), (None, "x y\n\nx y")],
    )
    deduped_df = line_dedup.deduplicate_lines(docs_df, keep_empty=False).select(
        "doc_id", "text", "removed_lines"
    )
    assert deduped_df.sort("doc_id").collect() == [
        (None, "x y\n", [2]),
        (1, "a b c", []),
    ]


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    text = "\n".join(f"line{i % 50_000}" for i in range(100_000))
    deduped_df = line_dedup.deduplicate_lines(create_documents_df(spark, [(1, text)]))
    (row,) = deduped_df.filter("text != '' AND size(removed_lines) > 0").collect()
    assert row.text == text[: len(text) // 2] and row.removed_lines == list(
        range(50_000, 100_000)
    )


def test_signatures_hash_each_word_and_build_each_array_once(spark):
    lines_df = spark.range(9).selectExpr(
        "concat('a b c ', id) AS text", "id AS line", "double(id) AS turn"
    )
    plan = get_physical_plan(
        line_dedup._signatures(lines_df, "array(0L, 1L)", Fraction(4, 5))
    )
    assert plan.count("xxhash64(lambda word") == 1 and plan.count("sort_array(") == 3
