"""Document quality rules based on distribution divergence, using only built-in DataFrame functions.

Prose in a given language has stable proportions of letters, whitespace and punctuation, and stable common-word
frequencies. All-caps text, symbol spam, tables and keyword lists do not. Each document's character and word histograms
are compared with its language's reference by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).

A language's reference distribution is the mean histogram of its documents that pass the base rules. It is computed in
two passes: the second excludes documents rejected by the first, so low-quality text does not bias the reference.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farelane.functions.sql import (
    array_of,
    with_columns,
    is_in,
    literal,
    aliased_columns,
    select_expressions,
)
from farelane.llm.common_words import common_words
from farelane.llm.scratch import store
from farelane.llm.text import (
    WORD_PATTERN,
    ascending_sequence,
    let,
    remove_characters,
    split_words,
)
from farelane.operators.joins import join_lookup

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Order matters: each class counts only characters no earlier class matched. Whitespace and "other" are two extra bins.
CHARACTER_CLASSES = {
    "small_letter": r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "symbol": SYMBOLS,
    "capital": r"\p{L}",
    "digit": r"\p{N}",
    "stop": ".,;:、。",
}

_CHARACTER_BINS = len(CHARACTER_CLASSES) + 2

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for the character and word distances.

    A distance is checked only for texts with at least ``min_chars_to_compare`` characters or ``min_words_to_compare``
    words, and only if the reference is built from at least ``min_reference_docs`` documents. Short texts still show
    sampling noise, so the threshold is widened by ``chance_margin`` times the divergence expected from that noise.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 24
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    min_chars_to_compare: int = 80
    min_words_to_compare: int = 50
    min_reference_docs: int = 5
    chance_margin: float = 3.0


def _count_repeated_words(tokens: str) -> str:
    """Build SQL counting the words covered by ``REPEAT_WINDOW``-word n-grams that occur more than once in the text."""
    ngram_words = ", ".join(
        f"{tokens}[at + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    ngram_hashes = f"transform({ascending_sequence(0, f'size({tokens}) - {REPEAT_WINDOW}')}, at -> xxhash64({ngram_words}))"
    sorted_ngrams = "sort_array(transform(windows, (hashed, at) -> struct(hashed AS hashed, at AS at)))"
    is_duplicate = (
        "one.hashed IN (get(ranked, rank - 1).hashed, get(ranked, rank + 1).hashed)"
    )
    duplicate_starts = let(
        "ranked",
        sorted_ngrams,
        f"sort_array(filter(ranked, (one, rank) -> {is_duplicate}).at)",
    )
    span_lengths = f"transform(starts, (start, rank) -> least(get(starts, rank + 1) - start, {REPEAT_WINDOW}))"
    covered_count = let(
        "starts",
        duplicate_starts,
        f"aggregate({span_lengths}, 0L, (total, more) -> total + more)",
    )
    return let(
        "windows",
        ngram_hashes,
        f"if(size(array_distinct(windows)) = size(windows), 0L, {covered_count})",
    )


def measure(
    docs: DataFrame, words_by_lang: dict[str, list[str]], num_bins: int
) -> DataFrame:
    """Compute each row's base metrics and two histograms: ``chars`` counts characters by class, and ``uses`` counts
    each of the language's ``num_bins`` common words, with a final bin for all other words.
    """
    df = select_expressions(
        docs, doc_id="doc_id", lang="string(lang)", text="coalesce(string(text), '')"
    )
    map_entries = ", ".join(
        f"{literal(lang)}, {array_of(words)}" for lang, words in words_by_lang.items()
    )
    df = with_columns(
        df,
        tokens=split_words("text"),
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
        common=(
            f"coalesce(try_element_at(map({map_entries}), lang), array())"
            if words_by_lang
            else "array('')"
        ),
        length="length(text)",
    )
    df = with_columns(
        with_columns(df, rest="array_join(tokens, '')"), space="length - length(rest)"
    )
    for name, characters in CHARACTER_CLASSES.items():
        df = with_columns(
            df, before="length(rest)", rest=remove_characters("rest", characters)
        )
        df = with_columns(df, **{name: "before - length(rest)"})
    cases = (str.lower, str.capitalize, str.upper)
    is_common = is_in(
        "word",
        sorted(
            {
                case(word)
                for words in words_by_lang.values()
                for word in words
                for case in cases
            }
        ),
    )
    rank = "int(array_position(common, lower(word)))"
    ranks = f"array_remove(transform(filter(tokens, word -> {is_common}), word -> {rank}), 0)"
    df = with_columns(df, ranks=ranks, n_repeat_words=_count_repeated_words("tokens"))
    word_counts = [
        f"size(ranks) - size(array_remove(ranks, {rank}))"
        for rank in range(1, num_bins + 1)
    ]
    return select_expressions(
        df,
        doc_id="doc_id",
        lang="lang",
        n_chars="bigint(length)",
        n_words="bigint(size(tokens))",
        word_chars="bigint(length - space)",
        n_symbols="bigint(symbol)",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words="n_repeat_words",
        chars=f"array(space, {', '.join(CHARACTER_CLASSES)}, length(rest))",
        uses=f"array({', '.join([*word_counts, 'size(tokens) - size(ranks)'])})",
    )


def jensen_shannon(counts: str, total: str, reference: str) -> str:
    """Build SQL for the distance between ``counts``, with a positive ``total``, and the ``reference`` probabilities."""
    observed_prob = f"(count / {total})"
    terms = " + ".join(
        f"if({p} > 0, {p} * log2(2 * {p} / ({observed_prob} + share)), 0)"
        for p in (observed_prob, "share")
    )
    per_bin = f"zip_with({counts}, {reference}, (count, share) -> {terms})"
    divergence = f"aggregate({per_bin}, 0D, (sum, term) -> sum + term) / 2"
    return f"sqrt(least(greatest({divergence}, 0), 1))"


def _build_reference_distributions(
    metrics: DataFrame, rules: QualityRules
) -> DataFrame:
    def mean_distribution_sql(counts: str, total: str, num_bins: int) -> str:
        return f"array({', '.join(f'avg(try_divide({counts}[{index}], {total}))' for index in range(num_bins))})"

    means = (
        metrics.filter("n_words > 0")
        .groupBy("lang")
        .agg(
            *aliased_columns(
                docs="count(*)",
                usual_chars=mean_distribution_sql("chars", "n_chars", _CHARACTER_BINS),
                usual_uses=mean_distribution_sql(
                    "uses", "n_words", rules.common_words + 1
                ),
            )
        )
    )
    return store(
        means.filter(f"docs >= {rules.min_reference_docs}").drop("docs"), "references"
    )


def _apply_quality_rules(
    metrics: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    def distance_sql(counts: str, total: str, reference: str, min_total: int) -> str:
        return f"if({total} >= {max(min_total, 1)} AND {reference} IS NOT NULL, {jensen_shannon(counts, total, reference)}, NULL)"

    def threshold_sql(max_distance: float, degrees_of_freedom: int, total: str) -> str:
        # A sample of n items diverges from its own distribution by (bins - 1) / (8 n ln 2) bits on average.
        noise_margin = rules.chance_margin * degrees_of_freedom / (8 * math.log(2))
        return f"sqrt({literal(max_distance**2)} + try_divide({literal(noise_margin)}, {total}))"

    distances = with_columns(
        join_lookup(metrics, references, ["lang"], nulls_match=True),
        char_distance=distance_sql(
            "chars", "n_chars", "usual_chars", rules.min_chars_to_compare
        ),
        word_distance=distance_sql(
            "uses", "n_words", "usual_uses", rules.min_words_to_compare
        ),
    )
    reason = f"""CASE
        WHEN n_words < {rules.min_words} THEN 'too_short'
        WHEN base_failed THEN 'repetitive'
        WHEN char_distance > {threshold_sql(rules.max_char_distance, _CHARACTER_BINS - 1, "n_chars")} THEN 'odd_characters'
        WHEN word_distance > {threshold_sql(rules.max_word_distance, rules.common_words, "n_words")} THEN 'odd_words'
    END"""
    return with_columns(with_columns(distances, reason=reason), kept="reason IS NULL")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality rules to each row of ``doc_id``, ``text`` and ``lang``; other columns are ignored.

    Returns ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` (words in repeated 5-grams), ``base_failed``, ``kept``, the first
    rejection ``reason``, and both distances (null if the text is too short or its language has no reference).

    Null text is treated as empty and fails as too short. Duplicate rows are each counted and evaluated. Rows with no
    language form a group without common words, so only their characters are compared. Values at a threshold pass.
    """
    raw_metrics = measure(
        docs, common_words(docs, rules.common_words), rules.common_words
    )
    fails_base_rules = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics = with_columns(
        store(raw_metrics, "quality_measures"), base_failed=fails_base_rules
    )
    first_pass = _apply_quality_rules(
        metrics,
        _build_reference_distributions(metrics.filter("NOT base_failed"), rules),
        rules,
    )
    second_pass = _apply_quality_rules(
        metrics, _build_reference_distributions(first_pass.filter("kept"), rules), rules
    )
    return second_pass.select(
        "doc_id",
        *BASE_MEASURES,
        "base_failed",
        "kept",
        "reason",
        "char_distance",
        "word_distance",
    )
