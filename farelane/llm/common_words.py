"""The most frequent words of each language, counted over all documents with DataFrame functions."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from farelane.functions.sql import with_columns, aliased_columns, select_expressions
from farelane.llm.scratch import ScratchDirectory
from farelane.llm.text import split_words
from farelane.operators.joins import join_lookup

MAX_WORD_LENGTH = 64

_FREQUENCY_BIN_EXPR = "int(32 * log2(uses))"


def common_words(docs: DataFrame, limit: int) -> dict[str, list[str]]:
    """Return up to ``limit`` lowercased words from ``text`` per non-null ``lang``, in descending order of frequency.

    Words must be alphabetic and at most ``MAX_WORD_LENGTH`` characters long. Counts are binned on a log scale in
    steps of about 2%, and a bin that would exceed the limit is dropped entirely. This avoids tie-breaking at the
    cutoff and sorting a language's full vocabulary.
    """
    lowercased = select_expressions(
        docs.filter("lang IS NOT NULL"), lang="string(lang)", text="lower(text)"
    )
    tokens = select_expressions(
        lowercased, lang="lang", word=f"explode({split_words('text')})"
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        word_counts = scratch.store(
            tokens.groupBy("lang", "word").agg(*aliased_columns(uses="count(*)")),
            "word_counts",
        )
        word_counts = with_columns(
            word_counts.filter(
                rf"word RLIKE r'^[\p{{L}}\p{{M}}]{{1,{MAX_WORD_LENGTH}}}\z'"
            ),
            grade=_FREQUENCY_BIN_EXPR,
        )
        bin_counts = word_counts.groupBy("lang", "grade").count()
        bin_counts = with_columns(
            bin_counts, so_far="sum(count) OVER (PARTITION BY lang ORDER BY grade DESC)"
        )
        cutoffs = (
            bin_counts.filter(f"so_far <= {int(limit)}")
            .groupBy("lang")
            .agg(*aliased_columns(lowest="min(grade)"))
        )
        top_words = (
            join_lookup(word_counts, scratch.store(cutoffs, "cuts"), ["lang"], "inner")
            .filter("grade >= lowest")
            .collect()
        )
    words_by_lang = defaultdict(list)
    for row in sorted(top_words, key=lambda row: (row.lang, -row.uses, row.word)):
        words_by_lang[row.lang].append(row.word)
    return dict(words_by_lang)
