"""Word- and document-level language identification, including code-switched text. See ``crf`` for the model.

Labels are only available per document, so the CRF learns its transitions from synthetic code-switched sequences.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelane.functions.sql import with_columns, aliased_columns, select_expressions
from farelane.llm import crf
from farelane.llm.common_words import common_words
from farelane.llm.scratch import ScratchDirectory
from farelane.operators.joins import join_lookup

TAG_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, first_word int, last_word int>>"

_MIN_STEPS_IN_CHARACTERS = 2**20
_MAX_EPOCHS = 50


@dataclass(frozen=True)
class CrfSettings:
    """Hyperparameters for CRF training.

    The weights are fitted on a sample of at most ``sample_texts`` distinct texts, split evenly across languages
    (at least one each), using an excerpt of at most ``sample_chars`` characters per text. Small samples are trained
    for more than ``epochs`` epochs. The lexicons contain each language's ``lexicon_words`` most frequent words,
    counted over all labelled texts. ``features`` is the number of hashed weights per language.
    """

    sample_texts: int = 2000
    sample_chars: int = 600
    lexicon_words: int = 2000
    features: int = 2**18
    epochs: int = 3
    seed: int = 0


class LanguageTagger:
    """Tags text with a fitted CRF, broadcast once. Model size is bounded by the settings and number of languages."""

    def __init__(self, spark: SparkSession, model: crf.Crf) -> None:
        self.model = model
        self._shared = spark.sparkContext.broadcast(model)

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: CrfSettings = CrfSettings()
    ) -> LanguageTagger:
        """Train on the ``text`` and ``lang`` columns only, ignoring rows with a null ``lang`` or no letters."""
        labelled = select_expressions(docs, lang="string(lang)", text="string(text)")
        labelled = labelled.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
        sample = _sample_training_texts(labelled, settings)
        texts = [row.excerpt for row in sample]
        langs = [row.lang for row in sample]
        min_epochs = math.ceil(_MIN_STEPS_IN_CHARACTERS / max(sum(map(len, texts)), 1))
        lexicons = common_words(labelled, settings.lexicon_words)
        epochs = max(settings.epochs, min(min_epochs, _MAX_EPOCHS))
        return cls(
            docs.sparkSession,
            crf.fit(texts, langs, lexicons, epochs, settings.features, settings.seed),
        )

    def tag(self, text: Column | str) -> Column:
        """Return a struct column of language predictions, computed from the full text only and without a shuffle.

        ``lang_pred`` is the language with the highest expected word count, with ties broken by name, and ``score`` is
        its share of the words. ``spans`` lists the single-language spans by zero-based word index. Words without
        letters are not labelled. Text that is null or has no letters is tagged ``und`` with score 0 and no spans,
        as is all text if the training set was empty.
        """
        broadcast_model = self._shared

        @F.arrow_udf(TAG_SCHEMA)
        def tag_languages(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return crf.tag_columns(broadcast_model.value, texts)

        return tag_languages(
            (F.col(text) if isinstance(text, str) else text).cast("string")
        )

    def label(self, docs: DataFrame) -> DataFrame:
        """Add the three ``tag`` fields to every row, including duplicates, overwriting columns of the same name."""
        prediction = self.tag("text")
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "spans")}
        )

    def keep_identified(self, docs: DataFrame, min_share: float = 0.5) -> DataFrame:
        """Return the rows, unchanged, whose predicted language accounts for at least ``min_share`` of the words."""
        if not 0 < min_share <= 1:
            raise ValueError(
                f"min_share must be above 0 and at most 1, not {min_share}"
            )
        return docs.filter(self.tag("text").score >= min_share)


def _sample_training_texts(labelled: DataFrame, settings: CrfSettings) -> list[Row]:
    """Collect a sample of excerpts, stratified by language, from the texts with the lowest seeded hashes."""
    hashed = with_columns(
        labelled, ticket=f"shiftrightunsigned(xxhash64({int(settings.seed)}, text), 11)"
    )
    with ScratchDirectory(labelled.sparkSession) as scratch:
        text_counts = hashed.groupBy("lang").agg(
            *aliased_columns(texts="approx_count_distinct(ticket)")
        )
        text_counts, num_languages = scratch.store_counted(text_counts, "languages")
        quota = max(settings.sample_texts // max(num_languages, 1), 1)
        candidates = join_lookup(hashed, text_counts, ["lang"], "inner").filter(
            f"ticket / {2**53} * texts < {2 * quota + 20}"
        )
        random_start = (
            f"1 + int(ticket % greatest(length(text) - {settings.sample_chars} + 1, 1))"
        )
        random_excerpt = f"substring(text, {random_start}, {settings.sample_chars})"
        fallback_excerpt = (
            rf"substring(text, regexp_instr(text, r'\p{{L}}'), {settings.sample_chars})"
        )
        excerpt = rf"if({random_excerpt} RLIKE r'\p{{L}}', {random_excerpt}, {fallback_excerpt})"
        rows = sorted(
            select_expressions(
                candidates, lang="lang", ticket="ticket", excerpt=excerpt
            )
            .distinct()
            .collect()
        )
    return [
        row
        for _, group in itertools.groupby(rows, lambda row: row.lang)
        for row in itertools.islice(group, quota)
    ]
