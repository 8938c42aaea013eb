"""Tests for the interpolated n-gram model against a dictionary-based reference implementation."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from farelane.llm.language_model import score_texts
from farelane.llm.ngram_blocks import get_bucket_weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    words,
)

ROWS = [
    *enumerate(
        [
            *(generate_text(seed, 60) for seed in range(30)),
            *(
                replace_random_words(generate_text(seed, 60), 6, 1)
                for seed in range(20)
            ),
        ]
    ),
    *enumerate([*EDGE_CASE_TEXTS, generate_text(99, 6000), "same " * 500], 50),
    (1, generate_text(1, 60)),
    (None, "No id"),
]


def trains(doc_id):
    return doc_id is not None and doc_id % 7 != 2


def extract_ngrams(text):
    tokens = [
        None,
        None,
        *(
            re.sub("[A-Z]", lambda match: match[0].lower(), word)
            for word in words(text)
        ),
        "",
    ]
    return [
        ((), (tokens[i - 1],), (tokens[i - 2], tokens[i - 1]), tokens[i])
        for i in range(2, len(tokens))
    ]


def count(texts):
    ngram_counts = Counter()
    context_counts = Counter()
    for *histories, token in (
        ngram for text in texts for ngram in extract_ngrams(text)
    ):
        context_counts.update(histories)
        ngram_counts.update((history, token) for history in histories)
    return ngram_counts, context_counts


GRAMS, CONTEXTS = count(text for doc_id, text in ROWS if trains(doc_id))
VOCAB_SIZE = sum(not history for history, _ in GRAMS)


def estimate_token_probabilities(text, held_out_texts=()):
    """Yield each token's weight bucket and its uniform, unigram, bigram and trigram probabilities."""
    held_out_ngrams, held_out_contexts = count(held_out_texts)
    for *histories, token in extract_ngrams(text):
        context_counts = [
            CONTEXTS[history] - held_out_contexts[history] for history in histories
        ]
        ngram_counts = [
            GRAMS[history, token] - held_out_ngrams[history, token]
            for history in histories
        ]
        probs = [
            1 / (VOCAB_SIZE + 1),
            *(
                freq / max(total, 1)
                for freq, total in zip(ngram_counts, context_counts, strict=True)
            ),
        ]
        yield context_counts[1].bit_length() * 64 + context_counts[
            2
        ].bit_length(), np.array(probs)


@pytest.fixture(scope="module")
def scored(spark):
    docs_df = create_documents_df(spark, ROWS, ["block", "trains", "score"])
    return score_texts(docs_df, "doc_id % 7 != 2", block_bytes=4000)


def test_scores_match_reference_implementation(scored):
    assert (scored.train_tokens, scored.train_types) == (CONTEXTS[()], VOCAB_SIZE)
    rows, texts = scored.scores.collect(), dict(ROWS)
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    for row in rows:
        unigram_counts = [
            GRAMS[(), ngram[-1]] for ngram in extract_ngrams(texts[row.doc_id])
        ]
        interpolated = [
            get_bucket_weights(bucket, scored.weights, 3) @ probs
            for bucket, probs in estimate_token_probabilities(texts[row.doc_id])
        ]
        assert (row.trains, row.n_tokens, row.n_known) == (
            trains(row.doc_id),
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
        )
        assert row.base_score == approx(
            sum(
                math.log10((freq + 1) / (CONTEXTS[()] + VOCAB_SIZE + 1))
                for freq in unigram_counts
            )
        )
        assert row.score == approx(np.log10(interpolated).sum())


def test_pooled_em_log_likelihood_is_close_to_per_token_em(scored):
    held_out = defaultdict(list)
    for text in (text for doc_id, text in ROWS if trains(doc_id)):
        for bucket, probs in estimate_token_probabilities(text, [text]):
            held_out[bucket].append(probs)
    assert set(scored.weights) == set(held_out)
    actual = expected = 0
    for bucket, probs in (
        (bucket, np.array(probs)) for bucket, probs in held_out.items()
    ):
        weights = get_bucket_weights(bucket, {-1: []}, 3)
        prior = weights > 0
        for _ in range(500):
            soft_counts = prior + (probs * weights / (probs @ weights)[:, None]).sum(
                axis=0
            )
            weights = soft_counts / soft_counts.sum()
        actual = actual + np.log(probs @ scored.weights[bucket]).sum()
        expected = expected + np.log(probs @ weights).sum()
    assert actual == approx(expected, rel=1e-4)


@pytest.mark.parametrize("context", ["", "same same", "ka", "never seen", "never ka"])
def test_next_token_probabilities_sum_to_one(scored, context):
    total = 0
    for token in [*(token for history, token in GRAMS if not history), "unknown"]:
        bucket, probs = list(estimate_token_probabilities(f"{context} {token}"))[
            len(words(context))
        ]
        total += get_bucket_weights(bucket, scored.weights, 3) @ probs
    assert total == approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_texts(scored):
    model_score, baseline_score = (
        scored.scores.filter("NOT trains AND doc_id < 50")
        .selectExpr("sum(score)", "sum(base_score)")
        .first()
    )
    assert model_score > baseline_score


def test_handles_empty_training_set_and_empty_input(spark):
    assert score_texts(
        create_documents_df(spark, [(1, "a b")]), "false", order=2
    ).scores.collect() == [(1, False, 3, 0, 0, 0)]
    assert score_texts(create_documents_df(spark, []), order=1).scores.collect() == []
