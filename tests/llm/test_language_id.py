"""Tests for the CRF against brute-force enumeration, and for the tagger on held-out and code-switched text."""

import itertools

import numpy as np
import pytest
from pytest import approx

from farelane.llm import crf
from farelane.llm.common_words import common_words
from farelane.llm.language_id import CrfSettings, LanguageTagger
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)

LABELLED_ROWS = [
    (seed, generate_text(seed, 80, lang), lang)
    for lang in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def tagger(spark):
    unusable_rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, None, "xx"),
        (2, "123", "xx"),
    ]
    docs_df = create_documents_df(
        spark, LABELLED_ROWS * 2 + unusable_rows, ["ticket", "word", "uses"]
    )
    return LanguageTagger.fit(
        docs_df,
        CrfSettings(
            sample_texts=45, sample_chars=300, lexicon_words=10, features=2**12
        ),
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for tokens in np.split(np.arange(len(scores)), np.cumsum(lengths[:-1])):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(tokens))
        ]
        weights = np.exp(
            [
                scores[tokens, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(
        np.exp(scores), np.arange(len(scores)), lengths, transitions
    )
    assert actual[0] == approx(marginals)
    assert actual[1] == approx(transition_counts)


def test_learned_weights_favor_self_transitions_and_matching_lexicons(tagger):
    assert tagger.model.languages == sorted(SYLLABLES)
    for weights in (tagger.model.transitions, tagger.model.lexicon_weights):
        assert weights.argmax(axis=1).tolist() == [0, 1, 2]


def test_predicts_held_out_language_from_text_only(spark, tagger):
    rows = [
        (None, generate_text(seed, seed % 20 + 3, lang), "wrong", lang)
        for lang in SYLLABLES
        for seed in range(100, 140)
    ]
    docs_df = create_documents_df(
        spark,
        [*rows, (1, generate_text(7, 60_000, "ör").upper(), None, "ör")],
        ["score", "spans"],
    )
    labelled_df = tagger.label(docs_df)
    assert all(
        row.lang_pred == row.source and 0.9 < row.score <= 1
        for row in labelled_df.collect()
    )
    assert get_physical_plan(labelled_df).count("Arguments: [tag_languages") == 1


def test_spans_locate_language_switches_at_exact_word(spark, tagger):
    text = f"{generate_text(200, 30)} 12 -- {generate_text(201, 10, 'лю')} {generate_text(202, 20, 'ör')}"
    (row,) = tagger.label(create_documents_df(spark, [(1, text)])).collect()
    assert row.spans == [("ka", 0, 29), ("лю", 32, 41), ("ör", 42, 61)]
    assert (row.lang_pred, row.score) == ("ka", approx(0.5, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, tagger):
    for row in tagger.label(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    ).collect():
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and row.spans
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_filters_out_texts_without_dominant_language(spark, tagger):
    mixed_text = " ".join(generate_text(300, 20, lang) for lang in SYLLABLES)
    docs_df = create_documents_df(
        spark,
        [
            (1, mixed_text),
            (2, "42"),
            (3, None),
            (4, generate_text(301, 20)),
            (4, generate_text(301, 20)),
        ],
        ["score"],
    )
    assert (
        tagger.keep_identified(docs_df).collect()
        == docs_df.filter("doc_id = 4").collect()
    )


def test_empty_training_set_predicts_undetermined(spark):
    untrained_tagger = LanguageTagger.fit(create_documents_df(spark, []))
    assert untrained_tagger.label(create_documents_df(spark, [(1, "words")])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
    assert untrained_tagger.label(create_documents_df(spark, [])).collect() == []


def test_common_words_excludes_ties_that_exceed_limit(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "A a a b b c d 1 1 1 1 e, e,", "x"),
            (2, "é É z", "y"),
            (3, "q q q", None),
        ],
    )
    assert common_words(docs_df, 3) == {"x": ["a", "b"], "y": ["é", "z"]}
