"""Test the similarity join against a brute-force comparison of all document pairs."""

import itertools
import random

import pytest
from pytest import approx

from farelane.llm.chosen_path import (
    ChosenPathSettings,
    similar_pairs,
    similarity_classes,
)
from farelane.llm.components import connected_components
from farelane.llm.scratch import ScratchDirectory
from farelane.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    words,
)

# Bucket and tile limits are low enough that the groups in the test data exceed them.
SMALL_LIMITS_CONFIG = ChosenPathSettings(
    small_bucket=4, tile_texts=16, depth=3, recall=0.99999
)

NUMBERED_TOKENS = [f"n{i}" for i in range(400)]
TEXTS = [
    *(
        replace_random_words(generate_text(seed // 3, 120), seed % 3 * 2, seed)
        for seed in range(90)
    ),
    *(
        replace_random_words(generate_text(100, 150), seed % 3 + 1, seed)
        for seed in range(70)
    ),
    *(
        f"{generate_text(101, 100)} {generate_text(seed, 10 + seed % 30)}"
        for seed in range(200, 260)
    ),
    *(" ".join(NUMBERED_TOKENS[start : start + 94]) for start in range(0, 300, 10)),
    *[generate_text(102, 40), generate_text(102, 40).replace(" ", "\n")] * 10,
    *EDGE_CASE_TEXTS * 2,
    *(
        replace_random_words(generate_text(103, 30_000), num_replacements, 1)
        for num_replacements in (0, 200)
    ),
]
ROWS = list(
    zip(random.Random(0).sample(range(-500, 500), len(TEXTS)), TEXTS, strict=True)
)


def get_shingles(text):
    tokens = words(text)
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_similar_pairs(rows):
    shingle_sets = sorted(
        (doc_id, get_shingles(text)) for doc_id, text in rows if words(text)
    )
    pairs = itertools.combinations(shingle_sets, 2)
    overlaps = (
        (low, high, len(left & right), len(left) + len(right))
        for (low, left), (high, right) in pairs
    )
    return {
        (low, high): overlap / (total - overlap)
        for low, high, overlap, total in overlaps
        if 5 * overlap >= 4 * (total - overlap)
    }


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def map_exact_duplicates(rows):
    canonical_ids = {}
    return {
        doc_id: canonical_ids.setdefault(tuple(words(text)) or doc_id, doc_id)
        for doc_id, text in sorted(rows)
    }


def test_classes_and_link_counts_match_brute_force(spark):
    pairs = find_similar_pairs(ROWS)
    text_ids = map_exact_duplicates(ROWS)
    class_ids = find_connected_components(text_ids, pairs)
    expected = [
        (
            doc_id,
            class_ids[doc_id],
            sum(doc_id in pair for pair in pairs),
            text_ids[doc_id],
        )
        for doc_id, _ in [*ROWS, ROWS[0]]
    ]
    docs_df = create_documents_df(
        spark, [*ROWS, ROWS[0], (None, TEXTS[0])], ["id", "digest", "class_id"]
    )
    assert sort_rows(
        similarity_classes(docs_df, SMALL_LIMITS_CONFIG).collect()
    ) == sort_rows([*expected, (None, None, 0, None)])


def test_finds_pairs_at_threshold_with_expected_recall(spark):
    rows = [
        (doc_id, " ".join(f"p{doc_id // 2}w{i + doc_id % 2}" for i in range(13)))
        for doc_id in range(3000)
    ]
    pairs = similar_pairs(
        create_documents_df(spark, rows), ChosenPathSettings(recall=0.9, depth=1)
    ).collect()
    assert all(
        (row.high - row.low, row.low % 2, row.jaccard) == (1, 0, 0.8) for row in pairs
    )
    assert len(set(pairs)) == len(pairs)
    assert len(pairs) / 1500 == approx(
        ChosenPathSettings(recall=0.9, depth=1).recall_after(2), abs=0.02
    )


def test_higher_recall_requires_more_runs():
    assert ChosenPathSettings(recall=0.9).runs < ChosenPathSettings().runs
    assert (
        ChosenPathSettings().recall_after(ChosenPathSettings().runs - 1)
        < 0.999
        <= ChosenPathSettings().recall_after(ChosenPathSettings().runs)
    )


@pytest.mark.parametrize("wrong", [{"threshold": 0}, {"recall": 1}, {"width": 0}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ChosenPathSettings(**wrong)


def test_connected_components_of_long_chain_and_star_with_max_id_hub(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(chain)] + [
        (999, leaf) for leaf in range(100, 200)
    ]
    with ScratchDirectory(spark) as scratch:
        actual = dict(
            connected_components(
                create_local_df(spark, edges, "high bigint, low bigint"), scratch
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in find_connected_components(
            {*itertools.chain(*edges)}, edges
        ).items()
        if node != root
    }
