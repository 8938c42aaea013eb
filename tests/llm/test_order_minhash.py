"""Tests for Order MinHash fingerprints against a reference implementation, and for their sensitivity to edits."""

import random
import struct
from collections import Counter

import xxhash

from farelane.llm.order_minhash import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    words,
)


def spark_hash(*values):
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state


def fingerprint(tokens, settings):
    pack_int32 = struct.Struct("<i").pack
    pack_uint64 = struct.Struct("<Q").pack
    offsets = range(max(len(tokens) - settings.k + 1, 1))
    kmers = [
        pack_uint64(
            spark_hash(
                pack_int32(settings.seed), *map(str.encode, tokens[i : i + settings.k])
            )
        )
        for i in offsets
    ]
    occurrences, hashes, parts = Counter(), [], []
    for kmer in kmers:
        occurrences[kmer] += 1
        hashes.append(spark_hash(kmer, pack_int32(occurrences[kmer])) >> 32)
    for part in range(settings.parts):
        ranked_offsets = sorted(
            offsets, key=lambda i: (hashes[i] - 2**32 * part // settings.parts) % 2**32
        )
        selected_offsets = sorted((ranked_offsets * settings.picks)[: settings.picks])
        parts.append(
            f"{spark_hash(pack_int32(part), *(kmers[i] for i in selected_offsets)) >> 32:08X}"
        )
    return "".join(parts)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b " * 40,
        generate_text(1, 300),
        generate_text(2, 20_000),
    ]
    docs_df = create_documents_df(
        spark, [(None, text) for text in texts], ["fingerprint", "ring", "kmers", "at"]
    )
    char_settings = OrderMinHash(k=3, picks=3, parts=5, unit="(?s).", seed=7)
    for settings, tokenize in (
        (OrderMinHash(), words),
        (char_settings, lambda text: list(text or "")),
    ):
        rows = with_fingerprints(docs_df, settings).collect()
        assert [row.fingerprint for row in rows] == [
            fingerprint(tokenize(text), settings) for text in texts
        ]


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    text = generate_text(1, 2000)
    settings = OrderMinHash(k=1, parts=512)
    shuffled = " ".join(random.Random(0).sample(text.split(), 2000))
    variants = [
        text,
        replace_random_words(text, 100, 1),
        replace_random_words(text, 600, 1),
        generate_text(1, 2000, "лю"),
        shuffled,
        f"{text} {text}",
    ]
    pairs_df = with_fingerprints(
        create_documents_df(spark, enumerate(variants)), settings
    ).selectExpr("*", f"'{fingerprint(words(text), settings)}' AS original")
    identical, lightly_edited, heavily_edited, unrelated, reordered, repeated = (
        row[0]
        for row in pairs_df.selectExpr(
            fingerprint_similarity("fingerprint", "original")
        ).collect()
    )
    assert 1 == identical > lightly_edited > heavily_edited > unrelated == 0
    assert 0.4 < reordered < 0.65 and 0.15 < repeated < 0.35


def test_handles_empty_input_and_avoids_shuffles_and_python_udfs(spark):
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
    plan = get_physical_plan(
        with_fingerprints(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert "Exchange" not in plan and "Python" not in plan
