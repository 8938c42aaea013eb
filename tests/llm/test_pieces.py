"""Tests for the prefix-table encoder and the decoder against SentencePiece and a naive BPE implementation."""

import os
import random
from array import array
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import piece_model
from farelane.llm.piece_model import NORMAL, UNKNOWN, Encoder, PieceModel
from farelane.llm.pieces import DEFAULT_MODEL, PieceCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        " " * 15,
        "▁",
        "\n",
        "the",
        "in",
        "g",
        "=",
        "----",
        "a",
        "é",
        "<s>",
        "0",
    ]
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.parse(model_file.read_bytes())


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@settings(max_examples=400, deadline=None)
@given(st.lists(FRAGMENTS | st.text(max_size=3), max_size=20).map("".join))
def test_encode_matches_sentencepiece_for_arbitrary_text(library, encoder, text):
    assert array("i", encoder.encode(text)).tolist() == library.encode(text)


def test_encode_matches_sentencepiece_for_all_pieces_and_repeated_spaces(
    library, model, encoder
):
    texts = [
        *model.pieces,
        *(
            f"a{' ' * length}{suffix}"
            for length in range(70)
            for suffix in ("", "b", "\n")
        ),
    ]
    assert [
        array("i", encoder.encode(text)).tolist() for text in texts
    ] == library.encode(texts, num_threads=1)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab▁", min_size=2, max_size=4), st.integers(-3, 0)),
    st.text("ab ", max_size=25),
)
def test_encode_matches_naive_bpe_for_tied_scores_and_cross_word_pieces(merges, text):
    scores = {"a": 0, "b": 0, "▁": 0, **merges}
    piece_types = (UNKNOWN, *[NORMAL] * len(scores))
    tiny_model = PieceModel(
        ("<unk>", *scores), (0, *scores.values()), piece_types, adds_leading_space=False
    )
    symbols = list(text.replace(" ", "▁"))
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
    assert [
        tiny_model.pieces[token_id]
        for token_id in array("i", Encoder(tiny_model).encode(text))
    ] == symbols


def test_extra_whitespace_removal_matches_sentencepiece(model_file):
    model_proto = model_file.read_bytes().replace(
        b"identity\x12\x00\x18\x01 \x00", b"identity\x12\x00\x18\x01 \x01"
    )
    patched_model = PieceModel.parse(model_proto)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    encoder = Encoder(patched_model)
    texts = ["  a   b  ", "   ", "▁ ▁a ▁", "a\n  b"]
    assert patched_model.squeezes_spaces
    assert [
        array("i", encoder.encode(text)).tolist() for text in texts
    ] == processor.encode(texts)
    (decoded,) = piece_model.decode_columns(
        patched_model, [pa.array(processor.encode(texts))]
    )
    assert decoded.to_pylist() == [
        processor.decode(ids) for ids in processor.encode(texts)
    ]


def test_decode_matches_sentencepiece_for_random_ids(library, model):
    rng = random.Random(0)
    candidate_ids = [*range(276), *[1, 2, 28705, 229, 204, 153] * 40]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(5000)]
    (decoded,) = piece_model.decode_columns(
        model, [pa.array(sequences, pa.list_(pa.int32()))]
    )
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


def test_round_trips_edge_case_long_and_duplicate_rows(spark, library, model_file):
    codec = PieceCodec.load(spark, model_file.as_uri())
    docs_df = create_documents_df(
        spark,
        [
            (None, text)
            for text in (
                *EDGE_CASE_TEXTS * 2,
                generate_text(1, 50_000, "ör"),
                "ab" * 40_000,
            )
        ],
        ["ids"],
    )
    encoded_df = docs_df.withColumn(
        "ids", codec.encode("text", add_start=True, add_end=True)
    )
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert (row.ids, row.decoded) == (
            library.encode(row.text or "", add_bos=True, add_eos=True),
            row.text or "",
        )
    edge_case_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(-1, NULL, 32000))) AS ids"
    )
    assert edge_case_ids_df.select(codec.decode("ids")).collect() == [
        (None,),
        ("",),
        (" ⁇ " * 3,),
    ]
    assert create_documents_df(spark, []).select(codec.encode("text")).collect() == []


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="merge"):
        PieceModel.parse(b"")
