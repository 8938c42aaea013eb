"""A SentencePiece BPE model and the executor-side code for encoding and decoding with it.

Encoding does not use a priority queue of merges. A piece sequence is the encoding of its text if and only if every
adjacent pair is *compatible*: encoding the pair on its own yields the same two pieces. Each prefix of a text thus has
one possible last piece: the one that ends there and is compatible with the last piece of the preceding prefix. An
Aho-Corasick automaton finds the pieces ending at each position, a single pass fills the last-piece table, and
the ids are recovered by backtracking (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
import re
import struct
from array import array
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm import batches

batches.register_pickle_by_value(__name__)

SPACE_MARK = "▁"

# Enum values for the piece types and the model type, as defined by the model file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE = 2

_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_LENGTH = 64
_IDS_PER_BLOCK = 2**20


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and types indexed by id, plus the settings that affect encoding. Missing special ids are -1."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    start_id: int = 1
    end_id: int = 2
    adds_leading_space: bool = True
    squeezes_spaces: bool = False
    unknown_text: str = " ⁇ "

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse the bytes of a ``.model`` file. Raise ``ValueError`` if this encoder cannot match the model exactly."""
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        kinds = tuple(piece.get(3, NORMAL) for piece in pieces)
        unsupported = {
            "is not of the merge (BPE) type": trainer.get(3) != _BPE,
            "rewrites characters": normalizer.get(2) or denormalizer.get(2),
            "does not mark spaces at the start of words": trainer.get(24)
            or not normalizer.get(5, 1),
            "has user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(kinds),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"the model {' and '.join(reasons)}")
        start_id, end_id = (
            trainer.get(field_number, default)
            for field_number, default in ((41, 1), (42, 2))
        )
        return cls(
            pieces=tuple(piece[1].decode() for piece in pieces),
            scores=tuple(
                struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces
            ),
            kinds=kinds,
            start_id=start_id if start_id < len(pieces) else -1,
            end_id=end_id if end_id < len(pieces) else -1,
            adds_leading_space=bool(normalizer.get(3, 1)),
            squeezes_spaces=bool(normalizer.get(4, 1)),
            unknown_text=trainer[44].decode() if 44 in trainer else cls.unknown_text,
        )


def _read_varint(content: bytes, at: int) -> tuple[int, int]:
    stop = next(index for index in range(at, len(content)) if content[index] < 0x80) + 1
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(content[at:stop])), stop


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


class _BoundedCache(dict):
    """A memoization cache that skips long keys and evicts all entries when full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


def _word_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits where no piece can span: before spaces and trailing punctuation."""
    char_bigrams = {pair for piece in pieces for pair in pairwise(piece)}
    if any(second == SPACE_MARK != first for first, second in char_bigrams):
        return re.compile(".+", re.DOTALL)
    word_chars = {"e"}
    while (
        new_chars := {second for first, second in char_bigrams if first in word_chars}
        - word_chars
    ):
        word_chars |= new_chars
    char_class = re.escape("".join(sorted(word_chars)))
    return re.compile(f" *[^ {char_class}]*[{char_class}]*")


class Encoder:
    """Encodes text as token ids, using bounded caches for words and piece pairs."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        vocabulary = list(enumerate(zip(model.pieces, model.kinds, strict=True)))
        self._ids = {
            piece: piece_id for piece_id, (piece, kind) in vocabulary if kind == NORMAL
        }
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece_id, (piece, kind) in vocabulary
            if kind == BYTE
        }
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._matches = (
            self._automaton.iter if len(self._automaton) else lambda word: ()
        )
        self._words = _word_pattern(self._ids).findall
        self._compatible, self._remembered = _BoundedCache(
            self._survives_merging
        ), _BoundedCache(self._word_ids)

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE merging (highest score first, leftmost on ties) rebuilds the pair from its characters."""
        symbols = list("".join(pair))
        get_score = self._scores.get
        scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            del scores[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(scores))):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols == [piece for piece in pair if piece]

    def last_pieces(self, word: str) -> list[str]:
        """Return the last piece of each prefix's encoding, indexed by prefix length and defaulting to one character."""
        last_piece = ["", *word]
        resolved_end = -1
        compatible = self._compatible
        for end, piece in self._matches(word):
            if (
                end != resolved_end
                and compatible[last_piece[end + 1 - len(piece)], piece]
            ):
                last_piece[end + 1], resolved_end = piece, end
        return last_piece

    def _word_ids(self, word: str) -> bytes:
        last_piece = self.last_pieces(word.replace(" ", SPACE_MARK))
        reversed_ids = array("i")
        length = len(word)
        while length:
            piece = last_piece[length]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            elif self._byte_ids:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
            elif reversed_ids[-1:] != (
                unknown := array("i", [self._model.kinds.index(UNKNOWN)])
            ):
                reversed_ids += unknown
            length -= len(piece)
        return reversed_ids[::-1].tobytes()

    def encode(self, text: str) -> bytes:
        """Return the token ids of a text as packed 32-bit integers."""
        if self._model.squeezes_spaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(f" {SPACE_MARK}")
        if text and self._model.adds_leading_space:
            text = " " + text
        return b"".join(
            map(
                self._remembered.__getitem__, self._words(text.replace(SPACE_MARK, " "))
            )
        )

    def forget(self) -> None:
        """Clear the word and pair caches, which reference cycles would otherwise retain until garbage collection."""
        self._remembered.clear()
        self._compatible.clear()


def encode_columns(
    model: PieceModel, columns: Iterable[pa.Array], before: list[int], after: list[int]
) -> Iterator[pa.Array]:
    """Encode each text, prepending the ``before`` ids and appending the ``after`` ids. Null is treated as empty."""
    encoder = Encoder(model)
    prefix = array("i", before).tobytes()
    suffix = array("i", after).tobytes()
    for texts in columns:
        for start, stop in batches.text_spans(texts):
            packed = [
                prefix + encoder.encode(text or "") + suffix
                for text in texts[start:stop].to_pylist()
            ]
            yield batches.to_list_array(
                np.frombuffer(b"".join(packed), np.int32),
                [len(ids) // 4 for ids in packed],
            )
    encoder.forget()


def _piece_to_bytes(model: PieceModel, piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: model.unknown_text}
        .get(kind, piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _count_dummy_prefix_spaces(model: PieceModel, ids: Iterable[int]) -> int:
    """Count the leading spaces in the decoded bytes that were added by the encoder."""
    num_spaces = 0
    for piece_id in ids if model.adds_leading_space or model.squeezes_spaces else ():
        if model.kinds[piece_id] != CONTROL:
            num_spaces += model.kinds[piece_id] == NORMAL and model.pieces[
                piece_id
            ].startswith(SPACE_MARK)
            if not (model.squeezes_spaces and model.pieces[piece_id] == SPACE_MARK):
                break
    return num_spaces


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


def decode_columns(
    model: PieceModel, columns: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    """Decode each id list to text. A null list yields null; null or out-of-range ids map to the unknown id."""
    piece_bytes = [
        _piece_to_bytes(model, *entry)
        for entry in zip(model.pieces, model.kinds, strict=True)
    ]
    is_control = np.equal(model.kinds, CONTROL)
    is_continuation = np.array(
        [b"\x80" <= surface < b"\xc0" for surface in piece_bytes]
    )
    surfaces = pa.array([*piece_bytes, b"\xff"], pa.binary())
    for column in columns:
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        for start, stop in batches.spans(sizes + 1, _IDS_PER_BLOCK):
            rows = column[start:stop]
            ids = rows.flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(piece_bytes)), ids, model.kinds.index(UNKNOWN)
            )
            # A control id emits no text but ends a UTF-8 sequence, so a continuation byte right after it is invalid.
            chunks = surfaces.take(
                np.where(
                    np.roll(is_control[ids], 1) & is_continuation[ids],
                    len(piece_bytes),
                    ids,
                )
            )
            joined = pc.binary_join(
                batches.to_list_array(chunks, sizes[start:stop]), b""
            ).to_pylist()
            ids_by_row = np.split(ids, np.cumsum(sizes[start : stop - 1]))
            texts = [
                _decode_utf8(raw[_count_dummy_prefix_spaces(model, row_ids) :])
                for raw, row_ids in zip(joined, ids_by_row, strict=True)
            ]
            yield pa.array(texts, pa.string(), mask=rows.is_null().to_numpy(False))
