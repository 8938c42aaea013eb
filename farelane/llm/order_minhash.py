"""Order MinHash fingerprints (Marçais et al., 2019), built only from DataFrame functions.

A text is a sequence of k-mers, and each occurrence of a k-mer is a distinct item. Each of several hash functions
selects the few items with the smallest values. Their k-mers are hashed in text order to form one part of the
fingerprint. Two texts match on a part only if they contain those items in the same order, so the fraction of
matching parts decreases with edit distance, whereas plain MinHash ignores reordered and repeated passages.

Each item is hashed once onto a hash ring, and the i-th function is the distance from the i-th evenly spaced anchor.
A single sort then finds the minima for any number of hash functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from farelane.functions.sql import array_of, with_columns, literal
from farelane.llm.text import ascending_sequence, let, split_words

PART_DIGITS = 8

# An item packs a 32-bit hash (high bits) and its text position (low bits). Positions start at 1; anchors use 0.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1


def _pack_item(hash_expr: str, position: str) -> str:
    return (
        f"shiftleft(shiftrightunsigned({hash_expr}, 32), {_POSITION_BITS}) + {position}"
    )


def _unpack_position(item: str) -> str:
    return f"int({item} & {_POSITION_MASK})"


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash settings: ``parts`` hash functions, each selecting ``picks`` k-mers of ``k`` consecutive units.

    Units are words by default, or matches of the regular expression ``unit``: ``(?s).`` gives character k-mers.
    Fingerprints are comparable only if they were computed with the same settings.
    """

    k: int = 2
    picks: int = 2
    parts: int = 64
    unit: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.picks, self.parts) < 1:
            raise ValueError("k, picks and parts must be positive")

    def fingerprint(self, text: str) -> str:
        """Return SQL for the fingerprint of a whole text, with ``PART_DIGITS`` hexadecimal digits per part.

        Identical texts have identical fingerprints. A text with fewer than ``k`` units is a single k-mer, so null,
        empty and blank texts share a fingerprint. With fewer than ``picks`` k-mers, some are selected more than once.
        """
        units = (
            f"regexp_extract_all(coalesce({text}, ''), {literal(self.unit)}, 0)"
            if self.unit
            else split_words(text)
        )
        elements = ", ".join(f"get(units, at + {offset})" for offset in range(self.k))
        kmers = f"transform(sequence(0, greatest(size(units) - {self.k}, 0)), at -> xxhash64({self.seed}, {elements}))"
        return let(
            "kmers",
            let("units", units, kmers),
            let("ring", self._ring(), self._parts()),
        )

    def _ring(self) -> str:
        """Return SQL for the items of ``kmers``, sorted ascending by the hash of k-mer and occurrence number."""
        grouped = f"sort_array(transform(kmers, (kmer, at) -> {_pack_item('kmer', 'at + 1')}))"
        is_run_start = f"at = 0 OR shiftright(grouped[at] ^ grouped[at - 1], {_POSITION_BITS}) != 0"
        run_starts = f"filter(sequence(0, size(grouped) - 1), at -> {is_run_start})"
        runs = "transform(firsts, (first, run) -> sequence(1, coalesce(get(firsts, run + 1), size(grouped)) - first))"
        ring_item = _pack_item(
            f"xxhash64(kmers[{_unpack_position('item')} - 1], occurrence)",
            _unpack_position("item"),
        )
        occurrences = let("firsts", run_starts, f"flatten({runs})")
        items = f"zip_with(grouped, {occurrences}, (item, occurrence) -> coalesce({ring_item}, 0))"
        return let("grouped", grouped, f"sort_array({items})")

    def _parts(self) -> str:
        """Return SQL that hashes, in text order, the k-mers of the ``picks`` ring items following each anchor."""
        anchors = array_of(
            2**32 * part // self.parts << _POSITION_BITS for part in range(self.parts)
        )
        anchor_indices = f"filter(sequence(0, size(merged) - 1), at -> {_unpack_position('merged[at]')} = 0)"
        anchor_indices = let(
            "merged", f"sort_array(concat(ring, {anchors}))", anchor_indices
        )
        positions = ", ".join(
            _unpack_position(f"ring[(place - part + {i}) % size(ring)]")
            for i in range(self.picks)
        )
        part_hash = f"xxhash64(part, transform(sort_array(array({positions})), at -> kmers[at - 1]))"
        hex_digits = f"lpad(hex(shiftrightunsigned({part_hash}, {64 - 4 * PART_DIGITS})), {PART_DIGITS}, '0')"
        return f"array_join(transform({anchor_indices}, (place, part) -> {hex_digits}), '')"


def fingerprint_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction (0 to 1) of matching parts in two fingerprint columns; null if either is null."""
    substring_args = f"part * {PART_DIGITS} + 1, {PART_DIGITS}"
    num_parts = f"int(length({left}) / {PART_DIGITS})"
    is_match = f"substring(binary({left}), {substring_args}) = substring(binary({right}), {substring_args})"
    matching_parts = (
        f"filter({ascending_sequence(0, f'{num_parts} - 1')}, part -> {is_match})"
    )
    return f"if({right} IS NULL, NULL, try_divide(size({matching_parts}), {num_parts}))"


def with_fingerprints(
    docs: DataFrame, settings: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Does not trigger a shuffle."""
    return with_columns(docs, fingerprint=settings.fingerprint("text"))
