"""Executor-side similarity join code: word shingling, MinHash sketches, and exact Jaccard comparison of tiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farelane.llm import batches

batches.register_pickle_by_value(__name__)

SKETCH_TOKENS = 128
TOKEN_BYTES = 4

SKETCH_SCHEMA = (
    "doc_id bigint, digest binary, tokens binary, low_bits bigint, high_bits bigint"
)
SET_SCHEMA = "doc_id bigint, digest binary, shingles array<bigint>"
PAIR_SCHEMA = "low bigint, high bigint, jaccard double"
LINK_COUNT_SCHEMA = "id bigint, links bigint, least bigint"

_SALTS = batches.mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64))
_SHINGLES_PER_STEP = 2**16
_CELLS_PER_STEP = 2**22


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened ``width``-word shingle hashes and the count per text. Short texts are padded to one shingle."""
    words = batches.split_words(texts)
    hashes = batches.hash_strings(words.spellings)[words.ids]
    padded = np.insert(
        hashes,
        np.repeat(np.cumsum(words.per_text), np.maximum(width - words.per_text, 0)),
        0,
    )
    sizes = np.maximum(words.per_text, width) - width + 1
    shingles = padded
    for offset in range(1, width):
        shingles = batches.extend_hash(shingles[:-1], padded[offset:])
    return (
        shingles[np.arange(sizes.sum()) + batches.parent_indices(sizes) * (width - 1)],
        sizes,
    )


def _digests(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(hashes)
        for hashes in np.split(shingles, np.cumsum(sizes[:-1]))
    ]


def _min_hashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each text's MinHash signature using ``SKETCH_TOKENS`` permutations of the 32-bit integers."""
    hashes32 = shingles.astype(np.uint32)
    offsets = batches.offsets(sizes)
    signatures = np.empty((len(sizes), SKETCH_TOKENS), np.uint32)
    for start, stop in batches.spans(sizes, _SHINGLES_PER_STEP):
        chunk = hashes32[offsets[start] : offsets[stop]]
        chunk_offsets = offsets[start:stop] - offsets[start]
        for column, multiplier in enumerate(_SALTS.astype(np.uint32) | 1):
            signatures[start:stop, column] = np.minimum.reduceat(
                chunk * multiplier, chunk_offsets
            )
    return signatures


def sketch_texts(
    rows: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's word digest, MinHash signature, and a bit sketch with one bit per signature value."""
    for block in batches.text_blocks(rows):
        shingles, sizes = _hash_shingles(block["text"], width)
        signatures = _min_hashes(shingles, sizes)
        bits = np.packbits(batches.mix64(signatures + _SALTS) & 1 > 0, axis=1).view(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "digest": _digests(shingles, sizes),
                "tokens": [signature.tobytes() for signature in signatures],
                "low_bits": bits[:, 0],
                "high_bits": bits[:, 1],
            }
        )


def shingle_sets(
    rows: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's word digest and its distinct shingles as 64-bit hashes."""
    for block in batches.text_blocks(rows):
        shingles, sizes = _hash_shingles(block["text"], width)
        sorted_hashes = [
            np.sort(hashes)
            for hashes in np.split(shingles.view(np.int64), np.cumsum(sizes[:-1]))
        ]
        unique_hashes = [
            hashes[np.append(True, hashes[1:] != hashes[:-1])]
            for hashes in sorted_hashes
        ]
        list_array = batches.to_list_array(
            np.concatenate(unique_hashes), [len(hashes) for hashes in unique_hashes]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "digest": _digests(shingles, sizes),
                "shingles": list_array,
            }
        )


class Tile:
    """A small block of shingle sets, built from an array of structs with ``id``, ``copies`` and ``shingles``."""

    def __init__(self, members: pa.StructArray) -> None:
        self.ids = members.field("id").to_numpy()
        self.copies = members.field("copies").to_numpy()
        self.sizes = (
            pc.list_value_length(members.field("shingles")).to_numpy().astype(np.int64)
        )
        self.distinct, self._which = np.unique(
            members.field("shingles").flatten().to_numpy(), return_inverse=True
        )

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Build the binary text-by-shingle incidence matrix for ``columns``, given as indices into ``distinct``."""
        shingle_to_column = np.full(len(self.distinct), len(columns))
        shingle_to_column[columns] = np.arange(len(columns))
        matrix = np.zeros((len(self.ids), len(columns) + 1), np.float32)
        matrix[batches.parent_indices(self.sizes), shingle_to_column[self._which]] = 1
        return matrix[:, :-1]

    def jaccard(self, other: Tile) -> np.ndarray:
        """Compute the pairwise Jaccard similarity between the texts in this tile and those in ``other``."""
        _, self_idx, other_idx = np.intersect1d(
            self.distinct, other.distinct, assume_unique=True, return_indices=True
        )
        intersection = np.zeros((len(self.ids), len(other.ids)))
        step = max(_CELLS_PER_STEP // max(intersection.shape), 1)
        for i in range(0, len(self_idx), step):
            intersection += (
                self.incidence(self_idx[i : i + step])
                @ other.incidence(other_idx[i : i + step]).T
            )
        return intersection / (self.sizes[:, None] + other.sizes - intersection)


def _compute_tile_similarities(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Tile, Tile, np.ndarray]]:
    """Yield each row's tiles and similarity matrix. A null ``right`` self-joins ``left``, counting each pair once."""
    for left_members, right_members in zip(batch["left"], batch["right"], strict=True):
        left = Tile(left_members.values)
        right = Tile(right_members.values) if right_members.is_valid else left
        similarity = left.jaccard(right)
        yield left, right, np.triu(similarity, 1) if right is left else similarity


def find_similar_pairs(
    tile_pairs: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield every pair of texts whose Jaccard similarity is at least ``threshold``."""
    for batch in tile_pairs:
        for left, right, similarity in _compute_tile_similarities(batch):
            rows, columns = np.nonzero(similarity >= threshold)
            pair_ids = left.ids[rows], right.ids[columns]
            yield pa.record_batch(
                [*np.sort(pair_ids, axis=0), similarity[rows, columns]],
                ["low", "high", "jaccard"],
            )


def _connected_components(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum id in its connected component."""
    labels = ids
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def aggregate_similar_pairs(
    tile_pairs: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Aggregate each tile pair's matches into one row per matched text, with the number of documents it matches and
    the minimum id in its connected component within that tile pair."""
    for batch in tile_pairs:
        aggregates = []
        for left, right, similarity in _compute_tile_similarities(batch):
            tiles = [left] if right is left else [left, right]
            ids = np.concatenate([tile.ids for tile in tiles])
            copies = np.concatenate([tile.copies for tile in tiles])
            adjacency = np.zeros((len(ids), len(ids)), bool)
            adjacency[: len(left.ids), -len(right.ids) :] = similarity >= threshold
            adjacency = adjacency | adjacency.T
            aggregates.append(
                np.stack(
                    [ids, adjacency @ copies, _connected_components(ids, adjacency)]
                )[:, adjacency.any(axis=1)]
            )
        yield pa.record_batch(
            list(np.concatenate(aggregates, axis=1)), ["id", "links", "least"]
        )
