"""Arrow and NumPy helpers for code that runs inside Spark tasks.

Modules that call ``register_pickle_by_value`` are serialized with each task, so the library does not need to be
installed on executors. Their task code may only use library modules that are registered the same way.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle

BLOCK_BYTES = 4 * 2**20

_BYTES_PER_ROW = 16


def register_pickle_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, the concatenated word ids and the word count of each text."""

    spellings: pa.Array
    ids: np.ndarray
    per_text: np.ndarray


def spans(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``[start, stop)`` ranges with a total size of at most ``max_size``. An oversized item gets its own range."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield start, stop
        start = stop


def text_spans(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    return spans(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW,
        max_bytes,
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries into blocks of about ``max_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        for start, stop in text_spans(batch["text"], max_bytes):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts are treated as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    word_counts = np.diff(offsets(is_word)[token_lists.offsets.to_numpy()])
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(lengths), pa.int32()), pa.array(values)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    keys = keys ^ (keys >> 30)
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


def extend_hash(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next item's hash to get the hash of the extended sequence."""
    return mix64(prefix_hashes * 0x9E3779B97F4A7C15 + item_hashes)
