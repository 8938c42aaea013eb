"""Executor-side code for the interpolated language model: count, look up and score n-grams in blocks of texts.

Each n-gram is identified by a 64-bit hash. A block requests the corpus counts of its distinct n-grams in ascending
hash order. Shards are hash ranges, so responses sorted by shard align with the block's own n-gram list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm import batches

batches.register_pickle_by_value(__name__)

BLOCK_SCHEMA = "doc_ids array<bigint>, trains array<boolean>, sizes array<bigint>, vocabulary binary, tokens binary"
REQUEST_SCHEMA = "shard int, block bigint, grams array<bigint>, small array<tinyint>, large array<bigint>"
RESPONSE_SCHEMA = (
    "shard int, block bigint, small array<tinyint>, large array<bigint>, known bigint"
)
CELL_SCHEMA = "bucket bigint, cell bigint, events bigint, sums array<double>"
WEIGHT_SCHEMA = "bucket bigint, events bigint, weights array<double>"
SCORE_SCHEMA = "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, score double"

LEVEL_BITS = 6

# The boundary markers contain a space, so they cannot collide with a real word.
_START, _END = " start", " end"
_EM_MAX_ITERATIONS = 500
_EM_TOLERANCE = 1e-9


def _pack_tokens(tokens: np.ndarray) -> bytes:
    """Compress token indices, first splitting them into byte planes for a much better compression ratio."""
    return pa.compress(
        tokens.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack_tokens(packed: pa.Buffer, num_tokens: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 4 * num_tokens, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view(np.int32).ravel()


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> dict[str, pa.ListArray]:
    """Pack counts into two list columns. Most fit a byte in ``small``, where -1 means the next value in ``large``."""
    is_large = counts > np.iinfo(np.int8).max
    return {
        "small": batches.to_list_array(
            np.where(is_large, -1, counts).astype(np.int8), sizes
        ),
        "large": batches.to_list_array(
            counts[is_large], np.diff(batches.offsets(is_large)[batches.offsets(sizes)])
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = pc.list_flatten(rows["small"]).to_numpy().astype(np.int64)
    counts[counts < 0] = pc.list_flatten(rows["large"]).to_numpy()
    return counts


def pack_blocks(
    rows: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts, with its tokens dictionary-encoded against a vocabulary of word hashes."""
    for block in batches.text_blocks(rows, block_bytes):
        words = batches.split_words(pc.ascii_lower(block["text"]))
        vocabulary = np.append(
            batches.hash_strings(words.spellings),
            batches.hash_strings(pa.array([_END])),
        )
        tokens = np.insert(words.ids, np.cumsum(words.per_text), len(words.spellings))
        list_sizes = np.array([block.num_rows])
        yield pa.record_batch(
            {
                "doc_ids": batches.to_list_array(block["doc_id"], list_sizes),
                "trains": batches.to_list_array(block["trains"], list_sizes),
                "sizes": batches.to_list_array(words.per_text + 1, list_sizes),
                "vocabulary": [vocabulary.tobytes()],
                "tokens": [_pack_tokens(tokens)],
            }
        )


class Block:
    """A deserialized row of ``pack_blocks`` output."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, index: int = 0) -> None:
        self.number = rows["block"][index].as_py()
        self.doc_ids = rows["doc_ids"][index].values
        self.trains = rows["trains"][index].values.to_numpy(False)
        self.sizes = rows["sizes"][index].values.to_numpy()
        self.starts = batches.offsets(self.sizes)[:-1]
        vocabulary = np.frombuffer(rows["vocabulary"][index].as_buffer(), np.uint64)
        self.tokens = vocabulary[
            _unpack_tokens(rows["tokens"][index].as_buffer(), self.sizes.sum())
        ]

    @cached_property
    def training(self) -> np.ndarray:
        """Boolean mask of the tokens that belong to a training text."""
        return np.repeat(self.trains, self.sizes)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, using a start marker where it would precede the text."""
        ngrams = self.tokens
        start_hash = batches.hash_strings(pa.array([_START]))[0]
        for _ in range(length - 1):
            ngrams = batches.extend_hash(self.previous(ngrams, start_hash), self.tokens)
        return ngrams

    def counts(
        self, answers: pa.Table, length: int, *, without_own_text: bool = False
    ) -> np.ndarray:
        """Return the training-set count of the n-gram ending at each token."""
        responses = answers.filter(pc.field("length") == length).sort_by("shard")
        unique_ngrams, inverse = np.unique(self.grams(length), return_inverse=True)
        counts = _unpack_counts(responses)[inverse]
        if without_own_text:
            text_ngram_keys = (
                batches.parent_indices(self.sizes) * np.int64(len(unique_ngrams))
                + inverse
            )
            _, inverse, per_text_counts = np.unique(
                text_ngram_keys, return_inverse=True, return_counts=True
            )
            counts -= per_text_counts[inverse] * self.training
        return counts


def request_counts(
    rows: Iterable[pa.RecordBatch], length: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams with their counts in its training texts, one row per shard."""
    for batch in rows:
        for index in range(batch.num_rows):
            block = Block(batch, index)
            ngrams, inverse = np.unique(block.grams(length), return_inverse=True)
            counts = np.bincount(inverse[block.training], minlength=len(ngrams))
            shard_ids, sizes = np.unique(
                (ngrams >> 32) * np.uint64(num_shards) >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids.astype(np.int32),
                    "block": np.full(len(shard_ids), block.number, np.int64),
                    "grams": batches.to_list_array(ngrams.view(np.int64), sizes),
                    **_pack_counts(counts, sizes),
                }
            )


def answer_requests(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts across blocks. ``known`` in the first row is its number of distinct training n-grams."""
    _, inverse = np.unique(
        pc.list_flatten(requests["grams"]).to_numpy(), return_inverse=True
    )
    totals = np.bincount(inverse, _unpack_counts(requests)).astype(np.int64)
    num_known = np.zeros(requests.num_rows, np.int64)
    num_known[0] = np.count_nonzero(totals)
    counts = _pack_counts(
        totals[inverse], pc.list_value_length(requests["grams"]).to_numpy()
    )
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            **counts,
            "known": num_known,
        }
    )


def _level(values: np.ndarray) -> np.ndarray:
    """Bin values on a log2 scale: 0 for 0, 1 for 1, 2 for 2 to 3, 3 for 4 to 7, and so on."""
    return np.frexp(values)[1].astype(np.int64)


def _estimate_ngram_probabilities(
    block: Block, counts: list[np.ndarray], texts: int, tokens
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket (its bit-packed context count levels) and its relative frequency per n-gram order.

    A context's count is that of the (n-1)-gram ending one token earlier, or the number of texts at the start of a text.
    """
    buckets = np.zeros(len(block.tokens), np.int64)
    estimates = [counts[0] / np.maximum(tokens, 1)]
    for lower_order_counts, ngram_counts in zip(counts, counts[1:], strict=False):
        context_counts = block.previous(lower_order_counts, texts)
        buckets = buckets << LEVEL_BITS | _level(context_counts)
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
    return buckets, estimates


def held_out_cells(
    rows: pa.Table, answers: pa.Table, order: int, texts: int, tokens: int
) -> pa.Table:
    """Compute leave-one-out estimates for each training text and aggregate tokens with similar estimates into cells.

    Tokens share a cell if they share a bucket and each of their estimates falls in the same log2 bin.
    """
    block = Block(rows)
    counts = [
        block.counts(answers, length, without_own_text=True)
        for length in range(1, order + 1)
    ]
    buckets, estimates = _estimate_ngram_probabilities(
        block, counts, texts - 1, tokens - np.repeat(block.sizes, block.sizes)
    )
    del counts
    keys, estimates = buckets[block.training], [
        estimate[block.training] for estimate in estimates
    ]
    for estimate in estimates:
        keys = keys << LEVEL_BITS | np.where(estimate > 0, 2 - _level(estimate), 0)
    cells, inverse = np.unique(keys, return_inverse=True)
    sums = np.column_stack(
        [np.bincount(inverse, estimate, len(cells)) for estimate in estimates]
    )
    return pa.table(
        {
            "bucket": cells >> LEVEL_BITS * order,
            "cell": cells,
            "events": np.bincount(inverse),
            "sums": batches.to_list_array(
                sums.ravel().astype(np.float64), np.full(len(cells), order)
            ),
        }
    )


def usable_orders(bucket: int, order: int) -> np.ndarray:
    """Return a mask of the estimates (uniform, unigram, bigram, ...) whose context was observed for this bucket."""
    levels = [
        bucket >> LEVEL_BITS * i & 2**LEVEL_BITS - 1 for i in reversed(range(order - 1))
    ]
    return np.array([1, 1, *levels]) > 0


def fit_weights(cells: pa.Table, order: int, uniform_prob: float) -> pa.Table:
    """Fit a bucket's mixture weights by expectation-maximisation. One pseudocount per estimate keeps them positive."""
    cells = cells.sort_by("cell")
    bucket = cells["bucket"][0].as_py()
    events = cells["events"].to_numpy()
    means = (
        pc.list_flatten(cells["sums"]).to_numpy().reshape(-1, order) / events[:, None]
    )
    estimates = np.column_stack([np.full(len(events), uniform_prob), means])
    prior = usable_orders(bucket, order).astype(float)
    weights = prior / prior.sum()
    for _ in range(_EM_MAX_ITERATIONS):
        expected_counts = prior + weights * (
            (events / (estimates @ weights)) @ estimates
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return pa.table(
        {"bucket": [bucket], "events": [int(events.sum())], "weights": [weights]}
    )


def get_bucket_weights(
    bucket: int, learned: dict[int, list[float]], order: int
) -> np.ndarray:
    """Return a bucket's learned weights, falling back to equal weights if it had no held-out tokens."""
    if bucket in learned:
        return np.array(learned[bucket])
    usable = usable_orders(bucket, order)
    usable[1] = bool(learned)
    return usable / usable.sum()


def score_block(
    rows: pa.Table,
    answers: pa.Table,
    order: int,
    texts: int,
    tokens: int,
    types: int,
    learned: dict[int, list[float]],
) -> pa.Table:
    """Compute each text's log10 probability under the mixture model and the add-one smoothed unigram model."""
    block = Block(rows)
    counts = [block.counts(answers, length) for length in range(1, order + 1)]
    buckets, estimates = _estimate_ngram_probabilities(block, counts, texts, tokens)
    encoded = pa.array(buckets).dictionary_encode()
    weights = np.array(
        [
            get_bucket_weights(bucket, learned, order)
            for bucket in encoded.dictionary.to_pylist()
        ]
    ).T
    indices = encoded.indices.to_numpy()
    mixture = sum(
        weight[indices] * prob
        for weight, prob in zip(weights, [1 / (types + 1), *estimates], strict=True)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trains": block.trains,
            "n_tokens": block.sizes,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((counts[0] + 1) / (tokens + types + 1)), block.starts
            ),
            "score": np.add.reduceat(np.log10(mixture), block.starts),
        }
    )
