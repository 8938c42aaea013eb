"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of the uniform distribution and its relative frequencies after contexts
of 0 to ``order - 1`` tokens. The weights depend on those contexts' training counts, bucketed by powers of two. They
are learned by expectation-maximisation on leave-one-out counts: each training text is removed from the counts in
turn and predicted from the rest.

The counts stay distributed and are never pruned. Each block of texts sends each distinct n-gram once to its
hash-partitioned shard, so frequent words and phrases do not skew the shuffle, and the shards return the global
counts. Only the weights, a few numbers per bucket, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.sql import aliased_columns, select_expressions
from farelane.llm import ngram_blocks
from farelane.llm.batches import BLOCK_BYTES
from farelane.llm.scratch import ScratchDirectory, store
from farelane.llm.text import get_shuffle_partitions
from farelane.runtime import union_all

MAX_ORDER = 5
TOKENS_PER_SHARD = 2**20


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores, training statistics and fitted interpolation weights.

    ``weights`` maps a bucket to the weights of the uniform, unigram, bigram, ... estimates. A bucket key packs the
    bit lengths of the context counts into six bits each, shortest context first.
    """

    scores: DataFrame
    train_tokens: int
    train_types: int
    weights: dict[int, list[float]]


def score_texts(
    docs: DataFrame,
    trains: str = "true",
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train on the rows of ``docs`` that match the SQL predicate ``trains``, then score every row.

    Tokens are the ASCII-lowercased words followed by an end marker. Each input row produces one row of ``doc_id``,
    ``trains``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (log10 probability under the
    model) and ``base_score`` (the same under an add-one unigram model). Other columns are ignored.

    Null or empty text yields only the end marker. Duplicate rows are counted and scored once per occurrence, and
    a null ``doc_id`` is passed through. With an empty training set, every token is out of vocabulary and scores are 0.
    A text longer than ``block_bytes`` gets its own block.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")
    corpus = select_expressions(
        docs, doc_id="bigint(doc_id)", text="string(text)", trains=f"({trains}) IS TRUE"
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        packed = corpus.mapInArrow(
            lambda partition: ngram_blocks.pack_blocks(partition, block_bytes),
            ngram_blocks.BLOCK_SCHEMA,
        )
        blocks = scratch.store(
            packed.withColumn("block", F.monotonically_increasing_id()),
            "blocks",
            rows_per_group=2,
        )
        train_texts, train_tokens, total_tokens = _count_texts_and_tokens(blocks)
        num_shards = max(
            math.ceil(total_tokens / TOKENS_PER_SHARD), 4 * get_shuffle_partitions(docs)
        )
        ngram_counts = union_all(
            scratch.store(_lookup_ngram_counts(blocks, length, num_shards), "counts")
            for length in range(1, order + 1)
        )
        vocab_size = (
            ngram_counts.filter("length = 1").agg(F.sum("known")).first()[0] or 0
        )

        def apply_with_counts(func: Callable, schema: str, *args) -> DataFrame:
            cogrouped = blocks.groupBy("block").cogroup(ngram_counts.groupBy("block"))
            return cogrouped.applyInArrow(
                lambda block, counts: func(block, counts, *args), schema
            )

        cells = apply_with_counts(
            ngram_blocks.held_out_cells,
            ngram_blocks.CELL_SCHEMA,
            order,
            train_texts,
            train_tokens,
        )
        fitted = scratch.store(_fit_buckets(cells, order, vocab_size), "weights")
        weights = {row.bucket: row.weights for row in fitted.collect()}
        scores = apply_with_counts(
            ngram_blocks.score_block,
            ngram_blocks.SCORE_SCHEMA,
            order,
            train_texts,
            train_tokens,
            vocab_size,
            weights,
        )
        return ScoredCorpus(store(scores, "scores"), train_tokens, vocab_size, weights)


def _count_texts_and_tokens(blocks: DataFrame) -> tuple[int, int, int]:
    """Return the training text count, training token count and total token count."""
    texts = blocks.selectExpr("inline(arrays_zip(trains, sizes))")
    totals = texts.selectExpr(
        "count_if(trains)", "sum(if(trains, sizes, 0))", "sum(sizes)"
    ).first()
    return tuple(total or 0 for total in totals)


def _lookup_ngram_counts(blocks: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Look up the training counts of each block's distinct n-grams of the given length, per block and shard."""
    requests = blocks.mapInArrow(
        lambda partition: ngram_blocks.request_counts(partition, length, num_shards),
        ngram_blocks.REQUEST_SCHEMA,
    )
    responses = requests.groupBy("shard").applyInArrow(
        ngram_blocks.answer_requests, ngram_blocks.RESPONSE_SCHEMA
    )
    return responses.withColumn("length", F.lit(length))


def _fit_buckets(cells: DataFrame, order: int, vocab_size: int) -> DataFrame:
    """Aggregate cells across blocks and fit weights per bucket. The bucket count grows with the log of corpus size."""
    sum_exprs = ", ".join(f"sum(sums[{index}])" for index in range(order))
    aggregated = cells.groupBy("bucket", "cell").agg(
        *aliased_columns(events="sum(events)", sums=f"array({sum_exprs})")
    )
    return aggregated.groupBy("bucket").applyInArrow(
        lambda bucket: ngram_blocks.fit_weights(bucket, order, 1 / (vocab_size + 1)),
        ngram_blocks.WEIGHT_SCHEMA,
    )
