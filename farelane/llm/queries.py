"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a full table in a corpus directory.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``pages.parquet`` (page_id, url, html).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane import files
from farelane.functions.sql import with_columns, aliased_columns, select_expressions
from farelane.llm import curriculum, warc
from farelane.llm.chosen_path import similarity_classes
from farelane.llm.language_id import LanguageTagger
from farelane.llm.language_model import score_texts
from farelane.llm.licenses import scan_licenses
from farelane.llm.line_dedup import deduplicate_lines
from farelane.llm.pieces import PieceCodec
from farelane.llm.quality import evaluate_quality
from farelane.llm.scratch import store
from farelane.operators.joins import join_lookup
from farelane.runtime import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
WORD_BUDGET = 1.5
MAX_EPOCHS = 2

# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURE_TIME = datetime(1970, 1, 1)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(
        files.escape_glob(f"{str(data_dir).rstrip('/')}/{table}.parquet")
    )


def held_out(num_folds: int) -> str:
    """Build a SQL predicate that selects one of ``num_folds`` folds as the holdout set, by CRC32 of ``doc_id``."""
    return f"crc32(binary(string(doc_id))) % {num_folds} <=> 2"


def interpolated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    result = score_texts(read_table(spark, data_dir), trains=f"NOT ({held_out(7)})")
    scores = with_columns(
        result.scores, held_out="NOT trains", train_tokens=f"{result.train_tokens}L"
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def license_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licenses matching its full text or one of its lines."""
    return scan_licenses(read_table(spark, data_dir))


def word_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans with a tagger trained on 3/4 of the corpus."""
    docs = with_columns(read_table(spark, data_dir), held_out=held_out(4))
    tagger = LanguageTagger.fit(docs.filter("NOT held_out"))
    return tagger.label(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch space, read them back, and return the record metadata."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        warc.build_page_chunks(read_table(spark, data_dir, "pages"), CAPTURE_TIME),
        archive_dir,
        in_order=True,
    )
    records = warc.resolve_revisits(
        warc.list_records(warc.read_chunks(spark, archive_dir, with_data=False))
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "n_chunks",
        "is_intact",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with an EOS token, decode it, and return digests of the token ids and decoded text."""
    codec = PieceCodec.load(spark)
    encoded = read_table(spark, data_dir).select(
        "doc_id", codec.encode("text", add_end=True).alias("ids")
    )
    return select_expressions(
        encoded.withColumn("decoded", codec.decode("ids")),
        doc_id="doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with similarity of at least 0.8 to an earlier line, and list the removed lines per document."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return with_columns(deduplicated, n_removed="bigint(size(removed_lines))")


def plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the default mix's sizes, targets and samples: round-robin weights, ramping toward high-weight sources."""
    sizes = curriculum.measure(docs)
    sources = curriculum.assign_weights_round_robin(sizes, SOURCE_WEIGHTS)
    targets = store(
        curriculum.allocate_budget(sources, WORD_BUDGET, MAX_EPOCHS), "targets"
    )
    return (
        sizes,
        targets,
        curriculum.sample_documents(sizes, curriculum.ramp_schedule(targets)),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the default mix, ordered by first position."""
    sizes, targets, samples = plan_mix(read_table(spark, data_dir))
    doc_positions = samples.groupBy(*aliased_columns(id="doc_id", of="source")).agg(
        *aliased_columns(positions="sort_array(collect_list(position))")
    )
    docs = sizes.join(doc_positions, F.expr("doc_id <=> id AND source <=> of"), "left")
    docs = with_columns(
        join_lookup(docs, targets, ["source"], nulls_match=True),
        positions="coalesce(positions, array())",
    )
    mixed = with_columns(docs, taken="size * size(positions)")
    ordered = mixed.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    return ordered.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 0.8 similarity on five-word shingles."""
    return similarity_classes(read_table(spark, data_dir))


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, distances from its language's reference, and whether it passes."""
    return evaluate_quality(read_table(spark, data_dir))
