"""SentencePiece encoding and decoding as Spark columns, with no shuffle. See ``piece_model`` for the algorithm."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from farelane import files
from farelane.llm import piece_model
from farelane.llm.piece_model import PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceCodec:
    """Tokenizer for a BPE model that is broadcast once. The broadcast size depends only on the vocabulary.

    ``docs.withColumn("ids", codec.encode("text"))`` preserves all rows and leaves other columns unchanged.
    """

    def __init__(self, spark: SparkSession, model: PieceModel) -> None:
        self.model = model
        self._shared = spark.sparkContext.broadcast(model)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> PieceCodec:
        """Load a ``.model`` file from a Spark-readable URI or a local path on the driver.

        Defaults to ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
        """
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
        if ":/" in path:
            content = (
                spark.read.format("binaryFile")
                .load(files.escape_glob(path))
                .first()
                .content
            )
        else:
            content = Path(path).read_bytes()
        return cls(spark, PieceModel.parse(bytes(content)))

    def encode(
        self, text: Column | str, *, add_start: bool = False, add_end: bool = False
    ) -> Column:
        """Encode each full text as token ids, matching SentencePiece without sampling. Null is treated as empty."""
        prefix_ids = [self.model.start_id] * add_start
        suffix_ids = [self.model.end_id] * add_end
        if -1 in prefix_ids + suffix_ids:
            raise ValueError(
                "the model lacks the start or end piece that was asked for"
            )
        broadcast_model = self._shared

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return piece_model.encode_columns(
                broadcast_model.value, texts, prefix_ids, suffix_ids
            )

        return encode_pieces(_to_column(text).cast("string"))

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text. A null array decodes to null.

        Control ids are skipped, null or out-of-vocabulary ids decode to the unknown piece's text, and each
        invalid UTF-8 byte decodes to U+FFFD.
        """
        broadcast_model = self._shared

        @F.arrow_udf("string")
        def decode_pieces(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return piece_model.decode_columns(broadcast_model.value, id_batches)

        return decode_pieces(_to_column(ids))


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
