"""On-disk cache of the deduplicated train/validation/test splits, so later runs skip the scan and shuffle."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from farelane import files
from farelane.functions.sql import is_in
from farelane.operators import splits
from farelane.operators.sampling import sample_periods
from farelane.runtime import create_local_df, source_digest
from farelane.schemas import MODEL_COLUMNS, OBT_SCHEMA, SPLIT_YEARS, to_ddl
from farelane.settings import small_groupings

log = logging.getLogger(__name__)

_CACHE_SCHEMA = {
    "split": "string",
    **{
        name: "int" if OBT_SCHEMA[name] == "boolean" else OBT_SCHEMA[name]
        for name in MODEL_COLUMNS
    },
    "copies": "bigint",
}


@dataclass(frozen=True)
class SplitSettings:
    """Filtering and sampling settings for the splits. Defaults to all eligible rows from all months."""

    years: Mapping[str, int] = field(default_factory=lambda: dict(SPLIT_YEARS))
    months: Sequence[int] | None = None
    rows_per_month: int | None = None
    seed: int = 42

    def select(self, obt_df: DataFrame) -> DataFrame:
        """Select the eligible OBT rows for these settings, keeping pickup timestamps and duplicates."""
        if self.months is not None:
            obt_df = obt_df.filter(is_in("partition_month", self.months))
        eligible_df = splits.select_eligible_rows(
            obt_df, self.years, keep=["pickup_datetime"]
        )
        if self.rows_per_month is None:
            return eligible_df
        return sample_periods(
            eligible_df, ["year", "month"], self.rows_per_month, self.seed
        )


@dataclass(frozen=True)
class SplitCache:
    """A Snappy-compressed Parquet cache under ``folder/splits``, partitioned by split.

    A manifest, written last, records the settings, a digest of the source files and the size of each split.
    The cache is valid only while all three match, so an interrupted write, a missing cache file or an added,
    removed or replaced source file triggers a rebuild.
    """

    spark: SparkSession
    folder: str
    settings: SplitSettings = field(default_factory=SplitSettings)

    def load(self, obt_df: DataFrame, *, refresh: bool = False) -> DataFrame:
        """Return the cached splits of ``obt_df``, rebuilding them if incomplete, stale or ``refresh`` is set."""
        if refresh or not self.is_current(obt_df):
            self._save(obt_df)
        return self._counted_rows().select("split", *MODEL_COLUMNS)

    def is_current(self, obt_df: DataFrame) -> bool:
        """Return whether the cache is valid. Always false for non-file sources, whose changes cannot be detected."""
        saved_manifest = files.read_text(self.spark, self._manifest_path)
        digest = saved_manifest and _model_source_digest(obt_df)
        return bool(digest) and saved_manifest == self._manifest(digest)

    def quality(self) -> DataFrame:
        """Return row, null and duplicate counts for each cached split, before and after deduplication."""
        return splits.check_quality(self._counted_rows(), self.settings.years)

    def sizes(self) -> DataFrame:
        """Return the file count and size in bytes of each cached split."""
        rows = [(split, *size) for split, size in self._sizes().items()]
        return create_local_df(
            self.spark, rows, "split string, files bigint, size_bytes bigint"
        )

    def report(self) -> DataFrame:
        """Join :meth:`quality` and :meth:`sizes` on ``split``."""
        return self.quality().join(self.sizes(), "split")

    @property
    def _rows_path(self) -> str:
        return f"{self.folder}/splits"

    @property
    def _manifest_path(self) -> str:
        return f"{self._rows_path}/_manifest.json"

    def _save(self, obt_df: DataFrame) -> None:
        if any(
            not entry.name.startswith("split=")
            for entry in files.list_folder(self.spark, self._rows_path)
        ):
            raise FileExistsError(
                f"{self._rows_path} holds something other than cached splits"
            )
        digest = _model_source_digest(obt_df)
        deduplicated_df = splits.deduplicate_with_counts(self.settings.select(obt_df))
        writer = deduplicated_df.write.options(
            compression="snappy", partitionOverwriteMode="static"
        )
        with small_groupings(deduplicated_df):
            writer.partitionBy("split").parquet(self._rows_path, mode="overwrite")
        files.create_text(self.spark, self._manifest_path, self._manifest(digest))
        log.info("saved the splits in %s", self._rows_path)

    def _counted_rows(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(_CACHE_SCHEMA)).parquet(
            files.escape_glob(self._rows_path)
        )

    def _sizes(self) -> dict[str, tuple[int, int]]:
        return {
            name: files.folder_size(self.spark, f"{self._rows_path}/split={name}")
            for name in self.settings.years
        }

    def _manifest(self, digest: str | None) -> str:
        manifest = {
            "settings": asdict(self.settings),
            "source": digest,
            "files_and_bytes": self._sizes(),
        }
        return json.dumps(manifest, sort_keys=True, default=list)


def _model_source_digest(obt_df: DataFrame) -> str | None:
    return source_digest(obt_df.selectExpr(*MODEL_COLUMNS))
