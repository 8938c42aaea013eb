"""Plans for building and sampling the modelling splits and profiling the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs.train import prepare_splits
from farelane.operators import profile, splits
from farelane.plans.workspace import (
    read_eligible_rows,
    raw_layer,
    read_split_rows,
    stored_splits,
)
from farelane.runtime import materialize, scratch_path
from farelane.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from farelane.settings import small_groupings
from farelane.sources.split_cache import SplitCache, SplitSettings

NUMERIC_COLUMNS = (TARGET, *NUMERIC_FEATURES)
ROWS_PER_MONTH = 50_000


def model_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated training, validation and test rows as stored in the split cache."""
    return prepare_splits(
        raw_layer(spark, data_dir).obt(), scratch_path(spark, "cache")
    )


def split_cache_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, file count and size in bytes of each cached split."""
    cache = SplitCache(spark, scratch_path(spark, "cache"))
    cache.load(raw_layer(spark, data_dir).obt())
    return (
        cache.report()
        .filter("stage = 'after'")
        .select("split", "n_rows", "files", "size_bytes")
    )


def split_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's shape, null count and duplicate count, before and after deduplication."""
    eligible_df = read_eligible_rows(spark, data_dir)
    with small_groupings(eligible_df):
        return materialize(
            splits.check_quality(splits.deduplicate_with_counts(eligible_df)), "quality"
        )


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's drift from the training split and count rows with unseen categories."""
    return splits.compute_drift(stored_splits(spark, data_dir))


def sample_per_month(
    spark: SparkSession, data_dir: str, rows_per_month: int = ROWS_PER_MONTH
) -> DataFrame:
    """Return a deterministic uniform sample of each month's eligible rows."""
    return SplitSettings(rows_per_month=rows_per_month).select(
        raw_layer(spark, data_dir).obt()
    )


def sample_quick_trial(
    spark: SparkSession, data_dir: str, rows_per_month: int = 100
) -> DataFrame:
    """Return a small sample from January of each year, for smoke testing the training job."""
    settings = SplitSettings(months=[1], rows_per_month=rows_per_month)
    return settings.select(raw_layer(spark, data_dir).obt())


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the target and each numeric feature."""
    return profile.describe(read_split_rows(spark, data_dir, "train"), NUMERIC_COLUMNS)


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of the target."""
    return profile.shape(read_split_rows(spark, data_dir, "train"), TARGET)


def total_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training trips in 50 equal-width bins of the total amount."""
    return profile.histogram(read_split_rows(spark, data_dir, "train"), TARGET)


def total_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training trips in 50 equal-width bins of ln(1 + total amount)."""
    return profile.histogram(
        read_split_rows(spark, data_dir, "train"), f"log1p({TARGET})"
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the target and each numeric feature."""
    return profile.boxplots(read_split_rows(spark, data_dir, "train"), NUMERIC_COLUMNS)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per categorical feature. Skips deduplication, which would not change the counts."""
    return profile.cardinality(
        read_eligible_rows(spark, data_dir, "train"), CATEGORICAL_FEATURES
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical feature."""
    return profile.top_k_values(
        read_split_rows(spark, data_dir, "train"), CATEGORICAL_FEATURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations across the target and the numeric features."""
    return profile.correlations(
        read_split_rows(spark, data_dir, "train"), NUMERIC_COLUMNS
    )


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their signed correlation with the target."""
    return profile.rank_by_correlation(
        read_split_rows(spark, data_dir, "train"), NUMERIC_COLUMNS, TARGET
    )
