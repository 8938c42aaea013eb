"""Feature preprocessing plans. Each step is fitted on the training split only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.sql import with_columns
from farelane.learning.features import FeatureSpace, top_zone_or_other, top_zones
from farelane.learning.imputation import impute, pickup_features, train_medians
from farelane.plans.workspace import raw_layer, read_split_rows, stored_splits


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for every raw trip, imputing missing values with training medians or 'Unknown'."""
    raw = raw_layer(spark, data_dir)
    return impute(
        pickup_features(raw.unified(), raw.zones),
        train_medians(read_split_rows(spark, data_dir, "train")),
    )


def topk_zone_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the pickup zone in all splits as one of the 20 most frequent training zones or 'Other'."""
    splits_df = stored_splits(spark, data_dir)
    return with_columns(
        splits_df,
        pu_zone_topk=top_zone_or_other(top_zones(splits_df.filter("split = 'train'"))),
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature's position, name and scaling parameters."""
    return FeatureSpace.fit(stored_splits(spark, data_dir, "train")).catalog(spark)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add scaled numeric, one-hot encoded and polynomial features to all splits."""
    splits_df = stored_splits(spark, data_dir)
    return FeatureSpace.fit(splits_df.filter("split = 'train'")).with_features(
        splits_df
    )
