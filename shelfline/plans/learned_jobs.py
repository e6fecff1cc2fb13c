"""Model-based imputation jobs over the saved raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import learned
from ..sources import tables


def learned_rating_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalogue with failed ratings predicted by a trained model."""
    return learned.learned_rating_impute(tables.raw_listings(spark, tables_dir))


def learned_stock_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalogue keeping rows with unreadable stock text, flag predicted."""
    return learned.learned_stock_impute(tables.raw_listings(spark, tables_dir))
