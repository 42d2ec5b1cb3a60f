"""Collected quotes with injected faults, for testing the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import synthetic
from pricetide.queries import inputs


def inject_dirty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid quotes with 2% of each day's rows corrupted and labeled by ``fault``."""
    return synthetic.inject_faults(inputs.valid_quotes(spark, data_dir))
