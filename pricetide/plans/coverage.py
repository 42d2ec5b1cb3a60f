"""Persisted daily sketches of SKU and shop coverage per category."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetide.operators.cleaning import valid_quotes
from pricetide.operators.sketches import daily_coverage_sketches
from pricetide.settings import INDEX_PERIOD, Period
from pricetide.sources.versioned_table import VersionedTable


def store_coverage_sketches(
    quotes: DataFrame, path: str, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Overwrite the daily sketches within ``period`` and return all stored sketches.

    ``coverage_estimates`` derives monthly estimates from them, so quotes are read only once.
    """
    sketches = daily_coverage_sketches(valid_quotes(quotes, period))
    schema = sketches.schema.toNullable()
    table = VersionedTable(quotes.sparkSession, path, schema, ["date", "category"])
    table.merge(sketches, deletes=table.read().filter(period.covers()))
    return table.read()
