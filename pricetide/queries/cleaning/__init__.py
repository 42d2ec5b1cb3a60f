"""Queries for the full cleaning pipeline, its individual rules and the quotes it rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import cleaning, rankings
from pricetide.operators.relational import union_all
from pricetide.operators.skew import with_median
from pricetide.plans.quality_gate import quarantine_quotes
from pricetide.queries import inputs
from pricetide.runtime.scratch import new_scratch_path
from pricetide.schemas import QUOTE_KEY, QUOTES, SKU_DAY_KEY
from pricetide.sources.tables import read_table


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes with invalid rows, price spikes and duplicates removed."""
    return inputs.clean(spark, data_dir).select(QUOTES.names)


def history_median_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean quotes against each SKU's median price over all dates, and include that median."""
    cleaned = cleaning.clean_with_historical_median(inputs.quotes(spark, data_dir))
    return cleaned.select("ingest_seq", *QUOTE_KEY, "price", "sales", "median_price")


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the quotes that fail cleaning, and return each with its reject reason."""
    quarantined = quarantine_quotes(
        inputs.quotes(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return quarantined.select("ingest_seq", *QUOTE_KEY, "reason")


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts, sales and mean price between basic and full cleaning."""
    return cleaning.reconcile_cleaning(inputs.quotes(spark, data_dir))


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the price rule: keep raw quotes with a finite, positive price."""
    return inputs.quotes(spark, data_dir).filter(cleaning.has_price())


def filter_nonnegative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the sales rule: keep raw quotes with non-negative sales."""
    return inputs.quotes(spark, data_dir).filter(cleaning.has_sales())


def filter_nonempty_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the name rule: keep raw quotes whose name is neither null nor empty."""
    return inputs.quotes(spark, data_dir).filter(cleaning.has_name())


def sku_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the exact median price per SKU and day to each valid quote."""
    return with_median(
        inputs.valid_quotes(spark, data_dir), SKU_DAY_KEY, "price", "median_price"
    )


def filter_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter price spikes out of the valid quotes, without deduplicating."""
    return (
        sku_median_price(spark, data_dir)
        .filter(~cleaning.is_spike())
        .drop("median_price")
    )


def dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only deduplication: keep the first raw quote per day, SKU and shop."""
    return cleaning.deduplicate_quotes(inputs.quotes(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and redelivered quotes, keeping duplicates."""
    redelivered = read_table(spark, data_dir, "quote_redeliveries")
    return union_all([inputs.quotes(spark, data_dir), redelivered])


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 clean quotes in ingestion order."""
    return rankings.get_earliest_quotes(clean_quotes(spark, data_dir))
