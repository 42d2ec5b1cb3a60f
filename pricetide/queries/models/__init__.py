"""Estimates, forecasts and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.models import (
    attributes,
    elasticity,
    forecasts,
    outliers,
    segments,
    uncertainty,
)
from pricetide.queries import inputs
from pricetide.sources.tables import read_table


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's plausible price band, and count the quotes outside it."""
    return outliers.trim_price_bands(inputs.valid_quotes(spark, data_dir))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valid quote's expected price and sales, and flag anomalies for review."""
    return outliers.score_quotes(inputs.valid_quotes(spark, data_dir))


def index_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily matched-SKU index with a 95% confidence band from resampling SKUs."""
    return uncertainty.confidence_bands(inputs.clean(spark, data_dir))


def sampled_cpi_flash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily CPI flash estimate from a weighted product sample per leaf category."""
    return uncertainty.flash_index(*inputs.prices_and_basket(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity and the effect of promotions on sales per category."""
    return elasticity.price_elasticity(inputs.clean(spark, data_dir))


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's median price and the price predicted from its attributes."""
    return attributes.hedonic_prices(inputs.clean(spark, data_dir))


def category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each SKU's category from its name, even if its category is missing or unknown."""
    known_domains = read_table(spark, data_dir, "known_domains")
    return attributes.predict_categories_from_names(
        inputs.clean(spark, data_dir), known_domains
    )


def sku_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each SKU's sales forecast against actual units over the last two weeks."""
    return forecasts.backtest_sku_sales(inputs.clean(spark, data_dir))


def cpi_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each leaf category's index 30 days ahead from its trend and seasonality."""
    return forecasts.forecast_cpi_categories(inputs.leaf_indices(spark, data_dir))


def sku_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into five segments by price level, sales level and promotion share."""
    return segments.segment_skus(inputs.clean(spark, data_dir))
