"""Price, promotion and SKU assortment analytics derived from the quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import assortment, market, sketches
from pricetide.plans.coverage import store_coverage_sketches
from pricetide.queries import inputs
from pricetide.runtime.scratch import new_scratch_path


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, min, max and week-on-week ratio of each SKU's daily price."""
    return market.rolling_price_stats(inputs.clean(spark, data_dir))


def price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price spread across shops and the cheapest offer per SKU and day."""
    return market.price_dispersion(inputs.clean(spark, data_dir))


def shop_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's price level relative to competitors, and how often it is cheapest."""
    return market.shop_price_levels(inputs.clean(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the discount depth and sales uplift of promotions per category."""
    return market.promotion_effect(inputs.clean(spark, data_dir))


def false_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions priced at or above the shop's regular price over the last 30 days."""
    return market.false_discounts(inputs.clean(spark, data_dir))


def sku_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, returning and churned SKUs per category and week."""
    return assortment.sku_churn(inputs.clean(spark, data_dir))


def sku_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each SKU's name, category and brand, with validity periods."""
    return assortment.build_label_history(inputs.clean(spark, data_dir))


def sku_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKU variants and relaunches by shared product codes."""
    return assortment.group_skus_by_product_code(inputs.quotes(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per day and category."""
    return sketches.price_quantiles(inputs.valid_quotes(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, and use them to estimate distinct SKUs and shops by day and month."""
    daily_sketches = store_coverage_sketches(
        inputs.quotes(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return sketches.coverage_estimates(daily_sketches)


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: SKUs with at least 1% of their category's units sold."""
    heavy_hitters = sketches.heavy_sellers(inputs.valid_quotes(spark, data_dir))
    return heavy_hitters.select(
        "category", "sku_id", "units_estimate", "category_units"
    )
