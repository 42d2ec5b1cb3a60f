"""Daily summaries, the sales-weighted index, and the reports and rankings built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import rankings, sales_index, summaries
from pricetide.queries import inputs
from pricetide.runtime.scratch import materialize


def sku_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, sales, shop counts and quote counts by SKU and day."""
    return inputs.sku_days(spark, data_dir)


def category_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, sales, SKU counts and quote counts by category and day."""
    return summaries.category_daily(inputs.sku_days(spark, data_dir))


def overall_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market-wide prices, sales, SKU counts and quote counts by day."""
    return summaries.overall_daily(inputs.sku_days(spark, data_dir))


def base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's mean price on the base date."""
    return sales_index.base_prices(inputs.sku_days(spark, data_dir))


def join_base_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each SKU-day to its base price, which is null for SKUs launched after the base date."""
    sku_days = inputs.sku_days(spark, data_dir)
    return sales_index.with_base_price(
        sku_days, sales_index.materialize_base_prices(sku_days)
    )


def sku_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU-day with its share of category sales (its weight in the category index)."""
    return sales_index.sku_sales_shares(materialize(inputs.sku_days(spark, data_dir)))


def sku_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each SKU's daily mean price to its base price, with the change from its prior row."""
    sku_days = materialize(inputs.sku_days(spark, data_dir))
    return sales_index.sku_index(sku_days, sales_index.base_prices(sku_days))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily index and its change."""
    return sales_index.category_index(inputs.category_levels(spark, data_dir))


def join_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily index with its sales (its weight in the overall index)."""
    return inputs.category_levels(spark, data_dir)


def overall_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide daily index and its change."""
    return sales_index.overall_index(inputs.category_levels(spark, data_dir))


def index_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the overall, category and SKU indices in long format."""
    return inputs.index_datasets(spark, data_dir).all_indices.drop("labels")


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day with the overall index, change, SKU count, sales and mean price."""
    return inputs.index_datasets(spark, data_dir).daily_report


def category_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's contribution, in points, to the overall index's deviation from 100."""
    return sales_index.category_contributions(inputs.category_levels(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 largest SKU price increases and 25 largest decreases per day."""
    return rankings.top_movers(sku_price_index(spark, data_dir))


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 largest SKU price increases per day."""
    return top_movers(spark, data_dir).filter("side = 'gain'")


def top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 largest SKU price decreases per day."""
    return top_movers(spark, data_dir).filter("side = 'loss'")


def warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten days of the overall summary."""
    return rankings.first_days(overall_daily_summary(spark, data_dir))


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the category summary."""
    return rankings.first_category_days(category_daily_summary(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by index change per day."""
    return rankings.category_ranking(category_price_index(spark, data_dir))


def category_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty best-selling SKUs per category and day."""
    return rankings.category_best_sellers(inputs.sku_days(spark, data_dir))
