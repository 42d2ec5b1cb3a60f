"""Alternative index formulas and adjustments to the published series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import (
    assortment,
    cpi,
    index_formulas,
    multilateral,
    sales_index,
    series,
)
from pricetide.operators.relational import union_all
from pricetide.plans.late_quotes import late_revisions
from pricetide.queries import inputs
from pricetide.runtime.scratch import materialize
from pricetide.settings import Period

REBASING_PERIOD = Period.of("2023-07-01", "2023-07-31")


def matched_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matched-SKU category and overall indices, with their sales coverage.

    Matching prevents new SKUs from biasing the indices downward.
    """
    sku_days = inputs.sku_days(spark, data_dir)
    return sales_index.matched_index(
        sku_days, sales_index.materialize_base_prices(sku_days)
    )


def relaunch_linked_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall index with relaunched SKUs inheriting their predecessors' base prices."""
    sku_days = inputs.sku_days(spark, data_dir)
    sku_groups = assortment.group_skus_by_product_code(inputs.quotes(spark, data_dir))
    base_prices = sales_index.materialize_base_prices(sku_days)
    linked_base_prices = materialize(
        sales_index.inherit_base_prices(base_prices, sku_groups)
    )
    return sales_index.overall_index(
        sales_index.category_levels(sku_days, linked_base_prices)
    )


def drilldown_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales-weighted indices by platform, subcategory and brand."""
    # The cleaning tasks also aggregate each quote once per dimension, so task size must be bounded.
    return index_formulas.drilldown_index(inputs.clean(spark, data_dir, by_day=True))


def bilateral_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Laspeyres, Paasche, Fisher and Törnqvist indices per category and day."""
    return index_formulas.bilateral_indices(inputs.clean(spark, data_dir))


def chained_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily chained index per category, including SKUs launched later."""
    return index_formulas.chained_index(inputs.clean(spark, data_dir))


def geks_weekly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly GEKS-Törnqvist index per category."""
    return multilateral.geks_index(inputs.clean(spark, data_dir))


def rolling_geks_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly GEKS-Törnqvist index on a rolling 13-week window, without revisions."""
    return multilateral.rolling_geks_index(inputs.clean(spark, data_dir))


def geary_khamis_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly Geary-Khamis index per category."""
    return multilateral.geary_khamis_index(inputs.clean(spark, data_dir))


def time_product_dummy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly index to all products in the price files, including non-basket products."""
    return multilateral.time_product_dummy_index(inputs.prices(spark, data_dir))


def rebased_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase every sales-weighted series to average 100 over July 2023."""
    return series.rebase(
        inputs.index_datasets(spark, data_dir).all_indices, REBASING_PERIOD
    )


def weekday_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the category indices for day-of-week seasonality caused by promotions."""
    return series.adjust_for_weekdays(inputs.category_levels(spark, data_dir))


def index_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day count, date range and value range per published series, including the CPI."""
    cpi_series = cpi.rounded_index_series(
        *inputs.prices_and_basket(spark, data_dir)
    ).selectExpr(
        "date",
        "'cpi' AS index_type",
        "'ALL' AS dimension_value",
        "index AS index_value",
    )
    sales_weighted_series = inputs.index_datasets(spark, data_dir).all_indices
    return series.summarise_series(union_all([sales_weighted_series, cpi_series]))


def late_quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late-arriving quotes revise each day's first published overall index."""
    return late_revisions(inputs.quotes(spark, data_dir))
