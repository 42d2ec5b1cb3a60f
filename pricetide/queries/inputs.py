"""Source tables and intermediate datasets shared by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import cleaning, cpi, summaries
from pricetide.operators.basket import build_basket
from pricetide.plans.datasets import IndexDatasets, category_levels_from_quotes
from pricetide.sources.tables import read_table


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_quotes")


def valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_quotes(quotes(spark, data_dir))


def clean(spark: SparkSession, data_dir: str, by_day: bool = False) -> DataFrame:
    return cleaning.clean_quotes(quotes(spark, data_dir), by_day=by_day)


def sku_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.sku_daily(
        cleaning.clean_quotes_split_by_skew(quotes(spark, data_dir))
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_levels_from_quotes(quotes(spark, data_dir))


def index_datasets(spark: SparkSession, data_dir: str) -> IndexDatasets:
    return IndexDatasets(cleaning.clean_quotes_split_by_skew(quotes(spark, data_dir)))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_csv_lines")


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_categories")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_products")


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_prices")


def cpi_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        categories(spark, data_dir),
        products(spark, data_dir),
        prices(spark, data_dir),
    )


def prices_and_basket(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    category_master, product_master, daily_prices = cpi_tables(spark, data_dir)
    return daily_prices, build_basket(category_master, product_master, daily_prices)


def price_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpi.price_relatives(*prices_and_basket(spark, data_dir))


def leaf_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpi.category_index(*prices_and_basket(spark, data_dir))
