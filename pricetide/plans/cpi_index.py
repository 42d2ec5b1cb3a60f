"""Batch job that publishes a daily fixed-weight index from master data and price files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.dates import price_file_name
from pricetide.operators.basket import build_basket
from pricetide.operators.cpi import rounded_index_series
from pricetide.operators.skew import fits_broadcast
from pricetide.runtime.scratch import materialize, scratch_scope
from pricetide.runtime.session import run_concurrently
from pricetide.settings import BASKET_RULES, BasketRules
from pricetide.sources import cpi_files, formats

log = logging.getLogger(__name__)

SERIES_FILE = "real/overall_index.json"


class MissingBaseDateError(ValueError):
    """Raised when the base date's prices, which are required to build the basket, are missing."""


@dataclass(frozen=True)
class CpiRunResult:
    """The series read back from the published file, its summary statistics and skipped files."""

    series: DataFrame
    day_count: int
    lowest: float | None
    highest: float | None
    skipped_files: list[str]


def run_cpi_index(
    spark: SparkSession,
    input_folder: str,
    output_root: str,
    rules: BasketRules = BASKET_RULES,
) -> CpiRunResult:
    """Build the basket, compute the index for every dated price file, and publish the series.

    Raises ``MissingBaseDateError`` before any write if price files exist but none for the base date.
    """
    categories, products, price_files = read_cpi_inputs(spark, input_folder)
    if price_files.names:
        require_base_date_file(price_files, rules)
    with scratch_scope(spark):
        base_date_file = price_file_name(rules.base_date)
        basket, prices = run_concurrently(
            spark,
            lambda: build_basket(
                categories, products, price_files.read(only_file=base_date_file), rules
            ),
            lambda: price_files.read().drop("row_seq"),
        )
        # The shuffle join scans the prices more than once, so materialize them to avoid reparsing.
        prices = prices if fits_broadcast(basket) else materialize(prices)
        return publish_series(prices, basket, output_root, price_files.skipped)


def read_cpi_inputs(
    spark: SparkSession, input_folder: str
) -> tuple[DataFrame, DataFrame, cpi_files.PriceFiles]:
    """Return the category master, product master and price files from an input folder."""
    categories, products, price_files = run_concurrently(
        spark,
        lambda: cpi_files.read_master(
            spark, f"{input_folder}/{cpi_files.CATEGORIES_FILE}"
        ),
        lambda: cpi_files.read_master(
            spark, f"{input_folder}/{cpi_files.PRODUCTS_FILE}"
        ),
        lambda: cpi_files.PriceFiles(
            spark, f"{input_folder}/{cpi_files.PRICES_FOLDER}"
        ),
    )
    for file_name in price_files.skipped:
        log.warning("skipped %s: its name has no valid date", file_name)
    return categories, products, price_files


def require_base_date_file(
    price_files: cpi_files.PriceFiles, rules: BasketRules
) -> None:
    if price_file_name(rules.base_date) not in price_files.names:
        raise MissingBaseDateError(
            f"{price_file_name(rules.base_date)}, the base date's file, is missing"
        )


def publish_series(
    prices: DataFrame, basket: DataFrame, output_root: str, skipped_files: list[str]
) -> CpiRunResult:
    spark = prices.sparkSession
    series = rounded_index_series(prices, basket)
    formats.write_json_array(series.orderBy("date"), f"{output_root}/{SERIES_FILE}")
    published_df = formats.read_json_array(
        spark, f"{output_root}/{SERIES_FILE}", series.schema
    )
    stats_df = published_df.selectExpr("count(*)", "min(index)", "max(index)")
    day_count, min_index, max_index = stats_df.first()
    log.info(
        "published %d days, lowest %s, highest %s", day_count, min_index, max_index
    )
    return CpiRunResult(published_df, day_count, min_index, max_index, skipped_files)
