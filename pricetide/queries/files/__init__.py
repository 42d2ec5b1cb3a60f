"""Queries that parse and validate input files and round-trip exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import quote_lines
from pricetide.operators.cpi import add_date_from_file_name
from pricetide.plans.feeds import publish_feed
from pricetide.plans.sales_index import (
    publish_quotes,
    publish_summary,
    published_quotes_table,
)
from pricetide.queries import inputs
from pricetide.runtime.scratch import new_scratch_path
from pricetide.settings import INDEX_PERIOD
from pricetide.sources import cpi_files, quote_files


def scan_quote_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each quote file record into eight typed columns, or report its reject reason."""
    return quote_lines.parse_lines(inputs.lines(spark, data_dir)).drop("rejected_text")


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each quote file has the required columns and numeric prices and sales."""
    return quote_lines.check_files(inputs.lines(spark, data_dir))


def normalize_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the date strings in the quote files, flagging invalid ones."""
    return quote_lines.normalize_dates(inputs.lines(spark, data_dir))


def scan_quotes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the import folder from its archived lines, and read its accepted rows."""
    folder = new_scratch_path(spark, "import")
    quote_files.restore_files(inputs.lines(spark, data_dir), folder)
    files = quote_files.find_quote_files(spark, folder)
    return quote_lines.accepted_rows(quote_files.scan_files(files))


def scan_master_gbk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product master as GBK CSV, and read it back, mapping columns by header."""
    path = new_scratch_path(spark, "products")
    cpi_files.write_master(inputs.products(spark, data_dir), path)
    return cpi_files.read_master(spark, path).drop("row_seq")


def scan_dated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily prices as GBK files, and read them back with dates from the file names."""
    folder = new_scratch_path(spark, "prices")
    cpi_files.write_price_files(inputs.prices(spark, data_dir), folder)
    return add_date_from_file_name(
        cpi_files.PriceFiles(spark, folder).read().drop("row_seq")
    )


def sink_csv_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the index period's raw quotes as CSV partitioned by day, and read them back."""
    path = new_scratch_path(spark, "quotes")
    publish_quotes(inputs.quotes(spark, data_dir), path, INDEX_PERIOD)
    return published_quotes_table(spark, path).read()


def sink_csv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SKU summary as CSV, and read it back."""
    return publish_summary(
        inputs.sku_days(spark, data_dir), new_scratch_path(spark, "summary")
    )


def sink_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SKU index as JSON, and read it back."""
    sku_index = inputs.index_datasets(spark, data_dir).sku_index
    return publish_feed("sku_index", sku_index, new_scratch_path(spark, "feeds"))
