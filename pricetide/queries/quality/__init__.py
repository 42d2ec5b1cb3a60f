"""Data quality queries: the full quality gate and individual checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import quality
from pricetide.operators.sales_index import overall_index
from pricetide.plans.datasets import category_levels_from_quotes
from pricetide.plans.quality_gate import run_quality_gate
from pricetide.queries import inputs
from pricetide.runtime.scratch import new_scratch_path
from pricetide.settings import BASE_DATE, Period
from pricetide.sources.tables import read_table


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eleven checks, record whether the load may be published, and return the report."""
    known_domains = read_table(spark, data_dir, "known_domains")
    return run_quality_gate(
        inputs.quotes(spark, data_dir), known_domains, new_scratch_path(spark, "gate")
    ).report


def unknown_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories and platforms in the raw quotes that are not in the configured lists."""
    known_domains = read_table(spark, data_dir, "known_domains")
    return quality.unknown_domain_values(inputs.quotes(spark, data_dir), known_domains)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day of the index period with its flags, quote count and SKU count."""
    return quality.calendar_coverage(inputs.quotes(spark, data_dir))


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw quotes with a missing date, SKU or platform, or a date outside the period."""
    return quality.check_keys(inputs.quotes(spark, data_dir))


def check_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned quotes that violate the price, sales or name rule."""
    return quality.check_clean(inputs.clean(spark, data_dir))


def sku_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of SKUs retained after cleaning and whether it meets the threshold."""
    return quality.check_sku_coverage(
        inputs.quotes(spark, data_dir), inputs.clean(spark, data_dir)
    )


def check_base_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall index on the base date and whether it equals 100."""
    category_levels = category_levels_from_quotes(
        inputs.quotes(spark, data_dir), Period.of(BASE_DATE)
    )
    return quality.check_base_index(overall_index(category_levels))
