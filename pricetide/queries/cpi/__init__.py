"""The fixed-weight consumer price index: basket, indices, audits and price histories."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import basket, cpi, price_history
from pricetide.queries import inputs
from pricetide.runtime.session import run_concurrently
from pricetide.settings import BASKET_RULES
from pricetide.sources.tables import read_table

# The date on which the index is chain-linked to the revised basket.
LINK_DATE = date(2026, 1, 1)


def last_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product master, keeping the last row per product."""
    master = basket.deduplicate_master(inputs.products(spark, data_dir))
    return master.select("product_id", "category_id", "weight")


def leaf_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in leaf categories, with product and category weights."""
    categories = inputs.categories(spark, data_dir)
    return basket.leaf_products(categories, inputs.products(spark, data_dir))


def cpi_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf products listed on the base date, with base prices and weights."""
    return basket.build_basket(*inputs.cpi_tables(spark, data_dir))


def cpi_price_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each basket product's daily price as a percentage of its base price."""
    key_columns = ["row_seq", "date", "product_id", "category_id"]
    value_columns = ["price", "base_price", "relative", "product_weight"]
    return inputs.price_relatives(spark, data_dir).select(*key_columns, *value_columns)


def cpi_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily index for each leaf category."""
    return inputs.leaf_indices(spark, data_dir)


def cpi_overall_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published daily index directly from the source tables."""
    return cpi.rounded_index_series(*inputs.prices_and_basket(spark, data_dir))


def cpi_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each leaf category's contribution, in points, to the daily index change from 100."""
    return cpi.contributions(inputs.leaf_indices(spark, data_dir))


def cpi_hierarchy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily leaf category indices to every group and division."""
    leaf_indices, ancestors = run_concurrently(
        spark,
        lambda: inputs.leaf_indices(spark, data_dir),
        lambda: basket.category_ancestors(inputs.categories(spark, data_dir)),
    )
    return cpi.hierarchy_index(leaf_indices, ancestors)


def cpi_monthly_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month and year-on-year inflation for each leaf category."""
    return cpi.monthly_inflation(inputs.leaf_indices(spark, data_dir))


def cpi_carry_forward_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily index with missing prices forward-filled for up to 30 days."""
    return cpi.carry_forward_index(
        cpi.join_prices_to_basket(*inputs.prices_and_basket(spark, data_dir))
    )


def cpi_reweighted_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-link the index: use the old basket through the link date, then the revised one."""
    categories, products, prices = inputs.cpi_tables(spark, data_dir)
    revised_products = basket.apply_master_revisions(
        products, read_table(spark, data_dir, "basket_revisions")
    )
    rebased_rules = replace(BASKET_RULES, base_date=LINK_DATE)
    old_basket, new_basket = run_concurrently(
        spark,
        lambda: basket.build_basket(categories, products, prices),
        lambda: basket.build_basket(
            categories, revised_products, prices, rebased_rules
        ),
    )
    return cpi.relinked_index(prices, old_basket, new_basket, LINK_DATE)


def cpi_basket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price coverage of each leaf category's basket."""
    prices, fixed_basket = inputs.prices_and_basket(spark, data_dir)
    return cpi.basket_coverage(cpi.price_relatives(prices, fixed_basket), fixed_basket)


def cpi_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows that the index would drop, override or assign a default weight."""
    return basket.audit_masters(*inputs.cpi_tables(spark, data_dir))


def price_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each price file's date, size, data quality issues and preceding date gap."""
    return price_history.file_inventory(inputs.prices(spark, data_dir))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price spells (periods of unchanged price)."""
    return price_history.price_spells(inputs.prices(spark, data_dir))


def price_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and size of basket price changes per leaf category and month."""
    return price_history.change_frequency(inputs.price_relatives(spark, data_dir))
