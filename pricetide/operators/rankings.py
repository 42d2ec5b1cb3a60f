"""Top-N queries over summaries and indices. Sort keys break all ties, so results are deterministic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from pricetide.operators.relational import top_n_per_group
from pricetide.schemas import LABEL_COLUMNS, SKU_SUMMARY_KEY
from pricetide.settings import BASE_DATE, MOVERS_PER_DAY

_SKU_COLUMNS = ("sku_id", "product_name", "avg_price", "total_sales")


def top_movers(
    sku_index: DataFrame, base_date: date = BASE_DATE, per_day: int = MOVERS_PER_DAY
) -> DataFrame:
    """Return each day's top gainers (``side`` 'gain') and losers ('loss'), excluding the base date.

    Changes are not filtered by sign, so a SKU can appear on both sides when few prices change.
    """
    candidates = sku_index.filter(col("date") != base_date).selectExpr(
        "*",
        "stack(2, 'gain', 0 - change_pct, 'loss', change_pct) AS (side, rank_value)",
    )
    order_by = ["rank_value", "sku_id", *LABEL_COLUMNS, "base_price", "prev"]
    return top_n_per_group(candidates, ["date", "side"], order_by, per_day // 2).drop(
        "rank_value"
    )


def first_days(daily_summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the earliest ``count`` days of the market summary."""
    columns = ["date", "avg_price", "total_sales", "total_skus", "total_records"]
    return daily_summary.select(columns).orderBy("date").limit(count)


def first_category_days(category_summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows of the category summary, ordered by date and category."""
    columns = ["date", "category", "avg_price", "total_sales"]
    return category_summary.select(columns).orderBy("date", "category").limit(count)


def get_earliest_quotes(quotes: DataFrame, count: int = 50) -> DataFrame:
    """Return the first quotes in ingestion order, as a deterministic sample for smoke tests."""
    return quotes.orderBy("ingest_seq").limit(count)


def top_sku_days(sku_summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the daily SKU summary rows with the highest sales. A SKU can appear for several days."""
    order_by = [desc("total_sales"), *SKU_SUMMARY_KEY]
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return (
        sku_summary.orderBy(*order_by)
        .limit(count)
        .select(row_number, "date", *_SKU_COLUMNS)
    )


def category_ranking(category_index: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top categories by index change. ``date`` filters push down to the scan."""
    ranked = top_n_per_group(
        category_index, ["date"], [desc("change_pct"), "category"], count
    )
    return ranked.selectExpr(
        "date",
        "place",
        "category AS dimension_value",
        "index AS index_value",
        "change_pct",
    )


def category_best_sellers(sku_summary: DataFrame, count: int = 20) -> DataFrame:
    """Return the best-selling rows per day and category. Filters on either push down to the scan."""
    order_by = [desc("total_sales"), "sku_id", "product_name", "category_l2", "brand"]
    ranked = top_n_per_group(sku_summary, ["date", "category_l1"], order_by, count)
    return ranked.selectExpr("date", "category_l1 AS category", "place", *_SKU_COLUMNS)
