"""Format datasets as dashboard records with camelCase field names."""

from __future__ import annotations

from pyspark.sql import DataFrame

_DATE_TEXT = "CAST(date AS string) AS date"
_CHANGE = "change_pct AS changePct"
_SKU = ("sku_id AS skuId", "product_name AS productName", "category_l1 AS category")

# The fields of each dashboard feed, selected from the dataset of the same name.
DASHBOARD_FEEDS = {
    "overall_index": (_DATE_TEXT, "index", _CHANGE),
    "category_index": (_DATE_TEXT, "category", "index", _CHANGE),
    "sku_index": (_DATE_TEXT, *_SKU, "index"),
    "top_movers": (_DATE_TEXT, *_SKU, _CHANGE),
}


def daily_report(overall_index: DataFrame, daily_summary: DataFrame) -> DataFrame:
    """Return each day's overall index, index change, SKU count, total sales and mean price."""
    return overall_index.join(daily_summary, "date", "left").selectExpr(
        _DATE_TEXT,
        "index AS overallIndex",
        _CHANGE,
        "total_skus AS totalSkus",
        "total_sales AS totalSales",
        "avg_price AS avgPrice",
    )


def dashboard_records(feed: str, dataset: DataFrame) -> DataFrame:
    """Select a dashboard feed's fields from its index dataset."""
    return dataset.selectExpr(*DASHBOARD_FEEDS[feed])
