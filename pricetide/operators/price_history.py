"""File profiling and price change history for the daily CPI price files.

Rows are deduplicated to one observation per product and day before windowing, so each product's
window partition is bounded by the number of days, regardless of duplicates in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
)

from pricetide.functions.dates import month_start, price_file_date
from pricetide.functions.numeric import is_positive
from pricetide.operators.cpi import add_date_from_file_name


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return rows from dated files that have a product ID and a finite, positive price."""
    return add_date_from_file_name(prices).filter(
        isnotnull("product_id") & is_positive("price")
    )


def file_inventory(prices: DataFrame) -> DataFrame:
    """Profile each file: date, row, product, duplicate and invalid counts, and preceding date gap."""
    is_valid = isnotnull("product_id") & is_positive("price")
    file_stats = prices.groupBy("file_name").agg(
        price_file_date("file_name").alias("date"),
        expr("count(*) AS row_count"),
        expr("count(DISTINCT product_id) AS product_count"),
        expr("count(product_id) - count(DISTINCT product_id) AS repeat_rows"),
        count_if(~is_valid.eqNullSafe(True)).alias("unusable_rows"),
    )
    # Dated files (at most one per day) share a window partition. Each undated file gets its own.
    file_window = Window.partitionBy(expr("if(date IS NULL, file_name, NULL)")).orderBy(
        "date"
    )
    days_since_previous = datediff("date", lag("date").over(file_window))
    return file_stats.withColumn("missing_days_before", days_since_previous - 1)


def price_spells(prices: DataFrame) -> DataFrame:
    """Collapse each product's history into constant-price spells. Date gaps don't end a spell."""
    product_window = _product_history_window()
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_prices = _latest_daily_prices(filter_valid_prices(prices)).withColumns(
        {
            "position": row_number().over(product_window),
            "previous_price": lag("price").over(product_window),
            "previous_date": lag("date").over(product_window),
            "past_the_end": count("*").over(unbounded_window) + 1,
            "final_date": F.max("date").over(unbounded_window),
        }
    )
    spell_starts = numbered_prices.filter("price IS DISTINCT FROM previous_price")
    next_spell = lead(struct("position", "previous_date")).over(product_window)
    return spell_starts.withColumn("following", next_spell).selectExpr(
        "product_id",
        "date AS start_date",
        "coalesce(following.previous_date, final_date) AS end_date",
        "price",
        "coalesce(following.position, past_the_end) - position AS observed_days",
        "previous_price",
        "following IS NULL AS is_last",
    )


def change_frequency(price_relatives: DataFrame) -> DataFrame:
    """Compute the frequency and size of basket price changes per leaf category and month."""
    return (
        _latest_daily_prices(price_relatives.filter("price > 0"), "category_id")
        .withColumn("previous", lag("price").over(_product_history_window()))
        .filter("previous IS NOT NULL")
        .groupBy("category_id", month_start("date").alias("month"))
        .agg(
            expr("count(*) AS comparisons"),
            expr("count_if(price > previous) AS rises"),
            expr("count_if(price < previous) AS falls"),
            expr("count_if(price != previous) / count(*) AS change_share"),
            expr(
                "avg(abs(ln(price / previous))) FILTER (WHERE price != previous)"
            ).alias("mean_change_size"),
        )
    )


def _latest_daily_prices(prices: DataFrame, *product_attributes: str) -> DataFrame:
    return prices.groupBy("product_id", "date", *product_attributes).agg(
        expr("max_by(price, row_seq) AS price")
    )


def _product_history_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("date")
