"""Market pricing metrics: rolling statistics, price dispersion across shops, and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, ln, try_divide, unix_date

from pricetide.operators.relational import keep_first
from pricetide.operators.skew import Groups, apply_per_group
from pricetide.operators.summaries import filter_categorised, daily_price_and_units
from pricetide.runtime.scratch import materialize
from pricetide.schemas import LISTING_KEY, QUOTE_KEY, SHOP_KEY, SKU_DAY_KEY

REGULAR_PRICE_DAYS = 30


def rolling_price_stats(clean_quotes: DataFrame) -> DataFrame:
    """Return each SKU's daily price with rolling statistics over 7 and 28 calendar days."""
    sku_window = Window.partitionBy("sku_id").orderBy(unix_date("date"))
    window_7d = sku_window.rangeBetween(-6, 0)
    window_28d = sku_window.rangeBetween(-27, 0)
    price_7d_ago = F.max("price").over(sku_window.rangeBetween(-7, -7))
    return daily_price_and_units(clean_quotes).select(
        "sku_id",
        "date",
        "price",
        avg("price").over(window_7d).alias("mean_7d"),
        avg("price").over(window_28d).alias("mean_28d"),
        F.min("price").over(window_28d).alias("low_28d"),
        F.max("price").over(window_28d).alias("high_28d"),
        count("*").over(window_28d).alias("days_28d"),
        try_divide("price", price_7d_ago).alias("week_ratio"),
    )


def price_dispersion(clean_quotes: DataFrame) -> DataFrame:
    """Return the price range, median and cheapest offer per SKU and day with multiple offers."""

    def summarize_offers(offers: DataFrame, groups: Groups) -> DataFrame:
        offers = groups.with_median(offers, "price", "median_price")
        offers = groups.with_totals(
            offers, offer_count=count("*"), high_price=F.max("price")
        )
        return keep_first(
            offers.filter("offer_count > 1"), SKU_DAY_KEY, "price", "ingest_seq"
        )

    offers = materialize(clean_quotes.select("ingest_seq", *QUOTE_KEY, "price"))
    return apply_per_group(offers, SKU_DAY_KEY, summarize_offers).selectExpr(
        *SKU_DAY_KEY,
        "offer_count",
        "price AS low_price",
        "median_price",
        "high_price",
        "high_price / price AS spread_ratio",
        "platform AS cheapest_platform",
        "shop_id AS cheapest_shop_id",
    )


def shop_price_levels(clean_quotes: DataFrame) -> DataFrame:
    """Compute each shop's price level relative to competitors for the same SKU and day.

    ``price_level`` is 100 times the geometric mean ratio of the shop's price to the geometric mean
    of the other offers. Excluding the shop's own offer prevents SKUs with few offers from biasing
    every shop towards 100.
    """

    def add_offer_stats(offers: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_totals(
            offers, offers=count("*"), log_total=F.sum(ln("price")), low=F.min("price")
        )

    shop_offers = materialize(
        clean_quotes.dropna(subset=SHOP_KEY).select(*QUOTE_KEY, "price")
    )
    log_ratio = "ln(price) - (log_total - ln(price)) / (offers - 1)"
    return (
        apply_per_group(shop_offers, SKU_DAY_KEY, add_offer_stats)
        .filter("offers > 1")
        .groupBy(*SHOP_KEY)
        .agg(
            expr("count(*) AS compared_quotes"),
            expr(f"100 * exp(avg({log_ratio})) AS price_level"),
            expr("count_if(price = low) / count(*) AS cheapest_share"),
        )
    )


def promotion_effect(clean_quotes: DataFrame) -> DataFrame:
    """Compute promoted-to-regular price and sales ratios per category, for SKUs quoted both ways."""
    return (
        filter_categorised(clean_quotes)
        .groupBy("category", "sku_id")
        .agg(
            expr("avg(price) FILTER (WHERE is_promo = 1) AS promoted_price"),
            expr("avg(sales) FILTER (WHERE is_promo = 1) AS promoted_sales"),
            expr("avg(price) FILTER (WHERE is_promo = 0) AS regular_price"),
            expr("avg(sales) FILTER (WHERE is_promo = 0) AS regular_sales"),
        )
        .filter("promoted_price IS NOT NULL AND regular_price IS NOT NULL")
        .groupBy("category")
        .agg(
            expr("count(*) AS sku_count"),
            expr("exp(avg(ln(promoted_price / regular_price))) AS price_ratio"),
            expr("try_divide(sum(promoted_sales), sum(regular_sales)) AS sales_ratio"),
        )
    )


def false_discounts(
    clean_quotes: DataFrame, lookback_days: int = REGULAR_PRICE_DAYS
) -> DataFrame:
    """Return promoted quotes priced at or above the listing's lowest recent regular price.

    Cleaning deduplicates to one quote per listing and day, so the size of each window partition
    is bounded by the number of days.
    """
    lookback_window = (
        Window.partitionBy(*LISTING_KEY)
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    regular_price = expr("if(is_promo = 0, price, NULL)")
    return (
        clean_quotes.filter(
            "platform IS NOT NULL AND shop_id IS NOT NULL AND is_promo IN (0, 1)"
        )
        .withColumn("regular_price", regular_price)
        .withColumns(
            {
                "regular_low": F.min("regular_price").over(lookback_window),
                "regular_days": count("regular_price").over(lookback_window),
            }
        )
        .filter("is_promo = 1 AND price >= regular_low")
        .select("ingest_seq", *QUOTE_KEY, "price", "regular_low", "regular_days")
    )
