"""Estimate price elasticity and the effect of promotions on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, ln

from pricetide.operators.skew import with_median
from pricetide.operators.summaries import filter_categorised
from pricetide.runtime.scratch import materialize
from pricetide.schemas import LISTING_KEY

# Quotes that differ from their SKU's median price by more than this factor are dropped as errors.
PRICE_RANGE = 2

# The price and promotion effects are not identifiable below this variation or above this
# squared correlation.
_MIN_VARIATION = 1e-9
_MAX_COLLINEARITY = 0.999999

_CROSS_PRODUCTS = {
    "price_price": ("log_price", "log_price"),
    "price_promo": ("log_price", "is_promo"),
    "promo_promo": ("is_promo", "is_promo"),
    "price_sales": ("log_price", "log_sales"),
    "promo_sales": ("is_promo", "log_sales"),
}


def price_elasticity(clean_quotes: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log sales on log price and the promotion flag per category.

    The model has listing fixed effects, so it uses only within-listing variation. It is solved in
    closed form from the sums of five cross products, centred on each listing's means.
    """
    quotes = materialize(
        clean_quotes.select(*LISTING_KEY, "category_l1", "price", "sales", "is_promo")
    )
    listing_stats = (
        filter_categorised(with_median(quotes, ["sku_id"], "price", "median_price"))
        .filter(
            f"price BETWEEN median_price / {PRICE_RANGE} AND median_price * {PRICE_RANGE}"
        )
        .filter("sales > 0 AND is_promo IN (0, 1)")
        .withColumns({"log_price": ln("price"), "log_sales": ln("sales")})
        .groupBy("category", *LISTING_KEY)
        .agg(
            expr("count(*) AS quote_count"),
            *(
                expr(f"count(*) * covar_pop({x}, {y}) AS {name}")
                for name, (x, y) in _CROSS_PRODUCTS.items()
            ),
        )
    )
    determinant = expr(f"""CASE WHEN least(price_price, promo_promo) >= {_MIN_VARIATION}
                  AND pow(price_promo, 2) <= {_MAX_COLLINEARITY} * price_price * promo_promo
                 THEN price_price * promo_promo - pow(price_promo, 2) END""")
    return (
        listing_stats.groupBy("category")
        .agg(
            expr("count(*) AS listing_count"),
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("quote_count", *_CROSS_PRODUCTS)
            ),
        )
        .withColumn("determinant", determinant)
        .selectExpr(
            "category",
            "quote_count",
            "listing_count",
            "(promo_promo * price_sales - price_promo * promo_sales) / determinant AS elasticity",
            "(price_price * promo_sales - price_promo * price_sales) / determinant AS promo_effect",
        )
    )
