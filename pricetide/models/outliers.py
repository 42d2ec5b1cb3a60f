"""Detect outlier quotes that the fixed, one-sided spike rule misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, lit, sqrt, zeroifnull

from pricetide.operators.skew import Groups, join_lookup, apply_per_group, with_median
from pricetide.runtime.scratch import materialize
from pricetide.schemas import QUOTE_KEY, SHOP_KEY

TRIM_DEVIATIONS = 3
TRIM_PASSES = 10

# Prevents floating-point noise from trimming a price that lies exactly on the threshold.
_TRIM_TOLERANCE = 1e-9

# Quotes with an absolute z-score above this threshold are flagged for review.
REVIEW_SCORE_THRESHOLD = 5

# Training excludes prices that differ from their SKU's median by more than this factor.
_TRAINING_RANGE = 3

# Shrinkage pseudo-count: the prior dominates until a SKU, shop or weekday has about this many
# quotes.
_PRIOR_QUOTES = 10

# Lower bound on the residual standard deviation of a SKU's log price and log sales.
_MIN_STDDEV = 0.02

_MEASURES = ("price", "sales")


def trim_price_bands(
    valid_quotes: DataFrame,
    num_stddevs: float = TRIM_DEVIATIONS,
    passes: int = TRIM_PASSES,
) -> DataFrame:
    """Compute each SKU's plausible price band by iterative sigma clipping of log prices.

    Quotes are pre-aggregated by SKU and price, and all passes reuse one shuffle of those counts.
    Once a pass drops nothing, later passes are no-ops, so no early exit is needed.
    """

    def trim_outliers(price_counts: DataFrame, sku_groups: Groups) -> DataFrame:
        # ``offset`` is the log price minus the last mean, which keeps the sum of squares
        # numerically stable.
        price_counts = sku_groups.with_totals(price_counts, centre=avg("offset"))
        price_counts = price_counts.withColumn("offset", expr("offset - centre"))
        aggregates = {
            "n": F.sum("kept"),
            "total": expr("sum(kept * offset)"),
            "squares": expr("sum(kept * offset * offset)"),
        }
        stddev = "sqrt(greatest(squares / n - pow(total / n, 2), 0))"
        is_outlier = (
            f"abs(offset - total / n) > {num_stddevs} * {stddev} + {_TRIM_TOLERANCE}"
        )
        for pass_number in range(1, passes + 1):
            trimmed = sku_groups.with_totals(price_counts, **aggregates).selectExpr(
                "sku_id",
                "price",
                "quotes",
                "offset - total / n AS offset",
                f"if({is_outlier}, 0, kept) AS kept",
                f"if({is_outlier} AND kept > 0, {pass_number}, dropped_in) AS dropped_in",
            )
            price_counts = sku_groups.end_pass(trimmed)
        return price_counts

    price_counts = (
        valid_quotes.groupBy("sku_id", "price")
        .agg(expr("count(*) AS quotes"))
        .selectExpr("*", "ln(price) AS offset", "quotes AS kept", "0 AS dropped_in")
    )
    return (
        apply_per_group(materialize(price_counts), ["sku_id"], trim_outliers)
        .groupBy("sku_id")
        .agg(
            expr("sum(kept) AS kept_rows"),
            expr("sum(quotes - kept) AS dropped_rows"),
            expr("max(dropped_in) AS rounds"),
            expr("min(price) FILTER (WHERE kept > 0) AS low_price"),
            expr("max(price) FILTER (WHERE kept > 0) AS high_price"),
        )
    )


def score_quotes(
    valid_quotes: DataFrame, review_threshold: float = REVIEW_SCORE_THRESHOLD
) -> DataFrame:
    """Score each valid quote by how far its price and sales deviate from their expected values.

    Log price and log sales are modelled as a SKU level plus a weekday-and-promotion effect plus
    a shop effect. ``price_z`` and ``sales_z`` are the residuals divided by the SKU's residual
    standard deviation, and ``anomaly_score`` is the larger absolute value. A SKU, day type or shop
    with no training quotes has an effect of zero, so its quotes are scored against the rest.
    """
    quotes = valid_quotes.selectExpr(
        "ingest_seq",
        *QUOTE_KEY,
        "price",
        "sales",
        "2 * weekday(date) + int(is_promo <=> 1) AS day_kind",
        "xxhash64(platform, isnull(platform), shop_id) AS shop",
        "ln(price) AS price_residual",
        "log1p(sales) AS sales_residual",
    )
    features = quotes.drop("ingest_seq", "date", *SHOP_KEY, "sales")
    train_quotes = materialize(
        with_median(features, ["sku_id"], "price", "median_price").filter(
            f"price BETWEEN median_price / {_TRAINING_RANGE} AND median_price * {_TRAINING_RANGE}"
        )
    )
    for key, prior_count in (
        ("sku_id", 0),
        ("day_kind", _PRIOR_QUOTES),
        ("shop", _PRIOR_QUOTES),
    ):
        effects = _estimate_effects(train_quotes, key, prior_count)
        train_quotes = _subtract_effects(train_quotes, effects, key)
        quotes = _subtract_effects(quotes, effects, key)

    return (
        _with_residual_stddevs(quotes, train_quotes)
        .selectExpr(
            "ingest_seq",
            *QUOTE_KEY,
            "price",
            "sales",
            "exp(ln(price) - price_residual) AS expected_price",
            "greatest(expm1(log1p(sales) - sales_residual), 0) AS expected_sales",
            "price_residual / price_spread AS price_z",
            "sales_residual / sales_spread AS sales_z",
        )
        .withColumn("anomaly_score", expr("greatest(abs(price_z), abs(sales_z))"))
        .withColumn("needs_review", expr(f"anomaly_score > {review_threshold}"))
    )


def _estimate_effects(train_quotes: DataFrame, key: str, prior_count: int) -> DataFrame:
    """Compute the mean residuals per key, shrunk towards 0 by a pseudo-count of ``prior_count``."""
    effect_exprs = (
        expr(f"sum({name}_residual) / (count(*) + {prior_count}) AS {name}_effect")
        for name in _MEASURES
    )
    return materialize(train_quotes.groupBy(key).agg(*effect_exprs))


def _subtract_effects(quotes: DataFrame, effects: DataFrame, key: str) -> DataFrame:
    residuals = {
        f"{name}_residual": expr(f"{name}_residual - coalesce({name}_effect, 0)")
        for name in _MEASURES
    }
    return (
        join_lookup(quotes, effects, [key], "left")
        .withColumns(residuals)
        .select(quotes.columns)
    )


def _with_residual_stddevs(quotes: DataFrame, train_quotes: DataFrame) -> DataFrame:
    """Add each SKU's residual standard deviations, shrunk towards the pooled estimates."""
    sums_of_squares = (
        expr(f"sum(pow({name}_residual, 2)) AS {name}_squares") for name in _MEASURES
    )
    sku_stats = materialize(
        train_quotes.groupBy("sku_id").agg(expr("count(*) AS quotes"), *sums_of_squares)
    )
    pooled_variances = sku_stats.selectExpr(
        *(f"sum({name}_squares) / sum(quotes)" for name in _MEASURES)
    ).first()

    stddev_cols = {}
    for name, variance in zip(_MEASURES, pooled_variances):
        squares_with_prior = zeroifnull(f"{name}_squares") + _PRIOR_QUOTES * (
            variance or 0.0
        )
        stddev = sqrt(squares_with_prior / (zeroifnull("quotes") + _PRIOR_QUOTES))
        stddev_cols[f"{name}_spread"] = greatest(stddev, lit(_MIN_STDDEV))
    return join_lookup(quotes, sku_stats, ["sku_id"], "left").withColumns(stddev_cols)
