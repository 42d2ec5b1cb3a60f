"""Quote cleaning: drop invalid rows, remove price spikes, then deduplicate.

The order matters. The median is computed over all valid quotes, including duplicates and spikes,
and a duplicate is dropped only if an earlier quote passes the other rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from pricetide.functions.numeric import is_positive
from pricetide.operators.relational import keep_first, union_all
from pricetide.operators.skew import (
    Groups,
    GroupTransform,
    fits_one_task,
    apply_per_group_ordered,
    per_route,
    per_route_in_order,
    union_ordered,
)
from pricetide.schemas import QUOTE_KEY, SHOP_KEY, SKU_DAY_KEY
from pricetide.settings import INDEX_PERIOD, SPIKE_FACTOR, Period


def has_price() -> Column:
    return is_positive("price")


def has_sales() -> Column:
    """Zero sales are a valid observation; negative and missing sales are not."""
    return expr("sales >= 0")


def has_name() -> Column:
    """Check for a non-empty name. Names aren't trimmed, so whitespace-only names pass."""
    return expr("product_name != ''")


def is_valid(period: Period = INDEX_PERIOD) -> Column:
    """Return true for quotes that pass every row-level rule, and false or null otherwise."""
    return reduce(and_, _validity_rules(period).values())


def first_failed_rule(period: Period = INDEX_PERIOD) -> Column:
    """Return the name of the first row-level rule a quote fails, or null if all pass."""
    rules = _validity_rules(period).items()
    return coalesce(
        *(when(condition, None).otherwise(name) for name, condition in rules)
    )


def is_spike(factor: float = SPIKE_FACTOR) -> Column:
    """Check whether the price exceeds ``median_price * factor``. Low outliers aren't flagged."""
    return expr(f"price > median_price * {factor}")


def valid_quotes(quotes: DataFrame, period: Period = INDEX_PERIOD) -> DataFrame:
    return quotes.filter(is_valid(period))


def get_invalid_quotes(quotes: DataFrame, period: Period = INDEX_PERIOD) -> DataFrame:
    """Return quotes that fail row-level validation, with the first failed rule in ``reason``."""
    return quotes.withColumn("reason", first_failed_rule(period)).filter(
        "reason IS NOT NULL"
    )


def apply_basic_cleaning(df: DataFrame) -> DataFrame:
    """Apply only the warehouse's price, sales and name checks, keeping spikes and duplicates."""
    return df.filter(has_price() & has_sales() & has_name())


def deduplicate_quotes(quotes: DataFrame, separately: Sequence[str] = ()) -> DataFrame:
    """Keep the first ingested quote for each day, SKU and shop.

    Map-side deduplication sorts each task's entire input. For large inputs that is only worthwhile
    for hot keys, so other keys are first shuffled into partitions of bounded size.
    """
    if fits_one_task(quotes):
        return _deduplicate_by_ingest_order(quotes, separately)
    keys = (*QUOTE_KEY, *separately)
    return apply_per_group_ordered(
        quotes, keys, lambda df, _: _deduplicate_by_ingest_order(df, separately)
    )


def clean_quotes(
    quotes: DataFrame,
    period: Period = INDEX_PERIOD,
    spike_factor: float = SPIKE_FACTOR,
    separately: Sequence[str] = (),
    by_day: bool = False,
) -> DataFrame:
    """Clean quotes using each SKU's daily median price, preserving all columns.

    ``separately`` adds grouping keys, for example to clean two deliveries for a day independently.
    The median and deduplication share one shuffle. With ``by_day``, that shuffle produces
    partitions of bounded size that cover consecutive days.
    """
    splits = clean_quotes_split_by_skew(
        quotes, period, spike_factor, separately, by_day
    )
    return union_ordered(splits, "date") if by_day else union_all(splits)


def clean_quotes_split_by_skew(
    quotes: DataFrame,
    period: Period = INDEX_PERIOD,
    spike_factor: float = SPIKE_FACTOR,
    separately: Sequence[str] = (),
    by_day: bool = False,
) -> list[DataFrame]:
    """Return the rows of ``clean_quotes``, with any hot SKU-day keys in a separate DataFrame.

    The first DataFrame can be grouped by day and SKU without another shuffle, regardless of skew.
    """
    splits = _clean(quotes, period, SKU_DAY_KEY, spike_factor, separately, by_day)
    return [df.drop("median_price") for df in splits]


def clean_with_historical_median(
    quotes: DataFrame, period: Period = INDEX_PERIOD, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Clean quotes using each SKU's median across all days, returned in ``median_price``.

    Unlike a daily median, this can detect spikes on days with only one or two quotes.
    """
    return union_all(_clean(quotes, period, ["sku_id"], spike_factor))


def flag_spikes_and_duplicates(
    quotes: DataFrame, period: Period = INDEX_PERIOD, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return valid quotes with a ``reason``: 'spike', 'repeat', or null if cleaning keeps them."""

    def flag_shop_quotes(df: DataFrame, shop_groups: Groups) -> DataFrame:
        spike = is_spike(spike_factor)
        df = shop_groups.with_totals(
            df, kept_seq=F.min(when(~spike, col("ingest_seq")))
        )
        reason = when(spike, "spike").when(expr("ingest_seq > kept_seq"), "repeat")
        return df.withColumn("reason", reason).drop("median_price", "kept_seq")

    def flag_sku_day_quotes(df: DataFrame, sku_day_groups: Groups) -> DataFrame:
        df = sku_day_groups.with_median(df, "price", "median_price")
        return sku_day_groups.per_subgroup(df, SHOP_KEY, flag_shop_quotes)

    return union_all(
        _apply_per_valid_group(quotes, period, SKU_DAY_KEY, flag_sku_day_quotes)
    )


def rejected_quotes(
    quotes: DataFrame, period: Period = INDEX_PERIOD, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return the full rows that ``clean_quotes`` drops, with the first applicable ``reason``."""
    flagged = flag_spikes_and_duplicates(quotes, period, spike_factor)
    return get_invalid_quotes(quotes, period).unionByName(
        flagged.filter("reason IS NOT NULL")
    )


def reconcile_cleaning(
    quotes: DataFrame, period: Period = INDEX_PERIOD, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Compare daily row counts, sales and mean prices after light and full cleaning."""
    flagged = flag_spikes_and_duplicates(quotes, period, spike_factor)
    return flagged.groupBy("date").agg(
        expr("count(*) AS light_rows"),
        expr("count_if(reason IS NULL) AS full_rows"),
        expr("count_if(reason = 'spike') AS spike_rows"),
        expr("count_if(reason = 'repeat') AS repeat_rows"),
        expr("sum(sales) AS light_sales"),
        expr("sum(sales) FILTER (WHERE reason IS NULL) AS full_sales"),
        expr("avg(price) AS light_avg_price"),
        expr("avg(price) FILTER (WHERE reason IS NULL) AS full_avg_price"),
    )


def _validity_rules(period: Period) -> dict[str, Column]:
    return {
        "date": period.covers(),
        "sku": expr("sku_id IS NOT NULL"),
        "price": has_price(),
        "sales": has_sales(),
        "name": has_name(),
    }


def _deduplicate_by_ingest_order(
    quotes: DataFrame, separately: Sequence[str]
) -> DataFrame:
    return keep_first(quotes, (*QUOTE_KEY, *separately), "ingest_seq")


def _clean(
    quotes: DataFrame,
    period: Period,
    median_keys: Sequence[str],
    spike_factor: float,
    separately: Sequence[str] = (),
    ordered: bool = False,
) -> list[DataFrame]:
    def clean_groups(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.with_median(df, "price", "median_price")
        return _deduplicate_by_ingest_order(
            df.filter(~is_spike(spike_factor)), separately
        )

    return _apply_per_valid_group(
        quotes, period, (*median_keys, *separately), clean_groups, ordered
    )


def _apply_per_valid_group(
    quotes: DataFrame,
    period: Period,
    keys: Sequence[str],
    transform: GroupTransform,
    ordered: bool = False,
) -> list[DataFrame]:
    """Transform valid quotes by group. Sizing counts invalid rows too, to read only key columns."""
    sizing_df = quotes.filter(period.covers()).filter("sku_id IS NOT NULL")
    apply_grouped = per_route_in_order if ordered else per_route
    return apply_grouped(
        valid_quotes(quotes, period), keys, transform, sized_by=sizing_df
    )
