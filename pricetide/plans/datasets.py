"""Build the sales-weighted index datasets from the index operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from pricetide.operators import rankings, reports, sales_index, summaries
from pricetide.operators.cleaning import clean_quotes_split_by_skew
from pricetide.runtime.scratch import materialize
from pricetide.runtime.session import run_concurrently
from pricetide.settings import BASE_DATE, INDEX_PERIOD, Period


def category_levels_from_quotes(
    quotes: DataFrame, period: Period = INDEX_PERIOD, base_date: date = BASE_DATE
) -> DataFrame:
    """Compute category levels directly from raw quotes, for jobs that need no other dataset.

    Only the base prices are materialized. They come from a second scan limited to the base date.
    """
    sku_daily = summaries.sku_daily(clean_quotes_split_by_skew(quotes, period))
    base_prices = sales_index.materialize_base_prices(sku_daily, base_date)
    return sales_index.category_levels(sku_daily, base_prices)


def base_prices_if_outside_period(
    quotes: DataFrame, period: Period, base_date: date
) -> DataFrame | None:
    """Compute base prices from raw quotes, or return None if the period includes the base date."""
    if base_date in period:
        return None
    base_summary = summaries.sku_daily(
        clean_quotes_split_by_skew(quotes, Period.of(base_date))
    )
    return sales_index.materialize_base_prices(base_summary, base_date)


def build_publishable_datasets(
    quotes: DataFrame, period: Period, base_date: date
) -> IndexDatasets:
    """Build the datasets for a period, whether or not it includes the base date.

    Raises ``ValueError`` if there are quotes but no base prices, as every index would then be 0.
    """
    base_prices = base_prices_if_outside_period(quotes, period, base_date)
    datasets = IndexDatasets(
        clean_quotes_split_by_skew(quotes, period), base_date, base_prices
    )
    if datasets.base.isEmpty() and not datasets.sku_daily_summary.isEmpty():
        raise ValueError(
            f"the quotes have no usable price on the base date {base_date}"
        )
    return datasets


class IndexDatasets:
    """Summaries, indices and reports that share one pass over the clean quotes.

    The SKU summary is materialized on construction, and all other datasets are derived from it.
    Pass ``base_prices`` when the quotes don't include the base date.
    """

    def __init__(
        self,
        clean_quotes: DataFrame | Sequence[DataFrame],
        base_date: date = BASE_DATE,
        base_prices: DataFrame | None = None,
    ):
        self.sku_daily_summary = materialize(summaries.sku_daily(clean_quotes))
        if base_prices is None:
            base_prices = sales_index.base_prices(self.sku_daily_summary, base_date)
        self.base, self.base_date = base_prices, base_date

    def compute_indices(self) -> None:
        """Materialize the SKU and category indices concurrently instead of on first access."""
        spark = self.sku_daily_summary.sparkSession
        run_concurrently(spark, lambda: self.sku_index, lambda: self._category_levels)

    @cached_property
    def category_daily_summary(self) -> DataFrame:
        return summaries.category_daily(self.sku_daily_summary)

    @cached_property
    def overall_daily_summary(self) -> DataFrame:
        return summaries.overall_daily(self.sku_daily_summary)

    @cached_property
    def sku_index(self) -> DataFrame:
        return materialize(sales_index.sku_index(self.sku_daily_summary, self.base))

    @cached_property
    def category_index(self) -> DataFrame:
        return sales_index.category_index(self._category_levels)

    @cached_property
    def overall_index(self) -> DataFrame:
        return sales_index.overall_index(self._category_levels)

    @cached_property
    def all_indices(self) -> DataFrame:
        """Union of the three index levels. Meant to be read once: SKU rows aren't materialized."""
        overall_df, sku_df = run_concurrently(
            self.sku_daily_summary.sparkSession,
            lambda: self.overall_index,
            lambda: sales_index.sku_index(self.sku_daily_summary, self.base),
        )
        return sales_index.union_index_levels(overall_df, self.category_index, sku_df)

    @cached_property
    def top_movers(self) -> DataFrame:
        return rankings.top_movers(self.sku_index, self.base_date)

    @cached_property
    def daily_report(self) -> DataFrame:
        return reports.daily_report(self.overall_index, self.overall_daily_summary)

    @cached_property
    def _category_levels(self) -> DataFrame:
        return materialize(
            sales_index.category_levels(self.sku_daily_summary, self.base)
        )
