"""The main job: transform raw quotes into clean quotes, daily summaries, indices and feeds.

It publishes ten datasets in four layers under its output root::

    ods/product_price_raw/dt=DATE/      raw quotes (CSV)
    dwd/product_price_clean/dt=DATE/    clean quotes (CSV)
    dws/*_daily_summary/                SKU, category and overall summaries (CSV)
    ads/                                three indices, top movers and the daily report (JSON)

Large runs gzip their CSV and JSON Lines files: see ``formats.get_compression_options``.
"""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.cleaning import clean_quotes_split_by_skew
from pricetide.operators.quality import conform_quotes
from pricetide.operators.relational import row_counts
from pricetide.operators.skew import union_ordered
from pricetide.plans.datasets import IndexDatasets, base_prices_if_outside_period
from pricetide.plans.feeds import index_feeds, publish_feeds
from pricetide.runtime.scratch import computed_once, scratch_scope
from pricetide.runtime.session import RowCounter, run_concurrently
from pricetide.schemas import QUOTES
from pricetide.settings import BASE_DATE, INDEX_PERIOD, Period
from pricetide.sources import formats
from pricetide.sources.day_table import DatePartitionedTable

log = logging.getLogger(__name__)

RAW = "ods/product_price_raw"
CLEAN = "dwd/product_price_clean"


@dataclass(frozen=True)
class SalesIndexRunResult:
    """A run's daily report, read back from its feed, and the row count of each dataset."""

    daily_report: DataFrame
    row_counts: dict[str, int]

    @property
    def removed_by_cleaning(self) -> int:
        return self.row_counts[RAW] - self.row_counts[CLEAN]


def run_sales_index(
    quotes: DataFrame,
    root: str,
    period: Period = INDEX_PERIOD,
    base_date: date = BASE_DATE,
) -> SalesIndexRunResult:
    """Publish all datasets for a period, or for a single day given as ``Period.of(day)``.

    Overwrites the period's raw and clean partitions, and all summaries and feeds. For incremental
    daily loads, use ``pricetide.plans.store``.
    """
    spark = quotes.sparkSession
    quotes = conform_quotes(quotes).select(QUOTES.names)
    raw_df = quotes.filter(period.covers())
    options = formats.get_compression_options(raw_df)
    clean_table = published_quotes_table(spark, f"{root}/{CLEAN}")
    with scratch_scope(spark):
        base_prices = base_prices_if_outside_period(quotes, period, base_date)
        # Release the intermediate clean quotes to free disk space before writing the other layers.
        with ExitStack() as stack:
            splits = clean_quotes_split_by_skew(raw_df, period, by_day=True)
            clean_dfs = [stack.enter_context(computed_once(df)) for df in splits]
            ordered_df = union_ordered(clean_dfs, "date")
            clean_count, datasets = run_concurrently(
                spark,
                lambda: clean_table.replace(
                    ordered_df, period.days(), in_place=True, **options
                ),
                lambda: IndexDatasets(clean_dfs, base_date, base_prices),
            )
        raw_count, (report, derived_counts) = run_concurrently(
            spark,
            lambda: publish_quotes(raw_df, f"{root}/{RAW}", period),
            lambda: _publish_derived(datasets, root, **options),
        )
    result = SalesIndexRunResult(
        report, {RAW: raw_count, CLEAN: clean_count, **derived_counts}
    )
    for dataset, count in result.row_counts.items():
        log.info("%s: %d rows", dataset, count)
    log.info("cleaning removed %d rows", result.removed_by_cleaning)
    return result


def published_quotes_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, QUOTES, "csv", sorted_by=["sku_id"])


def publish_quotes(quotes: DataFrame, path: str, period: Period) -> int:
    """Overwrite the period's partitions in a CSV quotes table and return the written row count."""
    table = published_quotes_table(quotes.sparkSession, path)
    period_df = quotes.filter(period.covers())
    return table.replace_from_scan(
        period_df, period.days(), **formats.get_compression_options(period_df)
    )


def publish_summary(summary: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV summary and read it back."""
    formats.write_csv(summary, path)
    return formats.read_csv(summary.sparkSession, path, summary.schema)


def _publish_derived(
    datasets: IndexDatasets, root: str, **options: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write summaries and feeds. Return the published daily report and row counts by dataset."""
    feed_counters = {name: RowCounter(df) for name, df in index_feeds(datasets).items()}
    summary_counters = {
        "dws/sku_daily_summary": RowCounter(datasets.sku_daily_summary),
        "dws/category_daily_summary": RowCounter(datasets.category_daily_summary),
        "dws/overall_daily_summary": RowCounter(datasets.overall_daily_summary),
    }
    published_feeds, *_ = run_concurrently(
        datasets.sku_daily_summary.sparkSession,
        lambda: publish_feeds(
            {name: counter.rows for name, counter in feed_counters.items()},
            root,
            **options,
        ),
        *(
            partial(formats.write_csv, counter.rows, f"{root}/{path}", **options)
            for path, counter in summary_counters.items()
        ),
    )
    counters = summary_counters | {
        f"ads/{name}": counter for name, counter in feed_counters.items()
    }
    return published_feeds["daily_report"], {
        path: counter.count() for path, counter in counters.items()
    }
