"""Publish JSON feeds under ``ROOT/ads``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from pricetide.operators.reports import DASHBOARD_FEEDS, dashboard_records
from pricetide.plans.datasets import IndexDatasets, build_publishable_datasets
from pricetide.runtime.session import run_concurrently
from pricetide.settings import BASE_DATE, INDEX_PERIOD, Period
from pricetide.sources import formats

# This feed grows with the catalogue, so it is a JSON Lines directory instead of a single array.
_JSON_LINES_FEED = "sku_index"


def index_feeds(datasets: IndexDatasets) -> dict[str, DataFrame]:
    """Return the five full feeds keyed by name, with rows in output order."""
    datasets.compute_indices()
    return {
        "overall_index": datasets.overall_index.drop("prev").orderBy("date"),
        "category_index": datasets.category_index.orderBy("date", "category"),
        "sku_index": datasets.sku_index,
        "top_movers": datasets.top_movers.orderBy(
            "date", desc("change_pct"), "side", "place"
        ),
        "daily_report": datasets.daily_report.orderBy("date"),
    }


def publish_feed(name: str, df: DataFrame, root: str, **options: str) -> DataFrame:
    """Overwrite one feed and read it back with the same schema.

    ``options`` apply only to the JSON Lines writer. A JSON array is always one uncompressed file.
    """
    spark = df.sparkSession
    if name == _JSON_LINES_FEED:
        formats.write_json_lines(df, f"{root}/ads/{name}", **options)
        return formats.read_json_lines(spark, f"{root}/ads/{name}", df.schema)
    formats.write_json_array(df, f"{root}/ads/{name}.json")
    return formats.read_json_array(spark, f"{root}/ads/{name}.json", df.schema)


def publish_feeds(
    feeds: Mapping[str, DataFrame], root: str, **options: str
) -> dict[str, DataFrame]:
    """Overwrite several feeds concurrently and read them back."""
    spark = next(iter(feeds.values())).sparkSession
    writes = (
        partial(publish_feed, name, df, root, **options) for name, df in feeds.items()
    )
    return dict(zip(feeds, run_concurrently(spark, *writes)))


def publish_dashboard_feeds(
    datasets: IndexDatasets, root: str, period: Period | None = None
) -> dict[str, DataFrame]:
    """Overwrite the four dashboard feeds (camelCase projections), optionally filtered by period."""
    full_feeds = index_feeds(datasets)
    date_filter = period.covers() if period else lit(True)
    dashboard_feeds = {
        name: dashboard_records(name, full_feeds[name].filter(date_filter))
        for name in DASHBOARD_FEEDS
    }
    return publish_feeds(dashboard_feeds, root)


def run_dashboard(
    quotes: DataFrame,
    root: str,
    period: Period = INDEX_PERIOD,
    base_date: date = BASE_DATE,
) -> dict[str, DataFrame]:
    """Publish the dashboard feeds for a period from raw quotes.

    The series are computed from the base date onward, since the first change in the period may
    need a lookback of any number of days.
    """
    history_period = Period(min(period.start, base_date), period.end)
    return publish_dashboard_feeds(
        build_publishable_datasets(quotes, history_period, base_date), root, period
    )
