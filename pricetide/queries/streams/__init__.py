"""Streaming jobs replayed from a stored table in several batches, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans.store import PriceStore
from pricetide.queries import inputs
from pricetide.runtime.scratch import new_scratch_path
from pricetide.schemas import QUOTE_KEY
from pricetide.streaming.indices import StreamingCpi, StreamingSalesIndex
from pricetide.streaming.ingest import QuoteIngest
from pricetide.streaming.listings import LatestPrices, PriceJumpAlerts
from pricetide.streaming.monitoring import CrawlSessions, HourlyFeedHealth
from pricetide.streaming.runner import StreamingJob


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested quotes, deduplicated to the first valid quote per day, SKU and shop."""
    ingested_quotes = _replay_quotes(
        QuoteIngest(spark, new_scratch_path(spark, "ingest")), data_dir
    )
    return ingested_quotes.select(
        *QUOTE_KEY, "ingest_seq", "product_name", "price", "sales"
    )


def stream_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published overall index with daily sales and SKU counts, including late quotes."""
    return _replay_quotes(
        StreamingSalesIndex(PriceStore(spark, new_scratch_path(spark, "store"))),
        data_dir,
    )


def stream_cpi_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded fixed-weight index with daily price and category counts."""
    prices, basket = inputs.prices_and_basket(spark, data_dir)
    job = StreamingCpi(spark, new_scratch_path(spark, "cpi"))
    job.store_basket(basket)
    return job.replay(prices, "row_seq")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per shop and SKU."""
    return _replay_quotes(
        LatestPrices(spark, new_scratch_path(spark, "latest")), data_dir
    )


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose price doubled or halved relative to the shop's previous price."""
    return _replay_quotes(
        PriceJumpAlerts(spark, new_scratch_path(spark, "alerts")), data_dir
    )


def stream_hourly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, invalid and late quotes per platform and hour."""
    return _replay_quotes(
        HourlyFeedHealth(spark, new_scratch_path(spark, "health")), data_dir
    )


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's crawl sessions, split on inactivity gaps of more than thirty minutes."""
    return _replay_quotes(
        CrawlSessions(spark, new_scratch_path(spark, "sessions")), data_dir
    )


def _replay_quotes(job: StreamingJob, data_dir: str) -> DataFrame:
    return job.replay(inputs.quotes(job.spark, data_dir), "ingest_seq")
