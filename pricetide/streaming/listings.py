"""Streaming jobs that track prices per listing (one SKU offered by one shop)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from pricetide.operators.cleaning import valid_quotes
from pricetide.operators.relational import keep_last
from pricetide.operators.skew import Groups, apply_per_group
from pricetide.runtime.scratch import materialize
from pricetide.schemas import (
    DATE,
    DOUBLE,
    LISTING_KEY,
    LONG,
    SHOP_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from pricetide.settings import INDEX_PERIOD, Period
from pricetide.sources.ledger import BatchLog
from pricetide.sources.versioned_table import PartitionedTable
from pricetide.streaming.runner import StreamingJob

JUMP_FACTOR = 2
LISTING_BUCKETS = 32

_LISTING_SCHEMA = build_schema(**dict.fromkeys(LISTING_KEY, TEXT))
_LATEST_PRICE_SCHEMA = build_schema(
    _LISTING_SCHEMA,
    date=DATE,
    collect_time=TIMESTAMP,
    price=DOUBLE,
    ingest_seq=LONG,
    quote_count=LONG,
)
_PRICE_SCHEMA = build_schema(
    build_schema(ingest_seq=LONG, date=DATE), _LISTING_SCHEMA, price=DOUBLE
)
_ALERT_SCHEMA = build_schema(_PRICE_SCHEMA, previous_price=DOUBLE, direction=TEXT)


class _ListingJob(StreamingJob):
    """Stores one row per listing in hash buckets. ``num_buckets`` must not change between runs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: Period = INDEX_PERIOD,
        num_buckets: int = LISTING_BUCKETS,
    ):
        super().__init__(spark, root, period)
        self._bucket = f"pmod(xxhash64({', '.join(LISTING_KEY)}), {num_buckets})"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return valid_quotes(stream_df, self.period).dropna(subset=SHOP_KEY)

    def _listing_table(self, name: str, schema: StructType) -> PartitionedTable:
        return self._large_table(name, schema, LISTING_KEY, self._bucket)


class LatestPrices(_ListingJob):
    """Upserts the latest price per listing. A late quote never overwrites a more recent one.

    The stored table is the job's only state.
    """

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            _get_latest_prices(batch_df.withColumn("quote_count", lit(1)))
        )
        existing = self._listings.read(
            batch_id, touched_by=incoming.select(*LISTING_KEY)
        )
        self._listings.merge(
            _get_latest_prices(existing.unionByName(incoming)), version=batch_id
        )

    def result(self) -> DataFrame:
        return self._listings.read()

    @property
    def _listings(self) -> PartitionedTable:
        return self._listing_table("listings", _LATEST_PRICE_SCHEMA)


class PriceJumpAlerts(_ListingJob):
    """Logs quotes that at least double or halve a listing's previous price, in ingestion order."""

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes = batch_df.select(_PRICE_SCHEMA.names)
        state_table = self._listing_table("last_prices", _PRICE_SCHEMA)
        latest_quotes = materialize(keep_last(quotes, LISTING_KEY, "ingest_seq"))
        stored_quotes = state_table.read(
            batch_id, touched_by=latest_quotes.select(*LISTING_KEY)
        )
        self._alerts.put(price_jumps(quotes, stored_quotes), batch_id)
        state_table.merge(latest_quotes, version=batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @property
    def _alerts(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/alerts", _ALERT_SCHEMA)


def price_jumps(
    quotes: DataFrame, stored_quotes: DataFrame, factor: float = JUMP_FACTOR
) -> DataFrame:
    """Return quotes that rise or fall by at least ``factor`` from the listing's previous price.

    ``stored_quotes`` supplies the previous price for each listing's first row in ``quotes``.
    """

    def add_previous_price(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_previous(
            df, ["is_new", "ingest_seq"], "price", "previous_price"
        )

    existing = stored_quotes.selectExpr("*", "false AS is_new")
    history = materialize(
        existing.unionByName(quotes.selectExpr("*", "true AS is_new"))
    )
    direction = expr(f"""CASE WHEN price >= previous_price * {factor} THEN 'up'
                 WHEN price <= previous_price / {factor} THEN 'down' END""")
    return (
        apply_per_group(history, LISTING_KEY, add_previous_price)
        .withColumn("direction", direction)
        .filter("is_new AND direction IS NOT NULL")
        .drop("is_new")
    )


def _get_latest_prices(quotes: DataFrame) -> DataFrame:
    return (
        quotes.groupBy(*LISTING_KEY)
        .agg(
            expr("max(struct(date, collect_time, ingest_seq, price)) AS newest"),
            expr("sum(quote_count) AS quote_count"),
        )
        .select(*LISTING_KEY, "newest.*", "quote_count")
    )
