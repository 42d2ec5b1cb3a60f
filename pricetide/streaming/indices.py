"""Streaming jobs that incrementally update both price indices, with no limit on late data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetide.operators import cpi
from pricetide.plans.store import PriceStore
from pricetide.runtime.scratch import materialize
from pricetide.schemas import DAILY_PRICES, DATE, DOUBLE, LONG, build_schema
from pricetide.sources.versioned_table import VersionedTable
from pricetide.streaming.runner import StreamingJob

_BASKET_SCHEMA = build_schema(
    product_id=LONG,
    category_id=LONG,
    base_price=DOUBLE,
    product_weight=DOUBLE,
    category_weight=DOUBLE,
)
_TOTALS_SCHEMA = build_schema(
    date=DATE,
    category_id=LONG,
    category_weight=DOUBLE,
    weighted_relatives=DOUBLE,
    weight=DOUBLE,
    weight_magnitude=DOUBLE,
    price_count=LONG,
)
_SERIES_SCHEMA = build_schema(
    date=DATE, index=DOUBLE, price_count=LONG, category_count=LONG
)


class StreamingSalesIndex(StreamingJob):
    """Streams quotes into a store, which recomputes the affected days and republishes the index."""

    def __init__(self, store: PriceStore):
        super().__init__(store.spark, f"{store.root}/stream", store.period)
        self.store = store

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add_arrivals(batch_df)

    def result(self) -> DataFrame:
        series = self.store.overall_index().join(self.store.overall_days.read(), "date")
        return series.select("date", "index", "change_pct", "total_sales", "total_skus")


class StreamingCpi(StreamingJob):
    """Incrementally updates the fixed-weight index from a price stream and a stored basket.

    State is limited to sums per day and category, so input may arrive out of order or be split
    across batches.
    """

    input_schema = DAILY_PRICES

    def store_basket(self, basket: DataFrame) -> None:
        """Persist the basket before the first batch. No-op if a basket is already stored."""
        self._basket.replace(basket, version=0)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if self._basket.next_version() == 0:
            raise ValueError("store a basket before starting the stream")
        return stream_df

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_table = self._table("category_totals", _TOTALS_SCHEMA, cpi.TOTALS_KEY)
        incoming = cpi.category_totals(batch_df, self._basket.read())
        existing = totals_table.read(before=batch_id).join(
            incoming, "date", "left_semi"
        )
        updated = materialize(cpi.merge_category_totals(existing.unionByName(incoming)))
        totals_table.merge(updated, version=batch_id)
        self._series.merge(
            cpi.overall_index(cpi.index_from_totals(updated)), version=batch_id
        )

    def result(self) -> DataFrame:
        return self._series.read()

    @property
    def _basket(self) -> VersionedTable:
        return self._table("basket", _BASKET_SCHEMA, ["product_id"])

    @property
    def _series(self) -> VersionedTable:
        return self._table("series", _SERIES_SCHEMA, ["date"])
