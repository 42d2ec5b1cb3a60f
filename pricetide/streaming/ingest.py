"""Streaming ingestion of quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetide.operators import cleaning
from pricetide.operators.relational import collect_distinct_dates
from pricetide.runtime.session import run_concurrently
from pricetide.schemas import DELIVERED_QUOTES, QUOTE_KEY, TEXT, build_schema
from pricetide.sources.day_table import DatePartitionedTable
from pricetide.sources.ledger import BatchLog
from pricetide.streaming.runner import StreamingJob


class QuoteIngest(StreamingJob):
    """Stores the first valid quote for each day, SKU and shop, and quarantines invalid quotes.

    Each batch is deduplicated against the stored partitions for its dates. Streaming state would
    either grow unbounded or require a watermark, which would drop late quotes.
    """

    @property
    def accepted(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, f"{self.root}/quotes", DELIVERED_QUOTES)

    @property
    def quarantine(self) -> BatchLog:
        schema = build_schema(DELIVERED_QUOTES, reason=TEXT)
        return BatchLog(self.spark, f"{self.root}/quarantine", schema)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.quarantine.put(
                cleaning.get_invalid_quotes(batch_df, self.period), batch_id
            ),
            lambda: self._accept(cleaning.valid_quotes(batch_df, self.period)),
        )

    def result(self) -> DataFrame:
        return self.accepted.read()

    def _accept(self, valid_df: DataFrame) -> None:
        dates = collect_distinct_dates(valid_df, self.period)
        self.accepted.append_new(valid_df, dates, QUOTE_KEY, first_by=["ingest_seq"])
