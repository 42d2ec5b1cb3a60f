"""Streaming jobs that monitor quote collection. No watermark is set, so no late row is dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pricetide.operators.cleaning import is_valid
from pricetide.runtime.scratch import materialize
from pricetide.schemas import DATE, LONG, SHOP_KEY, TEXT, TIMESTAMP, build_schema
from pricetide.sources.versioned_table import PartitionedTable, VersionedTable
from pricetide.streaming.runner import StreamingJob

SESSION_GAP = "30 minutes"

_HOURLY_TOTALS_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    platform=TEXT,
    quote_count=LONG,
    invalid_count=LONG,
    late_count=LONG,
    valid_sales=LONG,
)
_SESSION_SCHEMA = build_schema(
    platform=TEXT,
    shop_id=TEXT,
    day=DATE,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    quote_count=LONG,
)
_SHOP_DAY_KEY = (*SHOP_KEY, "day")


class HourlyFeedHealth(StreamingJob):
    """Counts total, invalid and late quotes per platform and collection hour."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.withColumn("is_valid", is_valid(self.period))
            .groupBy(F.window("collect_time", "1 hour"), "platform")
            .agg(
                expr("count(*) AS quote_count"),
                expr("count_if(is_valid IS NOT TRUE) AS invalid_count"),
                expr("count_if(load_date > date(collect_time)) AS late_count"),
                expr("sum(if(is_valid, sales, 0)) AS valid_sales"),
            )
            .withColumn("hour_start", col("window.start"))
            .drop("window")
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.merge(materialize(batch_df), version=batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()

    @property
    def _hours(self) -> VersionedTable:
        return self._table("hours", _HOURLY_TOTALS_SCHEMA, ["hour_start", "platform"])


class CrawlSessions(StreamingJob):
    """Sessionizes each shop's quotes on gaps longer than ``SESSION_GAP``, including open sessions.

    Spark's ``session_window`` emits a session only once a watermark has closed it. This job instead
    stores sessions by day and recomputes them for the shops and days in each batch, so a late quote
    can still merge two sessions. ``result`` merges sessions that span midnight.
    """

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(build_partial_sessions(batch_df))
        shop_days = incoming.select(*_SHOP_DAY_KEY).distinct()
        existing = materialize(self._sessions.read(batch_id, touched_by=shop_days))
        sessions = merge_sessions(existing.unionByName(incoming), _SHOP_DAY_KEY)
        self._sessions.merge(sessions, deletes=existing, version=batch_id)

    def result(self) -> DataFrame:
        return merge_sessions(self._sessions.read(), SHOP_KEY)

    @property
    def _sessions(self) -> PartitionedTable:
        return self._large_table(
            "sessions",
            _SESSION_SCHEMA,
            [*_SHOP_DAY_KEY, "session_start"],
            "unix_date(day)",
        )


def build_partial_sessions(quotes: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Aggregate quotes into one partial session per shop, day and tumbling window of size ``gap``.

    Quotes in the same window always belong to the same session. Pre-aggregating limits skew: the
    row count per shop is bounded by the number of windows.
    """
    return (
        quotes.dropna(subset=SHOP_KEY)
        .groupBy(
            *SHOP_KEY, expr("date(collect_time) AS day"), F.window("collect_time", gap)
        )
        .agg(
            expr("min(collect_time) AS session_start"),
            expr("max(collect_time) AS session_end"),
            expr("count(*) AS quote_count"),
        )
        .drop("window")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: str = SESSION_GAP
) -> DataFrame:
    """Merge sessions with the same keys that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_number = expr(f"count_if(session_start > reached + INTERVAL {gap})").over(
        window
    )
    return (
        sessions.withColumn("reached", max_previous_end)
        .withColumn("session_number", session_number)
        .groupBy(*keys, "session_number")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(quote_count) AS quote_count"),
        )
        .drop("session_number")
    )
