"""Incrementally maintained tables of quotes, summaries and indices.

Cleaning and summaries are independent per date, and category indices depend only on their own date
and the base date. An update therefore reads and writes only the affected partitions, regardless of
history size. Only the day-over-day changes are recomputed, from a few rows per date.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from pricetide import schemas
from pricetide.functions.dates import is_in_dates
from pricetide.operators import sales_index, summaries
from pricetide.operators.cleaning import clean_quotes_split_by_skew
from pricetide.operators.quality import conform_quotes, is_defaulted_column
from pricetide.operators.relational import collect_distinct_dates, join_null_safe
from pricetide.operators.skew import union_ordered
from pricetide.runtime.scratch import computed_once, materialize, scratch_scope
from pricetide.runtime.session import run_concurrently
from pricetide.settings import BASE_DATE, INDEX_PERIOD, Period
from pricetide.sources.day_table import DatePartitionedTable
from pricetide.sources.versioned_table import VersionedTable


class PriceStore:
    """All data layers under one root. Updates are idempotent and safe to retry after a failure."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: Period = INDEX_PERIOD,
        base_date: date = BASE_DATE,
    ):
        self.spark = spark
        self.root = root
        self.period = period
        self.base_date = base_date
        self.raw = DatePartitionedTable(
            spark, f"{root}/ods/quotes", schemas.DELIVERED_QUOTES, sorted_by=["sku_id"]
        )
        self.clean = DatePartitionedTable(
            spark, f"{root}/dwd/quotes", schemas.DELIVERED_QUOTES
        )
        self.sku_days = DatePartitionedTable(
            spark, f"{root}/dws/sku_days", schemas.SKU_DAILY
        )
        self.category_days = DatePartitionedTable(
            spark, f"{root}/dws/category_days", schemas.CATEGORY_DAILY, small_days=True
        )
        self.overall_days = DatePartitionedTable(
            spark, f"{root}/dws/overall_days", schemas.OVERALL_DAILY, small_days=True
        )

        index_root = f"{root}/ads/based_on_{base_date}"
        category_index_schema = schemas.build_schema(
            schemas.CATEGORY_INDEX, total_sales=schemas.LONG
        )
        self._category_index = VersionedTable(
            spark,
            f"{index_root}/category_index",
            category_index_schema,
            ["date", "category"],
        )
        self._overall_index = VersionedTable(
            spark, f"{index_root}/overall_index", schemas.OVERALL_INDEX, ["date"]
        )

    def category_index(self) -> DataFrame:
        return self._category_index.read().select(schemas.CATEGORY_INDEX.names)

    def overall_index(self) -> DataFrame:
        return self._overall_index.read()

    def process(
        self, quotes: DataFrame, start: date | str, end: date | str | None = None
    ) -> None:
        """Overwrite one date, or an inclusive date range, with the matching rows of ``quotes``.

        Raises ``ValueError`` if a date is invalid or outside the store's period. Writes nothing if
        the range has no incoming or existing data.
        """
        date_range = Period.of(start, end)
        if date_range.day_count and not (
            date_range.start in self.period and date_range.end in self.period
        ):
            raise ValueError(
                f"the store only holds {self.period.start} through {self.period.end}"
            )
        quotes = conform_quotes(quotes)
        self.replace_days(quotes, self.days_to_replace(quotes, date_range))

    def days_to_replace(self, quotes: DataFrame, date_range: Period) -> list[date]:
        """Return the dates in the range that have incoming quotes or an existing raw partition."""
        existing_days = {day for day in self.raw.days() if day in date_range}
        return sorted(existing_days.union(collect_distinct_dates(quotes, date_range)))

    def replace_days(self, quotes: DataFrame, days: Collection[date]) -> None:
        """Overwrite the raw partitions for ``days`` and rebuild their downstream layers."""
        if days:
            self.raw.replace_from_scan(quotes.filter(is_in_dates("date", days)), days)
            self.rebuild_days(days)

    def add_arrivals(self, quotes: DataFrame) -> list[date]:
        """Append new quotes, rebuild the affected partitions and return their dates.

        A late quote can shift a median, so its entire partition is cleaned again.
        """
        days = collect_distinct_dates(quotes, self.period)
        if days:
            self.raw.append_from_scan(self.not_yet_stored(quotes, days))
            self.rebuild_days(days)
        return days

    def not_yet_stored(self, quotes: DataFrame, days: Collection[date]) -> DataFrame:
        """Return the quotes for ``days`` that are not yet in the raw layer, ready to append.

        Quotes are matched on the quote key and ``ingest_seq``. If any lack a sequence number, the
        batch is matched on all other columns instead and numbered after the existing quotes.
        """
        quotes = quotes.filter(is_in_dates("date", days))
        existing_df = self.raw.read(days)
        max_existing_seq = existing_df.agg(F.max("ingest_seq")).first()[0] or 0
        min_incoming_seq, null_seq_count = quotes.selectExpr(
            "min(ingest_seq)", "count_if(ingest_seq IS NULL)"
        ).first()
        if is_defaulted_column(quotes, "ingest_seq") or null_seq_count:
            join_keys = [name for name in existing_df.columns if name != "ingest_seq"]
            batch_seq = coalesce("ingest_seq", monotonically_increasing_id())
            quotes = materialize(
                quotes.withColumn("ingest_seq", batch_seq + max_existing_seq + 1)
            )
            return join_null_safe(
                quotes, existing_df.select(join_keys), join_keys, "left_anti"
            )
        if min_incoming_seq is None or min_incoming_seq > max_existing_seq:
            return quotes

        # Duplicates can only occur where the incoming and existing ingest_seq ranges overlap.
        join_keys = ["ingest_seq", *schemas.QUOTE_KEY]
        ingest_seq = col("ingest_seq")
        existing_keys = existing_df.filter(ingest_seq >= min_incoming_seq).select(
            join_keys
        )
        unmatched_df = join_null_safe(
            quotes.filter(ingest_seq <= max_existing_seq),
            existing_keys,
            join_keys,
            "left_anti",
        )
        return quotes.filter(ingest_seq > max_existing_seq).unionByName(unmatched_df)

    def rebuild_days(self, days: Collection[date]) -> None:
        """Rebuild the downstream layers for ``days`` from the stored raw quotes."""
        self._derive(self.raw.read(days), days)

    def rebuild_indices(self) -> None:
        """Recompute the indices for all dates from stored summaries, e.g. for a new base date."""
        self._publish(self._levels(self.sku_days.read()))

    def _derive(self, raw_df: DataFrame, days: Collection[date]) -> None:
        with scratch_scope(self.spark), ExitStack() as stack:
            splits = clean_quotes_split_by_skew(raw_df, self.period, by_day=True)
            clean_dfs = [stack.enter_context(computed_once(df)) for df in splits]
            run_concurrently(
                self.spark,
                lambda: self.clean.replace(
                    union_ordered(clean_dfs, "date"), days, in_place=True
                ),
                lambda: self._summarise(clean_dfs, days),
            )

    def _summarise(
        self, clean_dfs: Sequence[DataFrame], days: Collection[date]
    ) -> None:
        self.sku_days.replace(summaries.sku_daily(clean_dfs), days, in_place=True)
        sku_daily = self.sku_days.read(days)
        run_concurrently(
            self.spark,
            lambda: self.category_days.replace(
                summaries.category_daily(sku_daily), days
            ),
            lambda: self.overall_days.replace(summaries.overall_daily(sku_daily), days),
            lambda: self._update_indices(sku_daily, days),
        )

    def _update_indices(self, sku_daily: DataFrame, days: Collection[date]) -> None:
        if self.base_date in days or self._category_index.next_version() == 0:
            self.rebuild_indices()
        else:
            levels = self._levels(sku_daily)
            unchanged_df = self._category_index.read().filter(
                ~is_in_dates("date", days)
            )
            self._publish(levels.union(unchanged_df.select(levels.columns)))

    def _levels(self, sku_daily: DataFrame) -> DataFrame:
        base_prices = sales_index.base_prices(
            self.sku_days.read([self.base_date]), self.base_date
        )
        return sales_index.category_levels(sku_daily, base_prices)

    def _publish(self, levels: DataFrame) -> None:
        self._category_index.replace(
            sales_index.with_change_pct(levels, ["category"], ["date"])
        )
        self._overall_index.replace(
            sales_index.overall_index(self._category_index.read())
        )
