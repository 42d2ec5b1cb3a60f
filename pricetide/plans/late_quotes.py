"""Load late-arriving quotes and measure their effect on the index."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import ArrayType

from pricetide.operators.quality import conform_quotes, is_defaulted_column
from pricetide.operators.relational import collect_distinct_dates
from pricetide.operators.sales_index import overall_index
from pricetide.plans.datasets import category_levels_from_quotes
from pricetide.plans.store import PriceStore
from pricetide.runtime.scratch import scratch_scope
from pricetide.schemas import DATE, INT, build_schema
from pricetide.settings import BASE_DATE, INDEX_PERIOD, Period
from pricetide.sources.ledger import ProgressLog

_RUN_SCHEMA = build_schema(run=INT, loaded_through=DATE, touched_days=ArrayType(DATE))
_REOPENED_DAY_SCHEMA = build_schema(run=INT, date=DATE)


def catch_up_runs(store: PriceStore) -> ProgressLog:
    """Return the log of completed runs: run number, load date watermark and affected dates."""
    return ProgressLog(store.spark, f"{store.root}/ledger/catch_up_runs", _RUN_SCHEMA)


def catch_up(
    store: PriceStore, quotes: DataFrame, through: date | None = None
) -> list[date]:
    """Incrementally load quotes that arrived since the last run and return the affected dates.

    The watermark date is rescanned, since more quotes may have arrived for it. Quotes without a
    load date are also rescanned. Only new quotes are appended, and only their dates are rebuilt.
    """
    run_log = catch_up_runs(store)
    run_count, watermark = (
        run_log.read().selectExpr("count(*)", "max(loaded_through)").first()
    )
    with scratch_scope(store.spark):
        incoming_df = conform_quotes(quotes)
        load_date = (
            lit(None).cast("date")
            if is_defaulted_column(incoming_df, "load_date")
            else col("load_date")
        )
        if watermark is not None:
            incoming_df = incoming_df.filter(
                load_date.isNull() | (load_date >= watermark)
            )
        if through is not None:
            incoming_df = incoming_df.filter(
                isnull("load_date") | (col("load_date") <= through)
            )
        new_quotes = store.not_yet_stored(
            incoming_df, collect_distinct_dates(incoming_df, store.period)
        )

        # Log the affected dates before appending: a retry would no longer see their quotes as new.
        attempt_log = ProgressLog(
            store.spark, f"{store.root}/ledger/catch_up_days", _REOPENED_DAY_SCHEMA
        )
        attempt_log.record(
            new_quotes.select(lit(run_count + 1).alias("run"), "date").distinct()
        )
        affected_days = collect_distinct_dates(
            attempt_log.read().filter(f"run = {run_count + 1}"), store.period
        )
        if affected_days:
            store.raw.append_from_scan(new_quotes)
            store.rebuild_days(affected_days)
            log_entry = incoming_df.agg(
                lit(run_count + 1), F.max(load_date), lit(affected_days)
            )
            run_log.record(log_entry.toDF(*_RUN_SCHEMA.names))
    return affected_days


def runs_touching(store: PriceStore) -> DataFrame:
    """Count the catch-up runs that affected each ``date``."""
    run_dates_df = (
        catch_up_runs(store).read().selectExpr("explode(touched_days) AS date")
    )
    return run_dates_df.groupBy("date").agg(expr("int(count(*)) AS runs_touching"))


def late_revisions(
    quotes: DataFrame, period: Period = INDEX_PERIOD, base_date: date = BASE_DATE
) -> DataFrame:
    """Compare the overall index from on-time quotes and all quotes, with daily late row counts."""

    def compute_index_series(df: DataFrame, alias: str) -> DataFrame:
        index_df = overall_index(category_levels_from_quotes(df, period, base_date))
        return index_df.selectExpr("date", f"index AS {alias}")

    delays = (
        quotes.filter("load_date > date")
        .groupBy("date")
        .agg(
            expr("count(*) AS late_rows"),
            expr("max(datediff(load_date, date)) AS delay"),
        )
    )
    return (
        compute_index_series(quotes.filter("load_date <= date"), "first_index")
        .join(compute_index_series(quotes, "final_index"), "date", "full")
        .join(delays, "date", "left")
        .selectExpr(
            "date",
            "first_index",
            "final_index",
            "(rint(final_index * 100) - rint(first_index * 100)) / 100 AS revision",
            "coalesce(late_rows, 0) AS late_rows",
            "coalesce(delay, 0) AS max_delay_days",
        )
    )
