"""Resumable, batched backfill of historical quotes into a store."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pricetide.functions.dates import is_in_dates
from pricetide.operators.quality import conform_quotes
from pricetide.operators.relational import collect_distinct_dates, union_all
from pricetide.plans.store import PriceStore
from pricetide.schemas import DATE, INT, LONG, build_schema
from pricetide.sources.ledger import ProgressLog

log = logging.getLogger(__name__)

DAYS_PER_STEP = 180

_COMPLETED_DAY_SCHEMA = build_schema(
    date=DATE,
    raw_rows=LONG,
    clean_rows=LONG,
    removed_rows=LONG,
    sku_rows=LONG,
    attempt=INT,
)


def completed_days_ledger(store: PriceStore) -> ProgressLog:
    """Return the ledger of days written to all layers, with row counts and attempt numbers."""
    return ProgressLog(
        store.spark, f"{store.root}/ledger/backfilled_days", _COMPLETED_DAY_SCHEMA
    )


def backfill(
    store: PriceStore,
    quotes: DataFrame,
    days_per_step: int = DAYS_PER_STEP,
    should_stop: Callable[[Sequence[date]], bool] = lambda days: False,
) -> bool:
    """Load the days of the store's period missing from the ledger. Return True if all complete.

    ``should_stop`` is called with each batch's days after their raw quotes are written and before
    the expensive rebuild, for example to stay within a maintenance window. Partial output from a
    stopped or failed batch is overwritten by the next attempt.
    """
    quotes = conform_quotes(quotes)
    ledger = completed_days_ledger(store)
    completed_days = set(collect_distinct_dates(ledger.read(), store.period))
    pending_days = [
        day
        for day in store.days_to_replace(quotes, store.period)
        if day not in completed_days
    ]
    if not pending_days:
        return True

    attempt = _start_attempt(store)
    for _, batch in groupby(
        pending_days, lambda day: (day - store.period.start).days // days_per_step
    ):
        days = list(batch)
        store.raw.replace_from_scan(quotes.filter(is_in_dates("date", days)), days)
        if should_stop(days):
            log.info("attempt %d stopped before finishing %s", attempt, days[0])
            return False
        store.rebuild_days(days)
        ledger.record(_stored_counts(store, days).withColumn("attempt", lit(attempt)))
        log.info("attempt %d finished %s through %s", attempt, days[0], days[-1])
    return True


def _start_attempt(store: PriceStore) -> int:
    attempt_log = ProgressLog(
        store.spark, f"{store.root}/ledger/backfill_attempts", build_schema(attempt=INT)
    )
    attempt = attempt_log.next_number("attempt")
    attempt_log.record(store.spark.sql(f"SELECT {attempt} AS attempt"))
    return attempt


def _stored_counts(store: PriceStore, days: Sequence[date]) -> DataFrame:
    layers = {
        "raw_rows": store.raw,
        "clean_rows": store.clean,
        "sku_rows": store.sku_days,
    }
    all_layers_df = union_all(
        table.read(days).selectExpr("date", f"'{name}' AS layer")
        for name, table in layers.items()
    )
    return (
        all_layers_df.groupBy("date")
        .agg(*(expr(f"count_if(layer = '{name}') AS {name}") for name in layers))
        .withColumn("removed_rows", expr("raw_rows - clean_rows"))
    )
