"""Apply redelivered quotes by overwriting date partitions or upserting individual quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit

from pricetide.functions.dates import is_in_dates
from pricetide.operators.cleaning import clean_quotes
from pricetide.operators.quality import conform_quotes
from pricetide.operators.relational import collect_distinct_dates, keep_last
from pricetide.operators.skew import join_lookup
from pricetide.plans.store import PriceStore
from pricetide.runtime.scratch import materialize, scratch_scope
from pricetide.schemas import DELIVERED_QUOTES, QUOTE_KEY, TEXT, build_schema
from pricetide.settings import INDEX_PERIOD, Period
from pricetide.sources.day_table import DatePartitionedTable
from pricetide.sources.versioned_table import VersionedTable

MERGED_QUOTES = build_schema(DELIVERED_QUOTES, outcome=TEXT)


def restate_days(store: PriceStore, redeliveries: DataFrame) -> DataFrame:
    """Overwrite each redelivered date with its latest delivery and republish the indices.

    Returns the stored before/after comparison of the overall index. Previous comparisons are
    retained as older versions of the audit table.
    """
    redeliveries = conform_quotes(redeliveries)
    index_before = store.overall_index()
    with scratch_scope(store.spark):
        incoming_df = redeliveries.filter(store.period.covers())
        latest_loads = materialize(
            incoming_df.groupBy("date").agg(expr("max(load_date) AS load_date"))
        )
        days = collect_distinct_dates(latest_loads, store.period)
        store.replace_days(
            join_lookup(incoming_df, latest_loads, ["date", "load_date"]), days
        )

    index_after = store.overall_index()
    old_df = index_before.selectExpr(
        "date", "index AS old_index", "change_pct AS old_change_pct"
    )
    new_df = index_after.selectExpr(
        "date", "index AS new_index", "change_pct AS new_change_pct"
    )
    comparison = old_df.join(new_df, "date", "full").select(
        "date",
        is_in_dates("date", days).alias("restated"),
        "old_index",
        "new_index",
        "old_change_pct",
        "new_change_pct",
    )
    path = f"{store.root}/ads/restatement"
    audit_table = VersionedTable(store.spark, path, comparison.schema, ["date"])
    audit_table.replace(comparison)
    return audit_table.read()


def store_clean_quotes(
    quotes: DataFrame, path: str, period: Period = INDEX_PERIOD
) -> DatePartitionedTable:
    """Initialize a table of clean quotes as the target for later upserts."""
    quotes = conform_quotes(quotes)
    table = DatePartitionedTable(quotes.sparkSession, path, MERGED_QUOTES)
    table.replace(
        clean_quotes(quotes, period).withColumn("outcome", lit("kept")), period.days()
    )
    return table


def upsert_quotes(
    table: DatePartitionedTable, redeliveries: DataFrame, period: Period = INDEX_PERIOD
) -> None:
    """Upsert redelivered quotes by quote key, rewriting only the affected date partitions.

    Each delivery is cleaned separately and later ones take precedence, so merging them in one batch
    equals merging them in order. ``outcome`` is each row's status relative to the initial load.
    """
    redeliveries = conform_quotes(redeliveries)
    with scratch_scope(table.spark):
        clean_df = clean_quotes(redeliveries, period, separately=["load_date"])
        updates = materialize(keep_last(clean_df, QUOTE_KEY, "load_date"))
        days = collect_distinct_dates(updates, period)

        stored_outcome = F.max("outcome").over(Window.partitionBy(*QUOTE_KEY))
        candidates = (
            table.read(days)
            .unionByName(updates, allowMissingColumns=True)
            .withColumns(
                {"stored_outcome": stored_outcome, "is_delivered": isnull("outcome")}
            )
        )
        outcome = expr(
            """CASE WHEN NOT is_delivered THEN outcome
                    WHEN stored_outcome IN ('kept', 'updated') THEN 'updated' ELSE 'inserted' END"""
        )
        merged_df = keep_last(candidates, QUOTE_KEY, "is_delivered").withColumn(
            "outcome", outcome
        )
        table.replace(materialize(merged_df.to(table.schema)), days)
