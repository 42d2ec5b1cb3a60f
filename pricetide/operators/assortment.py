"""SKU assortment changes: churn, relabelling and relaunches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    desc,
    expr,
    lag,
    lead,
    row_number,
    struct,
    unix_date,
)

from pricetide.functions.dates import week_start
from pricetide.operators.components import connected_components
from pricetide.operators.relational import keep_first
from pricetide.operators.skew import Groups, apply_per_group
from pricetide.operators.summaries import filter_categorised
from pricetide.runtime.scratch import materialize
from pricetide.schemas import LABEL_COLUMNS, SKU_DAY_KEY
from pricetide.settings import BASE_DATE


def sku_churn(clean_df: DataFrame, base_date: date = BASE_DATE) -> DataFrame:
    """Count active, new, returning, lost and retained base-date SKUs per category and week."""
    sku_window = Window.partitionBy("category", "sku_id")
    weekly_counts = (
        filter_categorised(clean_df)
        .groupBy("category", "sku_id", week_start("date").alias("week"))
        .agg(expr(f"bool_or(date = DATE '{base_date}') AS in_base"))
        .withColumn("last_active", lag("week").over(sku_window.orderBy("week")))
        .withColumn("in_base", bool_or("in_base").over(sku_window))
        .groupBy("category", "week")
        .agg(
            expr("count(*) AS active_skus"),
            expr("count_if(last_active IS NULL) AS new_skus"),
            expr("count_if(last_active < week - 7) AS returning_skus"),
            expr("count_if(last_active = week - 7) AS staying_skus"),
            expr("count_if(in_base) AS base_skus"),
        )
    )
    prev_week_window = (
        Window.partitionBy("category").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    return weekly_counts.withColumn(
        "active_before", F.max("active_skus").over(prev_week_window)
    ).selectExpr(
        "category",
        "week",
        "active_skus",
        "new_skus",
        "returning_skus",
        "coalesce(active_before, 0) - staying_skus AS lost_skus",
        "base_skus",
    )


def build_label_history(clean_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 SKU dimension with a new version for each label change.

    Each day uses the SKU's most frequent label, with ties broken by earliest ingestion.
    ``valid_to`` is exclusive, and null for the current label.
    """
    label_counts = clean_df.groupBy(*SKU_DAY_KEY, *LABEL_COLUMNS).agg(
        expr("count(*) AS votes"), expr("min(ingest_seq) AS first_seq")
    )
    sku_window = Window.partitionBy("sku_id").orderBy("date")
    return (
        keep_first(label_counts, SKU_DAY_KEY, desc("votes"), "first_seq")
        .select(*SKU_DAY_KEY, struct(*LABEL_COLUMNS).alias("label"))
        .withColumn("previous_label", lag("label").over(sku_window))
        .filter("label IS DISTINCT FROM previous_label")
        .select(
            "sku_id",
            row_number().over(sku_window).alias("version"),
            expr("date AS valid_from"),
            lead("date").over(sku_window).alias("valid_to"),
            "label.*",
        )
    )


def group_skus_by_product_code(quotes: DataFrame) -> DataFrame:
    """Group SKUs transitively linked by product code, using the minimum SKU id as the group id."""

    def link_to_min_sku(df: DataFrame, product_groups: Groups) -> DataFrame:
        return product_groups.with_totals(df, b=F.min("sku_id")).selectExpr(
            "sku_id AS a", "b"
        )

    def add_group_size(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_totals(df, group_size=count("*"))

    quotes_with_sku = quotes.filter("sku_id IS NOT NULL")
    sku_codes = materialize(quotes_with_sku.select("sku_id", "product_id").distinct())
    edges = apply_per_group(
        sku_codes.filter("product_id != ''"), ["product_id"], link_to_min_sku
    )
    members = (
        sku_codes.select("sku_id")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "sku_id"),
            "sku_id",
            "left",
        )
        .selectExpr("sku_id", "coalesce(component, sku_id) AS group_id")
    )
    return apply_per_group(materialize(members), ["group_id"], add_group_size)
