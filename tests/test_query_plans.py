"""Regression tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from pricetide.operators.summaries import sku_daily
from pricetide.queries import cleaning, cpi, files, index_methods, market, sales_index
from pricetide.runtime.scratch import computed_once
from tests.support import get_physical_plan, session_settings


def count_shuffles(df):
    return len(re.findall(r"\(\d+\) Exchange", get_physical_plan(df)))


@pytest.mark.parametrize(
    "query", [cleaning.clean_quotes, sales_index.sku_daily_summary]
)
def test_median_deduplication_and_summary_share_one_shuffle(spark, small_dir, query):
    assert count_shuffles(query(spark, small_dir)) == 1


def test_base_prices_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(sales_index.base_prices(spark, small_dir))
    filters = re.search("PushedFilters: .*", plan)[0]
    assert "EqualTo(date,2023-06-01)" in filters and "GreaterThan(price,0.0)" in filters
    assert "collect_time" not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize("query", [cpi.cpi_price_relatives, files.scan_quote_csv])
def test_small_lookup_join_does_not_shuffle_fact_table(spark, small_dir, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert count_shuffles(query(spark, small_dir)) == 0


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (sales_index.top_movers, 25),
        (sales_index.category_best_sellers, 20),
        (cleaning.dedup_quotes, 1),
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, small_dir, query, limit
):
    assert f"row_number(), {limit}, Partial" in get_physical_plan(
        query(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        sales_index.overall_price_index,
        index_methods.chained_daily_index,
        market.false_discounts,
        cpi.cpi_basket_coverage,
        cpi.cpi_carry_forward_index,
        files.check_file_schemas,
    ],
)
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


def test_cpi_chain_pushes_down_file_name_filters_for_both_periods(spark, small_dir):
    filters = re.findall(
        "PushedFilters: .*",
        get_physical_plan(cpi.cpi_reweighted_chain(spark, small_dir)),
    )
    for op in ("Less", "Greater"):
        assert any(
            f"{op}ThanOrEqual(file_name,daily_prices_20260101.csv)" in line
            for line in filters
        )


def test_summary_of_cached_clean_quotes_adds_no_shuffle(spark, small_dir):
    with computed_once(cleaning.clean_quotes(spark, small_dir)) as clean_df:
        summary_df = sku_daily(clean_df)
        summary_df.collect()
        above_cache, cache_scan, _ = get_physical_plan(summary_df).partition(
            "InMemoryTableScan"
        )
    assert cache_scan and "Exchange" not in above_cache
