"""Tests comparing built-in queries with their SQL definitions on typical, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pricetide.operators.skew import BROADCAST_ROWS, HOT_GROUP_ROWS
from pricetide.queries.catalogue import discover_queries
from pricetide.queries.definitions import has_definition
from tests.support import assert_same_rows, run_reference_sql, session_settings

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_definition(name)]

# Together, these queries cover every calculation and join with a separate code path for hot keys.
SKEW_SENSITIVE_QUERIES = [
    "clean_quotes",
    "rejected_quotes",
    "history_median_cleaning",
    "sku_price_index",
    "price_dispersion",
    "price_elasticity",
    "sku_identity_groups",
    "cpi_overall_index",
    "cpi_master_audit",
    "scan_quote_csv",
    "stream_price_jump_alerts",
]


def compare_with_definition(spark, name, data_dir):
    assert_same_rows(QUERIES[name](spark, data_dir), run_reference_sql(name, data_dir))


def start_parallel_comparisons(request, spark, data_dir):
    """Run the comparisons for a class's selected tests concurrently, since each uses few cores."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(compare_with_definition, spark, name, data_dir)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


class TestDefinitions:
    @pytest.fixture(scope="class", params=["small_dir", "awkward_dir", "empty_dir"])
    @classmethod
    def comparisons(cls, request, spark):
        yield from start_parallel_comparisons(
            request, spark, request.getfixturevalue(request.param)
        )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_sql_definition(self, comparisons, name):
        comparisons[name].result()


class TestHotKeyRoutes:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, awkward_dir):
        with session_settings(spark, {HOT_GROUP_ROWS: 4, BROADCAST_ROWS: 0}):
            yield from start_parallel_comparisons(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
    def test_skew_handling_preserves_results(self, comparisons, name):
        comparisons[name].result()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
