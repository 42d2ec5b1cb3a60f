"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from pricetide.models.outliers import trim_price_bands
from pricetide.operators import sales_index, skew, summaries
from pricetide.operators.cleaning import clean_quotes
from pricetide.operators.components import connected_components
from pricetide.queries import inputs
from pricetide.runtime.scratch import materialize
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_quotes_df,
    rows,
    session_settings,
)

DISABLE_PARTITION_COALESCING = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    group_sizes = {"odd": 301, "even": 300, None: 120, "one": 1, "two": 2}
    return [
        (key, position, rng.choice([rng.random(), 0.5]))
        for key, size in group_sizes.items()
        for position in range(size)
    ]


@pytest.fixture(scope="module")
def table(spark, records):
    return make_df(spark, records, "key string, position long, value double")


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_size", [10**6, 100], ids=["whole", "split"])
def test_group_calculations_match_brute_force(spark, table, records, hot_size):
    def add_group_stats(df, groups):
        df = groups.with_totals(df, size=count("*"))
        df = groups.with_median(df, "value", "median")
        df = groups.with_running_total(df, ["position"], col("position"), "total")
        return groups.with_previous(df, ["position"], "value", "previous")

    expected = set()
    for key, group in groupby(records, lambda record: record[0]):
        _, positions, values = zip(*group)
        group_rows = zip(positions, values, accumulate(positions), (None, *values))
        for position, value, total, previous in group_rows:
            median = statistics.median(values)
            expected.add((key, position, value, len(values), median, total, previous))

    with session_settings(spark, {skew.HOT_GROUP_ROWS: hot_size}):
        actual = rows(skew.apply_per_group(table, ["key"], add_group_stats))
    assert len(actual) == len(expected) and set(actual) == expected


def test_default_threshold_detects_hot_key_with_one_third_of_rows(spark):
    keys_df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS key")
    assert rows(
        keys_df.filter(skew.build_hot_key_predicate(keys_df, ["key"])).distinct()
    ) == [(-1,)]
    assert skew.build_hot_key_predicate(keys_df.filter("key >= 0"), ["key"]) is None


def test_cleaning_distributes_hot_sku_day_across_partitions(spark):
    quotes_df = make_quotes_df(spark, [{"price": 10.0 + i} for i in range(2000)])
    with session_settings(
        spark, {skew.HOT_GROUP_ROWS: 100, **DISABLE_PARTITION_COALESCING}
    ):
        assert largest_partition_share(clean_quotes(quotes_df)) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_lookup_above_broadcast_threshold_matches_standard_join(spark, table, how):
    lookup_df = make_df(
        spark, [("odd", 1), ("two", 2), ("unused", 3)], "key string, code int"
    )
    with session_settings(spark, {skew.HOT_GROUP_ROWS: 100, skew.BROADCAST_ROWS: 2}):
        joined_df = skew.join_lookup(table, lookup_df, ["key"], how)
        assert_same_rows(joined_df, table.join(lookup_df, "key", how))


def test_join_lookup_rejects_mismatched_join_key_types(spark, table):
    with pytest.raises(TypeError):
        skew.join_lookup(table, make_df(spark, [(1,)], "key int"), ["key"])


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    shuffled = rng.sample(range(200, 400), 200)
    edges = [(node, node + 1) for node in range(150)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(999, node) for node in range(700, 1000)]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]

    members = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = members[src] | members[dst]
        members.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group))
        for node, group in sorted(members.items())
        if node != min(group)
    ]
    assert rows(connected_components(make_df(spark, edges, "a int, b int"))) == expected


def test_lookup_exceeding_byte_threshold_is_not_broadcast(spark):
    lookup_df = make_df(spark, [("a" * 600,), ("b" * 600,)], "key string")
    assert skew.fits_broadcast(lookup_df)
    with session_settings(spark, {skew.BROADCAST_BYTES: 1000}):
        assert not skew.fits_broadcast(lookup_df)


@pytest.mark.parametrize("hot_size", [10**6, 100], ids=["few rows", "many rows"])
def test_sku_index_distributes_sku_with_many_names_across_partitions(spark, hot_size):
    prices = {
        (n, f"name {shop:03d}"): float(100 + (shop * n) % 77)
        for n in (1, 2, 3)
        for shop in range(200)
    }
    quotes = [
        {"date": day(n), "product_name": name, "price": price}
        for (n, name), price in prices.items()
    ]
    sku_daily_df = materialize(summaries.sku_daily(make_quotes_df(spark, quotes)))
    base_prices = sorted(price for (n, _), price in prices.items() if n == 1)
    joined = [
        (day(n), name, round(price / base_price * 100 * 100) / 100)
        for (n, name), price in prices.items()
        for base_price in base_prices
    ]
    expected = {
        (*row, prev_row[2]) for prev_row, row in zip([(None,) * 3, *joined], joined)
    }

    with session_settings(spark, {skew.HOT_GROUP_ROWS: hot_size}):
        index_df = sales_index.sku_index(
            sku_daily_df, sales_index.base_prices(sku_daily_df)
        )
        assert largest_partition_share(index_df) < 0.2
        actual = index_df.select("date", "product_name", "index", "prev").toArrow()
    assert (
        len(actual) == len(joined)
        and set(zip(*actual.to_pydict().values())) == expected
    )


def test_trim_price_bands_is_unchanged_by_skew_handling(spark, awkward_dir):
    valid_df = inputs.valid_quotes(spark, awkward_dir)
    expected = trim_price_bands(valid_df, passes=3).toArrow()
    with session_settings(spark, {skew.HOT_GROUP_ROWS: 4}):
        assert_same_rows(trim_price_bands(valid_df, passes=3), expected)
