"""Tests for multilateral indices against naive implementations of their defining equations."""

from statistics import geometric_mean

import numpy as np
import pandas as pd
import pytest

from pricetide.operators import multilateral
from pricetide.operators.price_history import filter_valid_prices
from pricetide.queries import index_methods, inputs
from tests.support import (
    assert_same_rows,
    day,
    make_prices_df,
    make_quotes_df,
    rows,
    session_settings,
)


def iterate_geary_khamis(sales):
    totals = (
        sales.groupby(["sku_id", "week"])[["value", "sales"]]
        .sum()
        .unstack(fill_value=0)
    )
    values = totals["value"].to_numpy()
    units = totals["sales"].to_numpy()
    levels, prev_levels = np.ones(values.shape[1]), 0
    while not np.allclose(levels, prev_levels, rtol=1e-13, atol=0):
        reference_prices = (values / levels).sum(axis=1) / units.sum(axis=1)
        levels, prev_levels = values.sum(axis=0) / (reference_prices @ units), levels
    weekly_levels = pd.Series(levels, totals["value"].columns).sort_index()
    linked = {weekly_levels.index[0]}
    for _ in weekly_levels:
        linked = set(
            sales.week[sales.sku_id.isin(sales.sku_id[sales.week.isin(linked)])]
        )
    indices = 100 * weekly_levels / weekly_levels.iloc[0]
    return {week: index if week in linked else None for week, index in indices.items()}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_geary_khamis_matches_fixed_point_iteration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = inputs.clean(spark, data_dir).where("sales > 0").toPandas()
    sales["week"] = [date - pd.Timedelta(days=date.weekday()) for date in sales.date]
    sales["value"] = sales.price * sales.sales
    expected = [
        (
            category,
            week,
            group[group.week == week].sku_id.nunique(),
            pytest.approx(index),
        )
        for category, group in sales.groupby("category_l1")
        for week, index in iterate_geary_khamis(group).items()
    ]
    assert rows(index_methods.geary_khamis_index(spark, data_dir)) == expected


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_time_product_dummy_matches_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    prices = filter_valid_prices(inputs.prices(spark, data_dir)).toPandas()
    months = prices.date.map(lambda date: date.replace(day=1))
    log_means = (
        np.log(prices.price).groupby([prices.product_id, months]).mean().reset_index()
    )
    design = np.hstack(
        [pd.get_dummies(log_means.date), pd.get_dummies(log_means.product_id)]
    )
    effects = np.linalg.lstsq(design.astype(float), log_means.price)[0]
    expected = [
        (month, count, pytest.approx(100 * np.exp(effect - effects[0])))
        for (month, count), effect in zip(
            log_means.groupby("date").size().items(), effects
        )
    ]
    assert rows(index_methods.time_product_dummy_index(spark, data_dir)) == expected


def test_weeks_are_linked_only_through_shared_skus(spark):
    prices = [
        (0, "A", 10),
        (1, "A", 20),
        (1, "B", 5),
        (2, "B", 15),
        (2, "C", 1),
        (3, "C", 1),
    ]
    prices.append((4, "unshared", 7))
    clean_df = make_quotes_df(
        spark,
        [
            {"date": day(1 + 7 * w), "sku_id": sku, "price": float(p)}
            for w, sku, p in prices
        ],
    )
    for method, expected in [
        (multilateral.geary_khamis_index, [100, 200, 600, 600, None]),
        (multilateral.geks_index, [100, 200, 600, None, None]),
    ]:
        assert [index for *_, index in rows(method(clean_df))] == pytest.approx(
            expected
        )


def test_month_without_shared_products_has_null_index(spark):
    prices_df = make_prices_df(spark, [(1, 1, 10.0), (31, 2, 3.0), (61, 1, 12.0)])
    series = rows(multilateral.time_product_dummy_index(prices_df))
    assert [index for *_, index in series] == pytest.approx([100, None, 120])


def test_geks_is_independent_of_arrow_batch_size(spark, awkward_dir):
    expected = index_methods.geks_weekly_index(spark, awkward_dir).toArrow()
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert_same_rows(index_methods.geks_weekly_index(spark, awkward_dir), expected)


def splice_rolling_geks(sales, window_weeks):
    totals = sales.groupby(["week", "sku_id"])[["value", "sales"]].sum()
    weeks, tornqvist = sorted(set(sales.week)), {}
    for a in weeks:
        for b in weeks:
            joined = totals.loc[a].join(totals.loc[b], how="inner", rsuffix="_b")
            shares = (
                joined.value / joined.value.sum()
                + joined.value_b / joined.value_b.sum()
            ) / 2
            ratios = joined.value_b / joined.sales_b / (joined.value / joined.sales)
            tornqvist[a, b] = (ratios**shares).prod() if len(joined) else 0
    index = {}
    for current in weeks:
        window = [
            week for week in weeks if 0 <= (current - week).days < 7 * window_weeks
        ]
        links = {
            a: [tornqvist[a, k] * tornqvist[k, current] for k in window]
            for a in window[:-1]
        }
        implied = [
            index[a] * geometric_mean(filter(None, link_ratios))
            for a, link_ratios in links.items()
            if index[a] and any(link_ratios)
        ]
        index[current] = (
            100 if current == weeks[0] else geometric_mean(implied) if implied else None
        )
        yield current, len(window), len(implied), pytest.approx(index[current])


@pytest.mark.parametrize("window_weeks", [13, 4])
def test_rolling_geks_matches_reference_implementation(
    spark, awkward_dir, window_weeks
):
    clean_df = inputs.clean(spark, awkward_dir)
    sales = clean_df.where("sales > 0").toPandas()
    sales["week"] = [date - pd.Timedelta(days=date.weekday()) for date in sales.date]
    sales["value"] = sales.price * sales.sales
    assert rows(multilateral.rolling_geks_index(clean_df, window_weeks)) == [
        (category, *week_row)
        for category, group in sales.groupby("category_l1")
        for week_row in splice_rolling_geks(group, window_weeks)
    ]
