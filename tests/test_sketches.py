"""Tests that sketch-based aggregations stay within their error bounds."""

import numpy as np
import pytest

from pricetide.operators import sketches
from pricetide.plans.coverage import store_coverage_sketches
from pricetide.queries import inputs, market
from pricetide.settings import Period
from tests.support import day, make_quotes_df, rows


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def valid(spark, data_dir):
    columns = ["date", "category_l1", "sku_id", "shop_id", "price"]
    return inputs.valid_quotes(spark, data_dir).select(columns).toArrow().to_pandas()


def test_approx_percentiles_are_observed_prices_within_rank_error(
    spark, data_dir, valid
):
    groups = {
        key: np.sort(group.price)
        for key, group in valid.groupby(["date", "category_l1"])
    }
    result = rows(market.approx_price_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, len(prices)) for key, prices in groups.items()
    ]
    for date, category, count, *estimates in result:
        for percentile, estimate in zip(sketches.PERCENTILES, estimates):
            ranks = np.flatnonzero(groups[date, category] == estimate) + 1
            assert abs(ranks - percentile / 100 * count).min() <= 0.005 * count + 1


def test_daily_and_monthly_approx_distinct_counts_are_within_tolerance(
    spark, data_dir, valid
):
    starts = {
        "day": valid.date,
        "month": valid.date.map(lambda date: date.replace(day=1)),
    }
    expected = [
        (
            period,
            *key,
            len(group),
            pytest.approx(group.sku_id.nunique(), rel=0.05),
            pytest.approx(group.shop_id.nunique(), rel=0.05),
        )
        for period, start in starts.items()
        for key, group in valid.groupby([start, "category_l1"])
    ]
    assert rows(market.approx_distinct_coverage(spark, data_dir)) == expected


def test_monthly_coverage_merges_sketches_from_separate_runs(spark, tmp_path):
    old_df = make_quotes_df(
        spark, [{"shop_id": None}, {"date": day(2), "category_l1": "replaced"}]
    )
    new_df = make_quotes_df(spark, [{"date": day(2), "shop_id": None}])
    store_coverage_sketches(old_df, str(tmp_path))
    sketches_df = store_coverage_sketches(new_df, str(tmp_path), Period.of(day(2)))
    monthly_df = sketches.coverage_estimates(sketches_df).where("period = 'month'")
    assert rows(monthly_df) == [("month", day(1), "c1", 2, 1, 0)]
