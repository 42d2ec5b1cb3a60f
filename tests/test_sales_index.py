"""Tests for the sales-weighted index against hand-calculated examples."""

import pytest

from pricetide import schemas
from pricetide.operators import rankings, sales_index
from tests.support import day, make_df, rows

# Fields: day, SKU, category, mean price, sales, expected index, expected percentage change.
WORKED_EXAMPLE = [
    (1, "A", "c1", 10.0, 10, 100.0, 0.0),
    (1, "B", "c1", 20.0, 30, 100.0, 0.0),
    (1, "C", "c2", 50.0, 60, 100.0, 0.0),
    (2, "A", "c1", 11.0, 10, 110.0, 10.0),
    (2, "B", "c1", 18.0, 30, 90.0, -10.0),
    (2, "C", "c2", 55.0, 60, 110.0, 10.0),
    (3, "A", "c1", 12.0, 10, 120.0, 9.09),
    (3, "N", "c1", 99.0, 10, None, 0.0),
    (4, "B", "c1", 27.0, 0, 135.0, 50.0),
    (4, "C", "c2", 50.0, 5, 100.0, -9.09),
    (5, "A", "c1", 10.0, 10, 100.0, -16.67),
]


def build_summary_and_base_prices(spark, cases):
    records = [
        (
            day(day_num),
            sku,
            "name",
            category,
            "sub",
            "brand",
            price,
            sales,
            1,
            1,
            price,
            price,
        )
        for day_num, sku, category, price, sales, *_ in cases
    ]
    sku_daily_df = make_df(spark, records, schemas.SKU_DAILY)
    return sku_daily_df, sales_index.base_prices(sku_daily_df)


@pytest.fixture(scope="module")
def worked(spark):
    return build_summary_and_base_prices(spark, WORKED_EXAMPLE)


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([], []),
        ([50.0], [(100.0, 0.0)]),
        ([50.0, 100.0], [(100.0, 0.0), (200.0, 100.0)]),
        ([100.0, 150.0], [(100.0, 0.0), (150.0, 50.0)]),
    ],
)
def test_overall_index_with_single_sku(spark, prices, expected):
    cases = [
        (day_num, "A", "c1", price, 100)
        for day_num, price in enumerate(prices, start=1)
    ]
    levels = sales_index.category_levels(*build_summary_and_base_prices(spark, cases))
    assert rows(sales_index.overall_index(levels), "index", "change_pct") == expected


def test_sku_index(worked):
    actual = rows(
        sales_index.sku_index(*worked), "date", "sku_id", "index", "change_pct"
    )
    assert actual == [(day(case[0]), case[1], *case[5:]) for case in WORKED_EXAMPLE]


def test_category_index_handles_new_sku_date_gap_and_zero_sales(worked):
    index_df = sales_index.category_index(sales_index.category_levels(*worked))
    assert rows(index_df, "category", "date", "index", "change_pct") == [
        ("c1", day(1), 100.0, 0.0),
        ("c1", day(2), 95.0, -5.0),
        ("c1", day(3), 60.0, -36.84),
        ("c1", day(4), 0.0, -100.0),
        ("c1", day(5), 100.0, 0.0),
        ("c2", day(1), 100.0, 0.0),
        ("c2", day(2), 110.0, 10.0),
        ("c2", day(4), 100.0, -9.09),
    ]


def test_overall_index(worked):
    assert rows(sales_index.overall_index(sales_index.category_levels(*worked))) == [
        (day(1), 100.0, None, 0.0),
        (day(2), 104.0, 100.0, 4.0),
        (day(3), 60.0, 104.0, -42.31),
        (day(4), 100.0, 60.0, 66.67),
        (day(5), 100.0, 100.0, 0.0),
    ]


def test_matched_index_excludes_sku_without_base_price(worked):
    matched_df = sales_index.matched_index(*worked).filter(f"date = '{day(3)}'")
    assert rows(matched_df, "index", "matched_sales_share") == [(120.0, 0.5)] * 2


def test_multiple_base_prices_do_not_inflate_category_weight(spark):
    cases = [(1, "A", "c1", 10.0, 1), (1, "A", "c2", 20.0, 1), (2, "A", "c1", 20.0, 7)]
    levels = sales_index.category_levels(*build_summary_and_base_prices(spark, cases))
    assert rows(levels.filter(f"date = '{day(2)}'")) == [(day(2), "c1", 150.0, 7)]


def test_overall_index_is_zero_when_base_date_is_missing(spark):
    levels = sales_index.category_levels(
        *build_summary_and_base_prices(spark, WORKED_EXAMPLE[3:])
    )
    assert rows(sales_index.overall_index(levels), "index") == [(0.0,)] * 4


def test_top_movers_exclude_base_date_and_break_ties_by_sku(worked):
    movers_df = rankings.top_movers(sales_index.sku_index(*worked), per_day=2)
    sku_ids = [sku for _, _, sku in rows(movers_df, "date", "side", "sku_id")]
    assert sku_ids == ["A", "B", "A", "N", "B", "C", "A", "A"]
