"""Tests for cleaning, summaries and data quality checks against hand-computed results."""

import pytest

from pricetide import schemas
from pricetide.operators import cleaning, quality, summaries
from pricetide.settings import Period
from tests.support import day, make_df, make_quotes_df, rows

# Quotes in ingestion order, each with its expected rejection reason (None if valid).
WORKED_EXAMPLE = [
    ({"shop_id": "S1", "price": -10.0}, "price"),
    ({"shop_id": "S1"}, None),
    ({"shop_id": "S1", "price": 11.0}, "repeat"),
    ({"price": 0.0}, "price"),
    ({"sales": -1}, "sales"),
    ({"product_name": ""}, "name"),
    ({"product_name": None}, "name"),
    ({"price": 12.0, "sales": 0}, None),
    ({"price": 200.0}, "spike"),
    ({"sku_id": "B"}, None),
    ({"sku_id": "B", "price": 200.0}, None),
    ({"sku_id": "C", "sales": 1}, None),
    ({"sku_id": "C", "sales": 1}, None),
    ({"sku_id": "C", "sales": 1, "price": 100.0}, None),
    ({"price": float("nan")}, "price"),
    ({"sku_id": None, "price": None}, "sku"),
    ({"date": None, "sku_id": None}, "date"),
    ({"date": day(0)}, "date"),
]


@pytest.fixture(scope="module")
def worked_quotes(spark):
    return make_quotes_df(spark, [quote for quote, _ in WORKED_EXAMPLE])


def test_each_quote_is_valid_or_rejected_by_first_failed_rule(worked_quotes):
    valid = [
        (seq, None)
        for (seq,) in rows(cleaning.clean_quotes(worked_quotes), "ingest_seq")
    ]
    rejected = rows(cleaning.rejected_quotes(worked_quotes), "ingest_seq", "reason")
    assert [reason for _, reason in sorted(valid + rejected)] == [
        r for _, r in WORKED_EXAMPLE
    ]


def test_spike_is_removed_before_deduplication(spark):
    quotes = make_quotes_df(
        spark, [{"shop_id": "X", "price": 500.0}, {"shop_id": "X"}, {}]
    )
    assert rows(cleaning.clean_quotes(quotes), "ingest_seq") == [(2,), (3,)]


def test_only_historical_median_detects_spike_on_single_quote_day(spark):
    quotes = make_quotes_df(spark, [{}, {}, {"date": day(2), "price": 500.0}])
    assert cleaning.clean_quotes(quotes).count() == 3
    assert rows(cleaning.clean_with_historical_median(quotes), "ingest_seq") == [
        (1,),
        (2,),
    ]


def test_rollups_average_sku_means_instead_of_quotes(worked_quotes):
    sku_days = summaries.sku_daily(cleaning.clean_quotes(worked_quotes))
    assert rows(sku_days, "sku_id", "avg_price", "total_sales") == [
        ("A", 11.0, 5),
        ("B", 105.0, 10),
        ("C", 40.0, 3),
    ]
    assert rows(summaries.category_daily(sku_days)) == [
        (day(1), "c1", 52.0, 18, 3, 7, 10.0, 200.0)
    ]
    assert rows(summaries.overall_daily(sku_days)) == [
        (day(1), 52.0, 18, 3, 7, 10.0, 200.0)
    ]


def test_quality_checks_fail_before_cleaning_and_pass_after(worked_quotes):
    assert rows(quality.check_clean(worked_quotes)) == [
        ("clean_bad_name", 2.0, False),
        ("clean_bad_price", 4.0, False),
        ("clean_bad_sales", 1.0, False),
    ]
    clean_df = cleaning.clean_quotes(worked_quotes)
    assert rows(quality.check_clean(clean_df), "passed") == [(True,)] * 3


def test_coverage_fails_when_too_many_skus_are_dropped(worked_quotes):
    coverage = quality.check_sku_coverage(
        worked_quotes, worked_quotes.filter("sku_id != 'A'")
    )
    assert rows(coverage) == [("sku_coverage", 2 / 3, False)]


def test_calendar_is_empty_for_reversed_period(spark):
    assert quality.build_calendar(spark, Period(day(5), day(1))).collect() == []


def test_conform_quotes_rejects_missing_columns_and_non_numeric_price(worked_quotes):
    with pytest.raises(ValueError, match="brand, platform"):
        quality.conform_quotes(worked_quotes.drop("brand", "platform"))
    with pytest.raises(ValueError, match="price must be numeric"):
        quality.conform_quotes(worked_quotes.withColumn("price", worked_quotes.brand))


def test_missing_optional_columns_get_defaults(spark):
    ddl = ", ".join(f"{name} string" for name in schemas.REQUIRED_QUOTE_COLUMNS[:-2])
    records = [
        ("2023-06-01", "A", "name", "c1", "sub", "b", "web", price, 1)
        for price in (4, 3)
    ]
    quotes = quality.conform_quotes(
        make_df(spark, records, f"{ddl}, price int, sales int")
    )
    assert quotes.schema.simpleString() == schemas.DELIVERED_QUOTES.simpleString()
    defaulted_cols = [
        name for name in quotes.columns if quality.is_defaulted_column(quotes, name)
    ]
    assert defaulted_cols == ["ingest_seq", "load_date"]
    assert rows(cleaning.clean_quotes(quotes), "price", "load_date") == [(4.0, day(1))]
