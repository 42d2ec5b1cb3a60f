"""Tests for rounding, exact means, date handling and CSV field parsing."""

import csv
import io
import math
import random
from datetime import date
from fractions import Fraction

import numpy as np
import pytest

from pricetide.functions import csv_text, dates, numeric
from pricetide.settings import Period
from tests.support import make_df, rows


def evaluate(spark, expression, values, data_type):
    input_df = make_df(spark, enumerate(values), f"position int, x {data_type}")
    return [row[1] for row in sorted(input_df.select("position", expression).collect())]


def test_round2_matches_numpy_on_half_cents(spark):
    halves = [(cents + 0.5) / 100 for cents in range(-2000, 2000)]
    assert (
        evaluate(spark, numeric.round2("x"), halves, "double")
        == np.round(halves, 2).tolist()
    )


def test_round2_does_not_return_negative_zero(spark):
    (rounded,) = evaluate(spark, numeric.round2("x"), [-0.001], "double")
    assert math.copysign(1, rounded) == 1


def test_round_price_uses_decimal_half_even_rounding(spark):
    prices = [0.545, 1.015, 0.125, 2.675, 0.004, 1e305]
    rounded = evaluate(spark, numeric.round_price("x"), prices, "double")
    assert rounded == [0.54, 1.02, 0.12, 2.68, 0.0, 1e305]


def test_rounded_mean_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    groups = [
        [rng.randrange(1, 10**7) for _ in range(rng.choice([2, 4]))] for _ in range(500)
    ]
    groups.append([10**11 + 1, 10**11 + 4] * 500)
    records = [
        (key, cents / 100) for key, group in enumerate(groups) for cents in group
    ]
    prices = make_df(spark, records, "key int, price double")
    expected = [
        (key, round(Fraction(sum(g), len(g))) / 100) for key, g in enumerate(groups)
    ]
    for num_partitions in (1, 7):
        means = (
            prices.repartition(num_partitions)
            .groupBy("key")
            .agg(numeric.rounded_mean("price"))
        )
        assert rows(means) == expected


def test_rounded_mean_is_order_independent_with_large_price(spark):
    prices = [2e13] + [0.07] * 999
    expected = [(round(Fraction(2 * 10**15 + 7 * 999, 1000)) / 100,)]
    for ordered_prices in (prices, prices[::-1]):
        df = make_df(
            spark, [(price,) for price in ordered_prices], "price double"
        ).coalesce(1)
        assert rows(df.agg(numeric.rounded_mean("price"))) == expected


def test_rounded_mean_does_not_overflow_on_extreme_price(spark):
    prices = make_df(spark, [(1e300,), (1.0,)], "price double")
    assert rows(prices.agg(numeric.rounded_mean("price"))) == [(pytest.approx(5e299),)]


@pytest.mark.parametrize(
    ("indices", "expected"),
    [
        ([(100.01, 1), (100.04, 1)], 100.02),
        ([(100.01, 10**18), (100.04, 10**18)], 100.02),
        ([(100.01, 10**14), (100.04, 10**14 + 1)], 100.03),
        ([(120.0, 1), (None, 1)], 60.0),
        ([(None, 1)], 0.0),
        ([(120.0, 0)], 0.0),
    ],
)
def test_rounded_weighted_mean(spark, indices, expected):
    mean = numeric.rounded_weighted_mean("index", "sales")
    assert rows(make_df(spark, indices, "index double, sales long").agg(mean)) == [
        (expected,)
    ]


def test_weighted_mean_is_null_for_zero_sum_weights_but_not_tiny_weights(spark):
    records = [("cancel", 5.0, w) for w in (0.1, 0.2, -0.3)] + [("tiny", 4.0, 1e-30)]
    df = make_df(spark, records, "key string, value double, weight double")
    means = df.groupBy("key").agg(numeric.weighted_mean("value", "weight"))
    assert rows(means) == [("cancel", None), ("tiny", 4.0)]


def test_date_parsing_is_strict(spark):
    valid = {"2023-06-01": date(2023, 6, 1), "2024-2-29": date(2024, 2, 29)}
    invalid = [
        "2023-02-29",
        "2023-06",
        "2023-06-01 ",
        "2023-06-01\n",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(spark, dates.parse_date("x"), [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *(None for _ in invalid)]


def test_price_file_date_and_is_price_file_accept_same_names(spark):
    stems = [
        "20250517",
        "20240229",
        "00010101",
        "20250631",
        "2025517",
        "00000101",
        "latest",
    ]
    names = [f"daily_prices_{stem}.csv" for stem in stems]
    names += ["DAILY_PRICES_20250517.csv", "daily_prices_20250517.csv.bak"]
    has_date = evaluate(spark, dates.price_file_date("x").isNotNull(), names, "string")
    assert (
        has_date
        == [dates.is_price_file(name) for name in names]
        == [True] * 3 + [False] * 6
    )


def test_period_parsing_and_date_ranges():
    assert Period.of("2024-02-28", "2024-3-1").day_count == 3
    assert Period.of("2024-03-01", "2024-02-28").days() == []
    assert Period.of("2024-03-01").days() == [date(2024, 3, 1)]
    with pytest.raises(ValueError):
        Period.of("2023-02-30")


def test_fields_round_trip_with_standard_csv_quoting(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a",\\ 价', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = make_df(spark, zip(buffer.getvalue().splitlines()), "line string")
    split_df = lines.select(csv_text.split_fields("line").alias("fields"))
    fields = split_df.select(
        [csv_text.field_text("fields", position) for position in "123"]
    )
    assert rows(fields) == sorted(map(tuple, records))
