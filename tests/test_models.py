"""Tests for models against reference implementations, synthetic ground truth and held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pricetide import schemas
from pricetide.models import (
    attributes,
    elasticity,
    forecasts,
    outliers,
    segments,
    uncertainty,
)
from pricetide.operators import cpi
from pricetide.queries import inputs, models
from pricetide.runtime.scratch import materialize
from tests.support import assert_same_rows, cpi_day, day, make_df, make_quotes_df, rows


@pytest.fixture(scope="module")
def clean(spark, medium_dir):
    return materialize(inputs.clean(spark, medium_dir))


def root_mean_square(values):
    return math.sqrt((values**2).mean())


def trim_one_sku(prices):
    inliers, passes = np.array(prices), 0
    while passes < 10:
        log_prices = np.log(inliers)
        is_inlier = abs(log_prices - log_prices.mean()) <= 3 * log_prices.std() + 1e-9
        if is_inlier.all():
            break
        inliers, passes = inliers[is_inlier], passes + 1
    return (
        len(inliers),
        len(prices) - len(inliers),
        passes,
        inliers.min(),
        inliers.max(),
    )


def test_outlier_trimming_matches_reference_implementation(spark, awkward_dir):
    cases = {
        "exactly on the limit": [10000.0] * 9 + [10000.01],
        "never settles": [1.0] * 50
        + [math.exp(4.0**power / 10**6) for power in range(14)],
    }
    quotes = [
        {"sku_id": sku, "price": price}
        for sku, prices in cases.items()
        for price in prices
    ]
    valid_df = inputs.valid_quotes(spark, awkward_dir).union(
        make_quotes_df(spark, quotes)
    )
    prices_by_sku = (
        valid_df.select("sku_id", "price").toPandas().groupby("sku_id").price
    )
    expected = [(sku, *trim_one_sku(group)) for sku, group in prices_by_sku]
    assert {0, 10} <= {passes for _, _, _, passes, _, _ in expected}
    assert rows(outliers.trim_price_bands(valid_df)) == expected


def test_anomaly_scores_flag_only_injected_outliers(spark):
    rng = random.Random(5)
    quotes = [
        {
            "date": day(day_num),
            "sku_id": f"K{sku}",
            "shop_id": shop,
            "price": 10 * sku * markup * rng.uniform(0.97, 1.03),
            "sales": rng.randrange(40, 60),
        }
        for day_num in range(1, 29)
        for sku in range(1, 11)
        for shop, markup in (("cheap", 0.8), ("dear", 1.3), (None, 1.0))
    ]
    quotes[100]["price"] /= 100
    quotes[300]["price"] *= 2
    quotes[500]["sales"] *= 50
    scores_df = outliers.score_quotes(
        make_quotes_df(spark, [*quotes, {"sku_id": "quoted once"}])
    )
    assert scores_df.where("anomaly_score >= 0").count() == len(quotes) + 1
    assert rows(scores_df.where("needs_review"), "ingest_seq") == [
        (101,),
        (301,),
        (501,),
    ]


def test_shop_with_only_outlier_prices_is_scored_and_flagged(spark):
    quotes = [
        {
            "date": day(day_num),
            "shop_id": shop,
            "price": price,
            "is_promo": int(shop == "cents"),
        }
        for day_num in range(1, 8)
        for shop, price in (("a", 100.0), ("b", 101.0), ("c", 99.0), ("cents", 1.0))
    ]
    scores_df = outliers.score_quotes(make_quotes_df(spark, quotes))
    assert scores_df.where("anomaly_score >= 0").count() == 28
    assert rows(scores_df.where("needs_review"), "shop_id") == [("cents",)] * 7


def test_elasticity_recovers_true_coefficients_or_returns_null(spark):
    quotes = [
        {
            "shop_id": shop,
            "price": price,
            "is_promo": promo,
            "sales": int(size / price**2) << promo,
        }
        for shop, size in (("small", 6400), (None, 25600))
        for price in (4.0, 5.0, 8.0)
        for promo in (0, 1)
    ]
    quotes += [
        {"sku_id": "B", "category_l1": "c2", "price": price} for price in (9.0, 10.0)
    ]
    assert rows(elasticity.price_elasticity(make_quotes_df(spark, quotes))) == [
        ("c1", 12, 2, pytest.approx(-2), pytest.approx(math.log(2))),
        ("c2", 2, 2, None, None),
    ]


def test_bootstrap_standard_error_matches_analytic_estimate(spark):
    rng = np.random.default_rng(6)
    units = rng.integers(1, 100, 300)
    relatives = rng.uniform(80, 130, 300)
    quotes = [
        {"sku_id": f"K{sku}", "price": 100.0, "sales": int(sku < 49)}
        for sku in range(300)
    ]
    quotes += [
        {
            "date": day(2),
            "sku_id": f"K{sku}",
            "price": relatives[sku],
            "sales": units[sku],
        }
        for sku in range(300)
    ]
    clean_df = make_quotes_df(
        spark, [*quotes, {"date": day(2), "sku_id": "no base price"}]
    )
    bands = uncertainty.confidence_bands(clean_df).toArrow()
    day1_row, day2_row = rows(bands)

    index = np.average(relatives, weights=units)
    analytic_se = np.linalg.norm(units * (relatives - index)) / units.sum()
    assert day1_row == (day(1), 49, 100.0, None, None, None)
    assert day2_row[1:4] == (
        300,
        pytest.approx(index),
        pytest.approx(analytic_se, rel=0.2),
    )
    assert day2_row[4:] == pytest.approx(
        (index - 1.96 * day2_row[3], index + 1.96 * day2_row[3])
    )
    assert_same_rows(uncertainty.confidence_bands(clean_df.repartition(5)), bands)


def test_flash_index_approximates_full_index(spark, large_dir):
    prices_df, basket_df = inputs.prices_and_basket(spark, large_dir)
    sample_pdf = uncertainty.sample_basket(basket_df).toPandas()
    assert (
        sample_pdf.groupby("category_id").size().max()
        == uncertainty.FLASH_PRODUCTS_PER_LEAF
    )
    total_weight = basket_df.toPandas().product_weight.sum()
    assert sample_pdf.product_weight.sum() == pytest.approx(total_weight, rel=0.05)

    full_df = cpi.index_series(prices_df, basket_df)
    joined = full_df.join(
        uncertainty.flash_index(prices_df, basket_df), "date", "left"
    ).toPandas()
    assert (joined.flash_index - joined["index"]).abs().mean(skipna=False) < 0.5


def test_flash_index_equals_full_index_when_all_products_are_sampled(
    spark, awkward_dir
):
    prices, basket = inputs.prices_and_basket(spark, awkward_dir)
    flash_df = uncertainty.flash_index(prices, basket).selectExpr(
        "date", "flash_index AS index"
    )
    assert_same_rows(flash_df, cpi.index_series(prices, basket))


def test_hedonic_model_beats_baseline_without_target_leakage(clean):
    result = (
        attributes.hedonic_prices(clean).toPandas().set_index("sku_id").sort_index()
    )
    actual = np.log(result.actual_price)
    predicted = np.log(result.predicted_price)
    baseline_rmse = root_mean_square(
        actual[result.held_out] - actual[~result.held_out].mean()
    )
    assert (
        root_mean_square((actual - predicted)[result.held_out]) < 0.75 * baseline_rmse
    )

    perturbed_df = clean.withColumn(
        "price", expr("if(sku_id RLIKE '[05]$', 7 * price, price)")
    )
    refit = (
        attributes.hedonic_prices(perturbed_df)
        .toPandas()
        .set_index("sku_id")
        .sort_index()
    )
    assert refit.predicted_price.tolist() == pytest.approx(
        result.predicted_price.tolist()
    )


@pytest.mark.parametrize(
    ("skus", "expected"),
    [
        ({"K0": 8.0}, [None]),
        ({"K0": 8.0, "K1": 3.0}, [3, 3]),
        ({"K0": 99.0, "K1": 2.0, "K2": 8.0}, [4, 4, 4]),
    ],
    ids=["nothing to learn from", "one example", "examples that look alike"],
)
def test_hedonic_model_handles_degenerate_training_sets(spark, skus, expected):
    quotes = [
        {"sku_id": sku, "price": price, "brand": None} for sku, price in skus.items()
    ]
    result = attributes.hedonic_prices(make_quotes_df(spark, quotes))
    assert [price for (price,) in rows(result, "predicted_price")] == pytest.approx(
        expected
    )


def test_hedonic_model_handles_high_cardinality_brands(spark):
    rng = random.Random(6)
    price_levels = [math.exp(rng.gauss(4, 1)) for _ in range(3000)]
    quotes = [
        {
            "sku_id": f"K{brand}-{item}",
            "brand": f"B{brand}",
            "price": level * rng.uniform(0.9, 1.1),
        }
        for brand, level in enumerate(price_levels)
        for item in range(5)
    ]
    test_pdf = (
        attributes.hedonic_prices(make_quotes_df(spark, quotes))
        .where("held_out")
        .toPandas()
    )
    actual = np.log(test_pdf.actual_price)
    predicted = np.log(test_pdf.predicted_price)
    assert root_mean_square(actual - predicted) < 0.3 * root_mean_square(
        actual - actual.mean()
    )


def test_category_classifier_meets_held_out_accuracy_threshold(spark, large_dir):
    test_pdf = (
        models.category_from_name(spark, large_dir).where("subset = 'test'").toPandas()
    )
    assert (test_pdf.known_category == test_pdf.predicted_category).mean() >= 0.75


def test_category_classifier_beats_majority_baseline_on_small_training_set(
    spark, medium_dir
):
    skus_pdf = models.category_from_name(spark, medium_dir).toPandas()
    majority_class = skus_pdf[skus_pdf.subset == "train"].known_category.mode()[0]
    test_pdf = skus_pdf[skus_pdf.subset == "test"]
    num_correct = (test_pdf.known_category == test_pdf.predicted_category).sum()
    assert num_correct > (test_pdf.known_category == majority_class).sum()


def test_category_classifier_predicts_only_training_labels(spark):
    skus = [
        ("K1", "无线耳机", "c1"),
        ("K2", "头戴耳机", "c1"),
        ("K3", "燕麦饼干", "c2"),
    ]
    skus += [("K4", "即食燕麦", "unlisted"), ("K5", "耳机", "c3"), ("K6", " ", None)]
    quotes = [dict(zip(("sku_id", "product_name", "category_l1"), sku)) for sku in skus]
    domains = make_df(
        spark, [(c, "category_l1") for c in ("c1", "c2", "c3")], schemas.KNOWN_DOMAINS
    )
    df = make_quotes_df(spark, quotes)
    assert rows(attributes.predict_categories_from_names(df, domains))[3:] == [
        ("K4", "unlabelled", None, "c2"),
        ("K5", "test", "c3", "c1"),
        ("K6", "unlabelled", None, "c1"),
    ]
    single_class_df = attributes.predict_categories_from_names(
        df.where("sku_id != 'K3'"), domains
    )
    assert rows(single_class_df, "predicted_category") == [("c1",)] * 5
    untrained_df = attributes.predict_categories_from_names(
        df.where("sku_id = 'K5'"), domains
    )
    assert rows(untrained_df) == [("K5", "test", "c3", None)]


def test_sales_forecast_beats_mean_baseline_without_lookahead_bias(clean):
    forecast_df = forecasts.backtest_sku_sales(clean)
    forecast_pdf = forecast_df.toPandas()
    abs_error = (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    assert (
        abs_error
        < 0.96 * (forecast_pdf.baseline_units - forecast_pdf.actual_units).abs().sum()
    )
    assert forecast_pdf.date.nunique() == 14

    inflated_sales = expr(f"if(date >= '{forecast_pdf.date.min()}', 9 * sales, sales)")
    refit_df = forecasts.backtest_sku_sales(clean.withColumn("sales", inflated_sales))
    assert_same_rows(refit_df.drop("actual_units"), forecast_df.drop("actual_units"))


def test_sales_forecast_handles_zero_sales_and_unseen_weekdays(spark):
    quotes = [
        {"sales": 0},
        {"date": day(20)},
        {"date": day(20), "sku_id": "no history"},
    ]
    forecast_df = forecasts.backtest_sku_sales(make_quotes_df(spark, quotes))
    assert rows(forecast_df) == [("A", day(20), 5, 0.0, 0.0)]


def test_cpi_forecast_matches_least_squares_fit(spark):
    rng = np.random.default_rng(7)
    elapsed = np.sort(rng.choice(np.arange(-5, 400), 180, replace=False))
    indices = 100 * np.exp(
        elapsed / 5000 + 0.03 * np.sin(elapsed / 50) + rng.normal(0, 0.01, 180)
    )
    records = [(1, cpi_day(1 + int(t)), index) for t, index in zip(elapsed, indices)]
    records += [(2, cpi_day(day_num), 100.0) for day_num in range(300, 479)]
    records += [(2, cpi_day(600), 0.0), (2, cpi_day(601), None)]
    history_df = make_df(spark, records, "category_id long, date date, index double")

    def build_design_matrix(days):
        angle = 2 * np.pi * days / 365
        return np.column_stack([np.ones(len(days)), days, np.sin(angle), np.cos(angle)])

    coefs = np.linalg.lstsq(build_design_matrix(elapsed), np.log(indices))[0]
    forecast_days = np.arange(478, 508)
    assert rows(forecasts.forecast_cpi_categories(history_df)) == [
        (
            1,
            cpi_day(1 + int(t)),
            pytest.approx(index),
            pytest.approx(np.exp(365 * coefs[1])),
            180,
        )
        for t, index in zip(
            forecast_days, np.exp(build_design_matrix(forecast_days) @ coefs)
        )
    ]


def test_segments_are_compact_and_assign_skus_to_nearest_centroid(clean):
    skus = segments.segment_skus(clean).toPandas()
    features = skus[["log_price", "log_sales", "promo_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(skus.segment).mean()
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == skus.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(skus)), skus.segment].sum()
        <= 0.55 * (scaled.values**2).sum()
    )


def test_segmentation_handles_fewer_distinct_skus_than_clusters(spark):
    quotes = [
        {"sku_id": "A"},
        {"sku_id": "B", "is_promo": None},
        {"sku_id": "C", "is_promo": 1},
    ]
    sku_a, sku_b, sku_c = rows(segments.segment_skus(make_quotes_df(spark, quotes)))
    assert sku_a[1:4] == pytest.approx((math.log(10), math.log(6), 0))
    assert sku_a[1:] == sku_b[1:] and sku_a[4] != sku_c[4]
    assert rows(
        segments.segment_skus(make_quotes_df(spark, quotes[:2])), "segment"
    ) == [(0,), (0,)]
