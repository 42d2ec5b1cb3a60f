"""Tests that injected faults match their specification and are handled by cleaning."""

import pytest
from pyspark.sql.functions import lit, right

from pricetide.operators import quality, synthetic
from pricetide.operators.cleaning import clean_quotes
from pricetide.operators.relational import union_all
from pricetide.operators.skew import HOT_GROUP_ROWS
from pricetide.plans.datasets import IndexDatasets
from pricetide.queries import inputs
from pricetide.queries import synthetic as rehearsals
from pricetide.runtime.scratch import materialize
from pricetide.settings import INDEX_PERIOD
from tests.support import assert_same_rows, make_quotes_df, rows, session_settings


def test_quotes_with_injected_faults_pass_quality_checks_after_cleaning(
    spark, small_dir
):
    constant_labels = {"product_name": "name", "category_l2": "kind", "brand": "brand"}
    valid_df = inputs.clean(spark, small_dir).withColumn(
        "category_l1", right("sku_id", lit(1))
    )
    valid_df = materialize(
        valid_df.withColumns({k: lit(v) for k, v in constant_labels.items()}).dropna()
    )
    dirty_df = materialize(
        synthetic.inject_duplicates(synthetic.inject_faults(valid_df), rate=0.03)
    )
    assert dirty_df.select("ingest_seq").distinct().count() == dirty_df.count()
    assert dirty_df.count() / valid_df.count() == pytest.approx(1.03, abs=0.01)

    clean_df = clean_quotes(dirty_df)
    datasets = IndexDatasets(clean_df)
    checks = [
        quality.check_keys(dirty_df, INDEX_PERIOD),
        quality.check_clean(clean_df),
        quality.check_sku_coverage(dirty_df, clean_df),
        quality.check_base_index(datasets.overall_index),
    ]
    assert rows(union_all(checks).where("NOT passed")) == []
    assert datasets.daily_report.count() == valid_df.select("date").distinct().count()


def test_fault_injection_corrupts_exact_fraction_of_rows_per_day(spark, awkward_dir):
    original_pdf = (
        inputs.valid_quotes(spark, awkward_dir).toPandas().set_index("ingest_seq")
    )
    dirty_pdf = (
        rehearsals.inject_dirty(spark, awkward_dir).toPandas().set_index("ingest_seq")
    )
    dirty_pdf = dirty_pdf.loc[original_pdf.index]
    for _, daily_pdf in dirty_pdf.groupby("date"):
        assert daily_pdf.fault.count() == max(1, int(len(daily_pdf) * 0.02))

    is_unchanged = dirty_pdf.fault.isna()
    assert (
        dirty_pdf[is_unchanged].drop(columns="fault").equals(original_pdf[is_unchanged])
    )
    assert set(dirty_pdf.fault.dropna()) == set(synthetic.FAULTS)
    assert (
        (dirty_pdf.price / original_pdf.price)[dirty_pdf.fault == "spike"]
        .between(10, 20)
        .all()
    )
    assert (dirty_pdf.price == -original_pdf.price)[
        dirty_pdf.fault == "negative_price"
    ].all()
    assert (dirty_pdf.sales == -original_pdf.sales)[
        dirty_pdf.fault == "negative_sales"
    ].all()
    assert (dirty_pdf.product_name == "")[dirty_pdf.fault == "empty_name"].all()


def test_fault_injection_depends_on_seed_but_not_partitioning(spark):
    quotes_df = make_quotes_df(spark, [{}] * 500)
    baseline = synthetic.inject_faults(quotes_df).toArrow()
    with session_settings(spark, {HOT_GROUP_ROWS: 50}):
        assert_same_rows(synthetic.inject_faults(quotes_df.repartition(3)), baseline)
    assert rows(synthetic.inject_faults(quotes_df, seed=1)) != rows(baseline)
