"""Predict a SKU's price and category from its descriptive attributes.

Each model is fitted on a training split and applied to all SKUs. SKUs whose ID ends in 0 or 5 are
held out, so the output can be used to evaluate performance on unseen SKUs.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from pricetide.operators.relational import keep_first, keep_last
from pricetide.operators.skew import join_lookup, with_median
from pricetide.runtime.scratch import materialize
from pricetide.schemas import LABEL_COLUMNS

# Allocate this many hash buckets per term to keep collisions rare. The total is capped at what
# the solver should hold in memory; past the cap, collisions increase but no term is dropped.
_BUCKETS_PER_TERM = 64
_MAX_BUCKETS = 1 << 22

# L2 regularisation strength, equivalent to this many SKUs on which a term had no effect.
RIDGE_PENALTY = 1.0

# Added to every SKU so that even a blank or entirely unseen name gets a prediction.
_CONSTANT_TERM = "*"


def hedonic_prices(clean_quotes: DataFrame) -> DataFrame:
    """Return each SKU's median price and the price predicted from its name, categories and brand.

    The model is a ridge regression of log price on the categories, the brand and the name's
    character bigrams.
    """
    quotes = materialize(
        clean_quotes.select("ingest_seq", "sku_id", *LABEL_COLUMNS, "price")
    )
    quotes_with_median = with_median(quotes, ["sku_id"], "price", "actual_price")
    label_terms = ", ".join(
        f"'{label}=' || {label}" for label in LABEL_COLUMNS if label != "product_name"
    )
    skus = materialize(
        keep_last(quotes_with_median, ["sku_id"], "ingest_seq").select(
            "sku_id",
            _is_held_out().alias("held_out"),
            "actual_price",
            expr("ln(actual_price) AS label"),
            concat(_name_bigrams(), expr(f"array_compact(array({label_terms}))")).alias(
                "terms"
            ),
        )
    )
    output_cols = ["sku_id", "held_out", "actual_price"]
    train_skus = skus.filter("NOT held_out")
    train_count, min_label, max_label = train_skus.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return skus.select(*output_cols, exp(lit(min_label)).alias("predicted_price"))

    vectorizer = _build_vectorizer(train_skus)
    regression = LinearRegression(
        regParam=RIDGE_PENALTY / train_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=500,
        tol=1e-14,
    )
    model = regression.fit(vectorizer.transform(train_skus))
    clipped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    predictions = model.transform(vectorizer.transform(skus))
    return predictions.select(
        *output_cols, exp(clipped_prediction).alias("predicted_price")
    )


def predict_categories_from_names(
    clean_quotes: DataFrame, known_domains: DataFrame
) -> DataFrame:
    """Return each SKU's known category, if any, and the category predicted from its name.

    The model is a decision list over character bigrams, which need no word boundaries. Only the
    highest-confidence bigram determines the prediction, so brands and colours, which occur in
    every category, can't outweigh the product type.
    """
    known_categories = known_domains.filter("field_name = 'category_l1'").selectExpr(
        "known_value AS category_l1", "known_value AS known_category"
    )
    subset = (
        when(isnull("known_category"), "unlabelled")
        .when(_is_held_out(), "test")
        .otherwise("train")
    )
    latest_per_sku = materialize(
        keep_last(clean_quotes, ["sku_id"], "ingest_seq").select(
            "sku_id", "category_l1", _name_bigrams().alias("terms")
        )
    )
    skus = join_lookup(
        latest_per_sku,
        materialize(known_categories.distinct()),
        ["category_l1"],
        "left",
    )
    terms = skus.select(
        "sku_id",
        subset.alias("subset"),
        "known_category",
        explode("terms").alias("term"),
    )
    rules = _fit_decision_list(terms.filter("subset = 'train'"))
    candidates = join_lookup(terms, rules, ["term"], "left")
    predictions = keep_first(
        candidates, ["sku_id"], desc("confidence"), "predicted_category"
    )
    return predictions.select(
        "sku_id", "subset", "known_category", "predicted_category"
    )


def _fit_decision_list(examples: DataFrame) -> DataFrame:
    """Return each term's most frequent category, smoothing ``confidence`` by one counterexample.

    The constant term provides the fallback rule, which has the lowest priority.
    """
    term_count = F.sum("count").over(Window.partitionBy("term"))
    rules = (
        examples.groupBy("term", expr("known_category AS predicted_category"))
        .count()
        .select(
            "term",
            "predicted_category",
            (col("count") / (term_count + 1)).alias("confidence"),
        )
    )
    best_rules = keep_first(rules, ["term"], desc("confidence"), "predicted_category")
    adjusted_confidence = expr(f"if(term = '{_CONSTANT_TERM}', 0, confidence)")
    return materialize(best_rules.withColumn("confidence", adjusted_confidence))


def _is_held_out() -> Column:
    return expr("right(sku_id, 1) IN ('0', '5')")


def _name_bigrams() -> Column:
    """Return the distinct letter bigrams in the full product name, plus the constant term."""
    bigrams = r"regexp_extract_all(lower(product_name), r'(?=(\p{L}{2}))')"
    return expr(f"array_union({bigrams}, array('{_CONSTANT_TERM}'))")


def _build_vectorizer(train_skus: DataFrame) -> HashingTF:
    """Build a hashing vectorizer whose dimension scales with the number of distinct terms."""
    num_terms = train_skus.selectExpr("explode(terms) AS term").distinct().count()
    num_buckets = min(1 << (num_terms * _BUCKETS_PER_TERM).bit_length(), _MAX_BUCKETS)
    return HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="terms", outputCol="features"
    )
