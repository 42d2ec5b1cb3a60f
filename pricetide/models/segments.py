"""Cluster SKUs by price, sales volume and promotion frequency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from pricetide.runtime.scratch import materialize

NUM_SEGMENTS = 5

_FEATURES = ("log_price", "log_sales", "promo_share")
_MAX_ITERATIONS = 50

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def segment_skus(
    clean_quotes: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Compute SKU features and assign a ``segment`` by k-means on their standardised values."""
    skus = materialize(
        clean_quotes.groupBy("sku_id").agg(
            expr("avg(ln(price)) AS log_price"),
            expr("log1p(avg(sales)) AS log_sales"),
            expr("count_if(is_promo = 1) / count(*) AS promo_share"),
        )
    )
    feature_stats = skus.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    )
    standardised_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, feature_stats.first())
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not standardised_cols:
        return skus.withColumn("segment", lit(0))

    sku_vectors = skus.withColumn(
        "features", array_to_vector(array(*standardised_cols))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="segment"
    )
    return kmeans.fit(sku_vectors).transform(sku_vectors).drop("features")
