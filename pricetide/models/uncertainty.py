"""Sampling estimates: bootstrap confidence bands and a flash index from a basket sample."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    desc,
    expr,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from pricetide.operators import cpi
from pricetide.operators.index_formulas import join_base_period
from pricetide.operators.relational import top_n_per_group
from pricetide.runtime.scratch import materialize
from pricetide.settings import BASE_DATE

NUM_RESAMPLES = 200
MIN_SKUS_FOR_BAND = 50
BAND_STANDARD_ERRORS = 1.96

FLASH_PRODUCTS_PER_LEAF = 20

# SKUs per matrix multiplication. Limits the size of the dense day-by-SKU matrices.
_SKUS_PER_BLOCK = 1000


def confidence_bands(
    clean_df: DataFrame,
    base_date: date = BASE_DATE,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute the daily sales-weighted index of matched SKUs with its standard error and band.

    Uses the Poisson bootstrap: a SKU's multiplicity in each resample is derived from a hash, so
    all resamples are aggregated in one pass and no task needs all rows for a day.
    """
    sku_histories = (
        join_base_period(clean_df, base_date)
        .filter("units > 0")
        .selectExpr(
            "sku_id",
            "unix_date(date) AS day",
            "double(units) AS weight",
            "units * (100 * (price / base_price)) AS weighted",
        )
        .groupBy("sku_id")
        .agg(expr("collect_list(struct(day, weight, weighted)) AS days"))
        .withColumn("sku_hash", expr(f"xxhash64({seed}L, sku_id)"))
    )
    draws = transform(
        expr(f"sequence(0, {num_resamples})"),
        lambda resample_id: _deterministic_uniform("sku_hash", resample_id),
    )
    resampled = (
        _resampled_sums(sku_histories.select("days", draws.alias("draws")))
        .groupBy(date_from_unix_date("day").alias("date"), "resample")
        .agg(
            expr("bigint(sum(skus)) AS sku_count"),
            expr("try_divide(sum(weighted), sum(weight)) AS index"),
        )
    )
    std_error_sql = "stddev(index) FILTER (WHERE resample > 0)"
    return (
        resampled.groupBy("date")
        .agg(
            expr("max(sku_count) AS sku_count"),
            expr("max(index) FILTER (WHERE resample = 0) AS index"),
            expr(
                f"if(max(sku_count) >= {MIN_SKUS_FOR_BAND}, {std_error_sql}, NULL) AS std_error"
            ),
        )
        .selectExpr(
            "*",
            f"index - {BAND_STANDARD_ERRORS} * std_error AS band_low",
            f"index + {BAND_STANDARD_ERRORS} * std_error AS band_high",
        )
    )


def sample_basket(
    basket: DataFrame, products_per_leaf: int = FLASH_PRODUCTS_PER_LEAF, seed: int = 0
) -> DataFrame:
    """Sample up to ``products_per_leaf`` products per leaf category, reweighted to represent it.

    Uses priority sampling (Duffield, Lund and Thorup, 2007). Higher-weight products are more
    likely to be selected, weighted sums stay unbiased, and leaves within the limit are unchanged.
    """
    priority = F.abs("product_weight") / _deterministic_uniform(
        expr(f"{seed}L"), "product_id"
    )
    candidates = top_n_per_group(
        basket.withColumn("priority", priority),
        ["category_id"],
        [desc("priority"), "product_id"],
        products_per_leaf + 1,
    )
    threshold = expr(f"max(if(place > {products_per_leaf}, priority, 0))")
    adjusted_weight = expr(
        "sign(product_weight) * greatest(abs(product_weight), threshold)"
    )
    return materialize(
        candidates.withColumn(
            "threshold", threshold.over(Window.partitionBy("category_id"))
        )
        .filter(f"place <= {products_per_leaf}")
        .withColumn("product_weight", adjusted_weight)
        .select(basket.columns)
    )


def flash_index(
    prices: DataFrame,
    basket: DataFrame,
    products_per_leaf: int = FLASH_PRODUCTS_PER_LEAF,
    seed: int = 0,
) -> DataFrame:
    """Compute an early estimate of the daily CPI using only the products in ``sample_basket``.

    The same sample is used every day, so changes in the estimate reflect price changes.
    """
    category_indices = cpi.category_index(
        prices, sample_basket(basket, products_per_leaf, seed)
    )
    return cpi.overall_index(category_indices).withColumnsRenamed(
        {"index": "flash_index", "price_count": "sampled_prices"}
    )


def _deterministic_uniform(*hash_cols: Column | str) -> Column:
    """Hash the given columns to a deterministic uniform value in (0, 1]."""
    return (shiftrightunsigned(xxhash64(*hash_cols), 11) + 1) / float(2**53)


def _resampled_sums(sku_histories: DataFrame) -> DataFrame:
    """Compute per-partition sums by day and resample. Resample 0 includes every SKU once.

    A SKU's multiplicities are constant across days, so the sums reduce to a matrix multiplication.
    """
    # Maps uniform draws to Poisson(1) counts. Counts above 12 have negligible probability.
    poisson_cdf = list(
        accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    )

    def sum_block(block: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        draws = block["draws"].flatten().to_numpy().reshape(block.num_rows, -1)
        multiplicities = np.searchsorted(poisson_cdf, draws).astype(float)
        multiplicities[:, 0] = 1
        quote_days, *measures = (
            field.to_numpy() for field in block["days"].flatten().flatten()
        )
        days, day_idx, sku_counts = np.unique(
            quote_days, return_inverse=True, return_counts=True
        )
        sku_idx = np.repeat(
            np.arange(block.num_rows), block["days"].value_lengths().to_numpy()
        )
        matrices = np.zeros((2, len(days), block.num_rows))
        matrices[:, day_idx, sku_idx] = measures
        count_matrix = np.outer(sku_counts, np.ones(multiplicities.shape[1]))
        return zip(days, np.stack([count_matrix, *(matrices @ multiplicities)], axis=1))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, _SKUS_PER_BLOCK):
                for day, sums in sum_block(batch.slice(start, _SKUS_PER_BLOCK)):
                    totals[day] = totals.get(day, 0) + sums
        for day, sums in totals.items():
            resample_ids = np.arange(sums.shape[1], dtype=np.int32)
            columns = [np.full_like(resample_ids, day), resample_ids, *sums]
            yield pa.record_batch(
                columns, ["day", "resample", "skus", "weight", "weighted"]
            )

    schema = "day int, resample int, skus double, weight double, weighted double"
    return sku_histories.mapInArrow(sum_partition, schema)
