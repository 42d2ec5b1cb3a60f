"""Fault injection on real quotes, for testing the cleaning rules and data quality checks.

Each random value is a hash of the seed, the row's key and a purpose-specific salt. Output is
therefore deterministic for a given seed, regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
)

from pricetide.operators.relational import join_null_safe
from pricetide.operators.skew import Groups, fits_broadcast, apply_per_group
from pricetide.runtime.scratch import materialize

DIRTY_RATE = 0.02
FAULTS = ("negative_price", "negative_sales", "empty_name", "spike")

# Number of leading bits used to bucket each day's sampling hashes into bands.
_BAND_BITS = 8


class _SeededRandom:
    """Deterministic pseudorandom values for rows identified by ``keys``."""

    def __init__(self, seed: int, *keys: str):
        self._identity = ", ".join([f"{seed}L", *keys])

    def bits(self, salt: str) -> Column:
        return expr(f"xxhash64('{salt}', {self._identity})")

    def uniform(self, salt: str, low: Column | float, high: Column | float) -> Column:
        return shiftrightunsigned(self.bits(salt), 11) / 2**53 * (high - low) + low

    def integer(self, salt: str, low: int, high: int) -> Column:
        return (pmod(self.bits(salt), high - low + 1) + low).cast("int")

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), self.integer(salt, 0, len(values) - 1))


def inject_faults(
    quotes: DataFrame, rate: float = DIRTY_RATE, seed: int = 0
) -> DataFrame:
    """Corrupt exactly ``rate`` of each day's quotes, rounded down but at least one.

    ``fault`` holds the injected fault type, or null for unchanged quotes. The quotes with each
    day's lowest sampling hashes (``lot``) are selected. Only the hash bucket (``band``) containing
    the cutoff has to be shuffled and ranked.
    """
    rng = _SeededRandom(seed, "ingest_seq")

    def with_fault(df: DataFrame, condition: str) -> DataFrame:
        fault = when(expr(condition), rng.choice("fault", FAULTS))
        return df.select(*quotes.columns, fault.alias("fault"))

    def assign_faults_by_rank(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.with_running_total(df, ["lot", "ingest_seq"], lit(1), "turn")
        return with_fault(df, "turn <= victims_left")

    price = (
        when(expr("fault = 'negative_price'"), -F.abs("price"))
        .when(expr("fault = 'spike'"), col("price") * rng.uniform("spike", 10, 20))
        .otherwise(col("price"))
    )
    sampling_hash = rng.bits("lot")
    hashed_df = quotes.withColumns(
        {"lot": sampling_hash, "band": shiftright(sampling_hash, 64 - _BAND_BITS)}
    )
    cutoffs = materialize(_cutoff_bands(hashed_df, rate))
    joined_df = join_null_safe(
        hashed_df, broadcast(cutoffs) if fits_broadcast(cutoffs) else cutoffs, ["date"]
    )
    cutoff_band_df = apply_per_group(
        materialize(joined_df.filter("band = last_band")),
        ["date"],
        assign_faults_by_rank,
    )
    other_bands_df = with_fault(
        joined_df.filter("band != last_band"), "band < last_band"
    )
    return other_bands_df.unionByName(cutoff_band_df).withColumns(
        {
            "price": price,
            "sales": expr("if(fault = 'negative_sales', -abs(sales), sales)"),
            "product_name": expr("if(fault = 'empty_name', '', product_name)"),
        }
    )


def inject_duplicates(quotes: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Duplicate about ``rate`` of the quotes, renumbering ``ingest_seq`` so copies are adjacent."""
    duplicate_count = when(
        _SeededRandom(seed, "ingest_seq").uniform("repeat", 0, 1) < rate, 1
    ).otherwise(0)
    return (
        quotes.withColumn("copy", explode(sequence(lit(0), duplicate_count)))
        .withColumn("ingest_seq", expr("2 * ingest_seq + copy"))
        .drop("copy")
    )


def _cutoff_bands(hashed_df: DataFrame, rate: float) -> DataFrame:
    """Return each day's cutoff band (``last_band``) and its fault count (``victims_left``)."""
    date_window = Window.partitionBy("date")
    count_exprs = {
        "day_size": F.sum("count").over(date_window),
        "earlier": F.sum("count").over(date_window.orderBy("band")) - col("count"),
    }
    fault_count_expr = f"least(day_size, greatest(1, bigint(day_size * {rate}D)))"
    return (
        hashed_df.groupBy("date", "band")
        .count()
        .withColumns(count_exprs)
        .withColumn("victims_left", expr(f"{fault_count_expr} - earlier"))
        .filter("victims_left BETWEEN 1 AND count")
        .selectExpr("date", "band AS last_band", "victims_left")
    )
