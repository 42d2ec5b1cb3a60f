"""Rounding and means for prices and indices.

Published figures are rounded at each aggregation level and feed the next, so a last-digit error
would propagate. The rounded means therefore sum integers, which makes them independent of
partitioning, and round half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Quoted prices are interpreted as decimals with this many places.
PRICE_PLACES = 6

# A sum of mixed-sign weights is treated as zero within this fraction of their total magnitude.
_CANCELLATION_TOLERANCE = 1e-12


def finite(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def is_positive(value: str) -> Column:
    """Check for finite values above 0. Spark orders NaN above infinity, so NaN is also rejected."""
    return expr(f"{value} > 0 AND {value} < double('inf')")


def round2(value: str) -> Column:
    """Round a double to 2 places the way NumPy does, but never to negative zero."""
    return expr(_round2_sql(value))


def round_price(price: str) -> Column:
    """Round a price, interpreted as a decimal, to whole cents."""
    cents = f"rint(rint({price} * 1e{PRICE_PLACES}) / 1e{PRICE_PLACES - 2})"
    return expr(f"if({price} = rint({price}), {price}, {cents} / 100)")


def change_pct(value: str, previous: str) -> Column:
    """Return the percentage change to 2 places; 0 if either value is null or ``previous`` is 0."""
    change = _round2_sql(f"(try_divide({value}, {previous}) - 1) * 100")
    return expr(f"coalesce({change}, 0D)")


def rounded_mean(price: str, places: int = PRICE_PLACES) -> Column:
    """Aggregate prices, as ``places``-place decimals, to their exact mean rounded to 2 places.

    Spark can only sum values of up to 28 digits exactly, so a group with a price of 10^22 or more
    falls back to a floating-point mean instead of failing the job.
    """
    scaled = _scaled_integer_sql(price, places)
    cents = _divide_half_even(
        f"sum({scaled})", f"count({price}) * {10 ** (places - 2)}"
    )
    approx_mean = _round2_sql(f"avg({price})")
    return expr(f"if(count({scaled}) = count({price}), {cents} / 100, {approx_mean})")


def rounded_weighted_mean(index: str, weight: str) -> Column:
    """Aggregate 2-place indices to their exact integer-weighted mean, rounded to 2 places.

    A null index contributes only its weight. The mean is 0 if there is no weight or no index.
    """
    scaled = _scaled_integer_sql(index, 2)
    weighted = f"try_multiply({scaled}, {weight})"
    hundredths = _divide_half_even(f"sum({weighted})", f"sum({weight})")
    approx_mean = _round2_sql(f"try_divide(sum({index} * {weight}), sum({weight}))")
    mean = f"if(count({weighted}) = count({index} * {weight}), {hundredths} / 100, {approx_mean})"
    return expr(f"coalesce({mean}, 0D)")


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate values to their unrounded weighted mean; null if the weights sum to 0.

    A null value contributes only its weight.
    """
    return divide_by_weight(
        f"sum({value} * {weight})", f"sum({weight})", f"sum(abs({weight}))"
    )


def divide_by_weight(total: str, weight: str, abs_weight_sum: str) -> Column:
    """Return ``total / weight``, treating a null total as 0; null if the weight is zero.

    ``abs_weight_sum`` is the sum of the absolute weights. It distinguishes weights that cancel
    out, leaving an order-dependent floating-point residual, from weights that are just small.
    """
    return expr(
        f"CASE WHEN abs({weight}) > {_CANCELLATION_TOLERANCE} * {abs_weight_sum} "
        f"THEN coalesce({total}, 0D) / {weight} + 0D END"
    )


def _round2_sql(value: str) -> str:
    return f"(rint(({value}) * 100) / 100 + 0D)"


def _scaled_integer_sql(value: str, places: int) -> str:
    """Build SQL that scales a value by 10^places and rounds it to a ``decimal(28, 0)``.

    Casting via bigint is much faster and is equivalent below 2^53, where integers are exact.
    """
    scaled = f"rint({value} * 1e{places})"
    bigint_cast = f"CAST(bigint({scaled}) AS decimal(28, 0))"
    direct_cast = f"try_cast({scaled} AS decimal(28, 0))"
    return f"if(abs({scaled}) < {2**53}, {bigint_cast}, {direct_cast})"


def _divide_half_even(numerator: str, denominator: str) -> str:
    """Build SQL that divides integers with exact half-even rounding; null for a denominator of 0.

    Below 2^52, floating-point error can't cross a rounding boundary. For larger numerators, an even
    quotient is split off in slower decimal arithmetic, so only a remainder below 2 is computed in
    floating point.
    """
    divisor = f"nullif({denominator}, 0)"
    twice_divisor = f"(2 * CAST({divisor} AS decimal(20, 0)))"
    fast_path = f"rint(double({numerator}) / {divisor})"
    remainder = f"{numerator} % {twice_divisor}"
    slow_path = f"double(({numerator} - {remainder}) / {divisor}) + rint(double({remainder}) / {divisor})"
    return f"if(abs({numerator}) < {2**52}, {fast_path}, {slow_path})"
