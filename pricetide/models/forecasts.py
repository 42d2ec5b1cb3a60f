"""Forecast SKU sales (the weights of the sales index) and CPI category indices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, datediff, lit, weekday

from pricetide.operators.skew import join_lookup
from pricetide.operators.summaries import daily_price_and_units
from pricetide.runtime.scratch import materialize
from pricetide.settings import BASKET_RULES

SALES_HORIZON_DAYS = 14

# Half-life of the exponential decay used to weight each day in a SKU's sales level.
SALES_HALF_LIFE_DAYS = 28

CPI_HORIZON_DAYS = 30
CPI_MIN_TRAINING_DAYS = 180
DAYS_PER_YEAR = 365


def backtest_sku_sales(
    clean_quotes: DataFrame,
    horizon_days: int = SALES_HORIZON_DAYS,
    half_life_days: float = SALES_HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each SKU's units for the last ``horizon_days``, training on the preceding days.

    The forecast is the SKU's exponentially weighted level times a market-wide weekday factor,
    which captures promotion and weekend effects. ``baseline_units`` is the unweighted training
    mean, included as a benchmark.
    """
    daily_sales = materialize(daily_price_and_units(clean_quotes).drop("price"))
    latest_date = daily_sales.agg(F.max("date")).first()[0]
    daily_sales = daily_sales.withColumns(
        {
            "age": datediff(lit(latest_date).cast("date"), "date"),
            "weekday": weekday("date"),
        }
    )
    train_sales = daily_sales.filter(f"age >= {horizon_days}")
    test_sales = daily_sales.filter(f"age < {horizon_days}")

    sku_window = Window.partitionBy("sku_id")
    weekday_factors = materialize(
        train_sales.withColumn("usual_units", avg("units").over(sku_window))
        .filter("usual_units > 0")
        .groupBy("weekday")
        .agg(F.expr("avg(units / usual_units) AS factor"))
    )

    def with_weekday_factor(df: DataFrame) -> DataFrame:
        return join_lookup(df, weekday_factors, ["weekday"], "left").fillna(
            {"factor": 1.0}
        )

    recency_weight = F.pow(
        0.5, (col("age") - F.min("age").over(sku_window)) / half_life_days
    )
    sku_levels = (
        with_weekday_factor(train_sales)
        .withColumn("recency", recency_weight)
        .groupBy("sku_id")
        .agg(
            F.expr("avg(units) AS baseline_units"),
            F.expr(
                "coalesce(try_divide(sum(recency * units), sum(recency * factor)), 0) AS level"
            ),
        )
    )
    return (
        with_weekday_factor(test_sales)
        .join(sku_levels, "sku_id")
        .selectExpr(
            "sku_id",
            "date",
            "units AS actual_units",
            "baseline_units",
            "level * factor AS forecast_units",
        )
    )


def forecast_cpi_categories(
    category_indices: DataFrame,
    base_date: date = BASKET_RULES.base_date,
    horizon_days: int = CPI_HORIZON_DAYS,
    min_training_days: int = CPI_MIN_TRAINING_DAYS,
) -> DataFrame:
    """Forecast each category by fitting a linear trend and annual seasonality to its log index.

    The model is fitted by ordinary least squares: Spark aggregates the covariances, and the three
    normal equations are solved with Cramer's rule.
    """
    history = materialize(
        category_indices.filter("index > 0").select("category_id", "date", "index")
    )
    elapsed_days = f"datediff(date, DATE '{base_date}')"
    angle = f"2 * pi() * {elapsed_days} / {DAYS_PER_YEAR}"
    regressors = {
        "trend": elapsed_days,
        "sine": f"sin({angle})",
        "cosine": f"cos({angle})",
    }
    variables = {**regressors, "level": "ln(index)"}

    moments = history.groupBy("category_id").agg(
        F.expr("count(*) AS training_days"),
        *(F.expr(f"avg({expr}) AS mean_{name}") for name, expr in variables.items()),
        *(
            F.expr(
                f"covar_pop({regressors[row]}, {variables[column]}) AS {row}_{column}"
            )
            for row in regressors
            for column in variables
        ),
    )

    def build_determinant(replaced_col: str | None = None) -> str:
        columns = ["level" if name == replaced_col else name for name in regressors]
        return _determinant(
            [[f"{row}_{column}" for column in columns] for row in regressors]
        )

    slopes = {
        f"{name}_slope": F.expr(
            f"try_divide({build_determinant(name)}, {build_determinant()})"
        )
        for name in regressors
    }
    effects = " + ".join(
        f"{name}_slope * ({expr} - mean_{name})" for name, expr in regressors.items()
    )
    return (
        moments.filter(f"training_days >= {min_training_days}")
        .withColumns({**slopes, "latest": history.agg(F.max("date")).scalar()})
        .withColumn("ahead", F.expr(f"explode(sequence(1, {horizon_days}))"))
        .withColumn("date", date_add("latest", "ahead"))
        .selectExpr(
            "category_id",
            "date",
            f"exp(mean_level + {effects}) AS forecast_index",
            f"exp({DAYS_PER_YEAR} * trend_slope) AS yearly_growth",
            "training_days",
        )
    )


def _determinant(matrix: list[list[str]]) -> str:
    """Build SQL for the determinant of a small matrix of column names by first-row expansion."""
    if len(matrix) == 1:
        return matrix[0][0]
    terms = []
    for col_idx, entry in enumerate(matrix[0]):
        minor = [row[:col_idx] + row[col_idx + 1 :] for row in matrix[1:]]
        terms.append(f"{(-1) ** col_idx} * {entry} * {_determinant(minor)}")
    return f"({' + '.join(terms)})"
