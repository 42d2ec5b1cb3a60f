"""Typed tables for CPI master data and prices, loaded one delivery at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when
from pyspark.sql.types import StructType

from pricetide.functions.dates import parse_price_file_name
from pricetide.functions.numeric import finite
from pricetide.operators.basket import build_basket
from pricetide.operators.cpi import add_date_from_file_name
from pricetide.operators.skew import join_lookup
from pricetide.plans.cpi_index import (
    CpiRunResult,
    read_cpi_inputs,
    publish_series,
    require_base_date_file,
)
from pricetide.runtime.scratch import scratch_scope
from pricetide.runtime.session import run_concurrently, small_splits
from pricetide.schemas import (
    BASKET_CATEGORIES,
    BASKET_PRODUCTS,
    DAILY_PRICES,
    DATE,
    build_schema,
)
from pricetide.settings import BASKET_RULES, BasketRules
from pricetide.sources.cpi_files import PriceFiles
from pricetide.sources.day_table import DatePartitionedTable
from pricetide.sources.deliveries import POSITION_SCHEMA
from pricetide.sources.versioned_table import VersionedTable


class CpiStore:
    """Category, product and daily price tables under one root. ``row_seq`` preserves file order."""

    def __init__(
        self, spark: SparkSession, root: str, rules: BasketRules = BASKET_RULES
    ):
        self.spark = spark
        self.root = root
        self.rules = rules
        self.categories = VersionedTable(
            spark, f"{root}/categories", _storage_schema(BASKET_CATEGORIES), ["row_seq"]
        )
        self.products = VersionedTable(
            spark, f"{root}/products", _storage_schema(BASKET_PRODUCTS), ["row_seq"]
        )
        self.prices = DatePartitionedTable(
            spark,
            f"{root}/prices",
            build_schema(_storage_schema(DAILY_PRICES), date=DATE),
        )

    def import_delivery(self, delivery_dir: str) -> CpiRunResult:
        """Overwrite the master tables and delivered date partitions, then publish the full series.

        Raises ``MissingBaseDateError`` before any write if the delivery has no base date file.
        Non-integer IDs are stored as null, so they never match in joins.
        """
        categories, products, files = read_cpi_inputs(self.spark, delivery_dir)
        require_base_date_file(files, self.rules)
        run_concurrently(
            self.spark,
            lambda: self.categories.replace(
                _cast_to_schema(categories, self.categories.schema)
            ),
            lambda: self.products.replace(
                _cast_to_schema(products, self.products.schema)
            ),
            lambda: self._store_prices(files),
        )
        with scratch_scope(self.spark):
            return publish_series(
                self.prices.read(), self.basket(), self.root, files.skipped
            )

    def basket(self) -> DataFrame:
        base_prices = self.prices.read([self.rules.base_date])
        return build_basket(
            self.categories.read(), self.products.read(), base_prices, self.rules
        )

    def control_totals(self) -> DataFrame:
        """Return daily row counts, plus the basket's row and leaf category counts and price sums."""
        return (
            join_lookup(self.prices.read(), self.basket(), ["product_id"], "left")
            .withColumn("price", when(isnotnull("category_id"), finite("price")))
            .groupBy("date")
            .agg(
                expr("count(*) AS price_rows"),
                expr("count(category_id) AS matched_rows"),
                expr("count(DISTINCT category_id) AS category_count"),
                expr("coalesce(sum(price), 0) AS price_total"),
                expr("coalesce(sum(base_price), 0) AS base_total"),
            )
        )

    def _store_prices(self, files: PriceFiles) -> None:
        """Write date partitions directly from the parsing tasks, since each file holds one date."""
        days = [parse_price_file_name(name) for name in files.names]
        with small_splits(self.spark):
            prices = _cast_to_schema(
                add_date_from_file_name(files.read()), self.prices.schema
            )
            self.prices.replace(prices, days, in_place=True)


def _storage_schema(schema: StructType) -> StructType:
    return build_schema(
        **(
            {field.name: field.dataType for field in schema}
            | {"row_seq": POSITION_SCHEMA}
        )
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast existing columns to the schema's types. Missing columns become null on write."""
    present_fields = (field for field in schema if field.name in df.columns)
    return df.select(
        [col(field.name).try_cast(field.dataType) for field in present_fields]
    )
