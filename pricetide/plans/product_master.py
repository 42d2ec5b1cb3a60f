"""The CPI product master table, updated incrementally from a revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import basket
from pricetide.schemas import BASKET_REVISIONS, DOUBLE, LONG, TEXT, build_schema
from pricetide.sources.versioned_table import VersionedTable

_MASTER_SCHEMA = build_schema(
    product_id=LONG, category_id=LONG, weight=DOUBLE, revision_seq=LONG, outcome=TEXT
)


class ProductMaster:
    """A table with one row per product. A failed merge leaves the previous version readable."""

    def __init__(self, spark: SparkSession, root: str):
        self._products = VersionedTable(
            spark, f"{root}/products", _MASTER_SCHEMA, ["product_id"]
        )
        self._set_aside = VersionedTable(
            spark, f"{root}/unusable_revisions", BASKET_REVISIONS, ["revision_seq"]
        )

    def read(self) -> DataFrame:
        return basket.active_products(self._products.read())

    def unusable_revisions(self) -> DataFrame:
        return self._set_aside.read()

    def load(self, products: DataFrame) -> None:
        """Overwrite the table with the last row for each product in a master file."""
        self._products.replace(basket.deduplicate_master(products))

    def revise(self, revisions: DataFrame) -> None:
        """Apply upserts and deletes. Duplicate, replayed and stale revisions have no effect."""
        self._set_aside.merge(basket.unusable_revisions(revisions).distinct())
        self._products.merge(basket.revised_products(self._products.read(), revisions))
