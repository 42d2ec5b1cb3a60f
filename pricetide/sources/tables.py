"""The raw tables, each stored as ``NAME.parquet`` in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas

RAW_TABLES = {
    "shop_quotes": schemas.DELIVERED_QUOTES,
    "quote_redeliveries": schemas.DELIVERED_QUOTES,
    "quote_csv_lines": schemas.FILE_LINES,
    "known_domains": schemas.KNOWN_DOMAINS,
    "basket_categories": schemas.BASKET_CATEGORIES,
    "basket_products": schemas.BASKET_PRODUCTS,
    "basket_revisions": schemas.BASKET_REVISIONS,
    "daily_prices": schemas.DAILY_PRICES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table using its stored schema.

    Applying the declared schema would fill a missing column with nulls instead of failing.
    """
    if name not in RAW_TABLES:
        raise ValueError(
            f"unknown table {name!r}; expected one of {', '.join(RAW_TABLES)}"
        )
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
