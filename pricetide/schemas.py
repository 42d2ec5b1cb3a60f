"""Schemas and keys of the datasets shared between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
TIMESTAMP = TimestampNTZType()
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


LABEL_COLUMNS = ("product_name", "category_l1", "category_l2", "brand")
SHOP_KEY = ("platform", "shop_id")
SKU_DAY_KEY = ("date", "sku_id")
LISTING_KEY = ("sku_id", *SHOP_KEY)
QUOTE_KEY = (*SKU_DAY_KEY, *SHOP_KEY)
SKU_SUMMARY_KEY = (*SKU_DAY_KEY, *LABEL_COLUMNS)

# Columns required in every incoming batch of quotes.
REQUIRED_QUOTE_COLUMNS = (*SKU_SUMMARY_KEY, "platform", "price", "sales")

QUOTES = build_schema(
    ingest_seq=LONG,
    date=DATE,
    sku_id=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category_l1=TEXT,
    category_l2=TEXT,
    brand=TEXT,
    platform=TEXT,
    shop_id=TEXT,
    price=DOUBLE,
    sales=LONG,
    is_promo=INT,
    collect_time=TIMESTAMP,
)
DELIVERED_QUOTES = build_schema(QUOTES, load_date=DATE)
FILE_LINES = build_schema(line_seq=LONG, file_name=TEXT, line_text=TEXT)
KNOWN_DOMAINS = build_schema(known_value=TEXT, field_name=TEXT)

BASKET_CATEGORIES = build_schema(
    row_seq=LONG,
    category_id=LONG,
    category_name=TEXT,
    hierarchy=INT,
    parent_id=LONG,
    weight=DOUBLE,
)
BASKET_PRODUCTS = build_schema(
    row_seq=LONG, product_id=LONG, product_name=TEXT, category_id=LONG, weight=DOUBLE
)
BASKET_REVISIONS = build_schema(
    revision_seq=LONG,
    product_id=LONG,
    change_kind=TEXT,
    category_id=LONG,
    weight=DOUBLE,
)
DAILY_PRICES = build_schema(row_seq=LONG, file_name=TEXT, product_id=LONG, price=DOUBLE)

_PRICE_AND_SALES = build_schema(avg_price=DOUBLE, total_sales=LONG)
_PRICE_RANGE = build_schema(min_price=DOUBLE, max_price=DOUBLE)

SKU_DAILY = build_schema(
    build_schema(date=DATE, sku_id=TEXT, **dict.fromkeys(LABEL_COLUMNS, TEXT)),
    build_schema(_PRICE_AND_SALES, shop_count=LONG, record_count=LONG),
    _PRICE_RANGE,
)
CATEGORY_DAILY = build_schema(
    build_schema(date=DATE, category=TEXT),
    build_schema(_PRICE_AND_SALES, sku_count=LONG, record_count=LONG),
    _PRICE_RANGE,
)
OVERALL_DAILY = build_schema(
    build_schema(date=DATE),
    build_schema(_PRICE_AND_SALES, total_skus=LONG, total_records=LONG),
    _PRICE_RANGE,
)
CATEGORY_INDEX = build_schema(
    date=DATE, category=TEXT, index=DOUBLE, prev=DOUBLE, change_pct=DOUBLE
)
OVERALL_INDEX = build_schema(date=DATE, index=DOUBLE, prev=DOUBLE, change_pct=DOUBLE)
