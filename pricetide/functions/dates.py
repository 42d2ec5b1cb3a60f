"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_date

# Weekday numbers, with Monday as 0. Promotions run on Wednesdays and Fridays.
PROMOTION_WEEKDAYS = (2, 4)
WEEKEND_DAYS = (5, 6)

_GREGORIAN_START = date(1582, 10, 15)
_DATE_TEXT = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_PRICE_FILE_NAME = r"\Adaily_prices_(?!0000)\d{8}\.csv\z"


def parse_date(text: str) -> Column:
    """Parse a ``year-month-day`` string with optional zero padding; null for any other input."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_TEXT}' THEN try_cast({text} AS date) END"
    )


def date_text(day: str) -> Column:
    """Format the date as ``YYYY-MM-DD``."""
    return expr(f"CAST({day} AS string)")


def week_start(day: str) -> Column:
    """Return the Monday on or before the date."""
    return expr(f"date_sub({day}, weekday({day}))")


def month_start(day: str) -> Column:
    return expr(f"trunc({day}, 'month')")


def year_month(day: str) -> Column:
    """Return the year and month as an integer, such as 202306."""
    return expr(f"year({day}) * 100 + month({day})")


def is_weekend(day: str) -> Column:
    return expr(f"weekday({day}) IN {WEEKEND_DAYS}")


def is_promotion_day(day: str) -> Column:
    return expr(f"weekday({day}) IN {PROMOTION_WEEKDAYS}")


def is_in_dates(day: str, days: Collection[date]) -> Column:
    if any(value < _GREGORIAN_START for value in days):
        # Date filters pushed down to Parquet never match days skipped by the Gregorian reform.
        return unix_date(day).isin([(value - date(1970, 1, 1)).days for value in days])
    date_literals = ", ".join(f"DATE '{value}'" for value in sorted(days))
    return expr(f"{day} IN ({date_literals})" if days else "false")


def price_file_name(day: date) -> str:
    """Return the CPI price file name for a date."""
    return f"daily_prices_{day.year:04d}{day:%m%d}.csv"


def parse_price_file_name(name: str) -> date:
    """Parse the date from a CPI price file name."""
    return datetime.strptime(name, "daily_prices_%Y%m%d.csv").date()


def is_price_file(name: str) -> bool:
    """Check whether ``price_file_date`` accepts the name, to filter files before reading them."""
    try:
        return name == price_file_name(parse_price_file_name(name))
    except ValueError:
        return False


def price_file_date(file_name: str) -> Column:
    """Extract the date from a CPI price file name; null if the name or date is invalid."""
    parts = f"substr({file_name}, 14, 4), substr({file_name}, 18, 2), substr({file_name}, 20, 2)"
    return expr(
        f"CASE WHEN {file_name} RLIKE r'{_PRICE_FILE_NAME}' "
        f"THEN try_cast(concat_ws('-', {parts}) AS date) END"
    )
