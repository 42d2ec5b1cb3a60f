"""Parameters and defaults for the published indices."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_day(value: date | str) -> date:
    """Parse a ``YYYY-MM-DD`` string, raising ``ValueError`` if it is not a valid date."""
    if isinstance(value, date):
        return value
    return datetime.strptime(value, "%Y-%m-%d").date()


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A reversed range is empty."""

    start: date
    end: date

    @classmethod
    def of(cls, start: date | str, end: date | str | None = None) -> Period:
        """Create a period from ``start`` through ``end``, which defaults to ``start``."""
        return cls(parse_day(start), parse_day(start if end is None else end))

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    @property
    def day_count(self) -> int:
        return max(0, (self.end - self.start).days + 1)

    def days(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.day_count)]

    def covers(self, column: str = "date") -> Column:
        """Return a predicate that is true for dates in the period and null for null dates."""
        return expr(
            f"{column} >= DATE '{self.start}' AND {column} <= DATE '{self.end}'"
        )


# Base date (index = 100) and publication period of the sales-weighted index.
BASE_DATE = date(2023, 6, 1)
INDEX_PERIOD = Period(date(2023, 6, 1), date(2026, 5, 31))

# A quote priced above this multiple of its SKU's median is treated as a price spike.
SPIKE_FACTOR = 10

# Number of top movers per day, split evenly between gainers and losers.
MOVERS_PER_DAY = 50


@dataclass(frozen=True)
class BasketRules:
    """Rules for building the fixed consumer price index (CPI) basket from the master tables."""

    base_date: date = date(2025, 5, 17)
    leaf_level: int = 3
    default_product_weight: float = 0.0001
    default_category_weight: float = 0.001


BASKET_RULES = BasketRules()
