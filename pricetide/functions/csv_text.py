"""Strict CSV field parsing.

``from_csv`` repairs malformed quoting, and casts accept padding and type suffixes. An import that
must account for every line needs to detect such errors, so these expressions return null for them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from pricetide.functions.numeric import finite

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"]*+)'
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER = r"\A[+-]?\d++\z"


def strip_byte_order_mark(line: str) -> Column:
    return expr(rf"regexp_replace({line}, r'\A\x{{FEFF}}', '')")


def split_fields(line: str) -> Column:
    """Split a line into fields and strip their outer quotes; null if the quoting is malformed.

    Most lines have no quotes and are split without any pattern matching.
    """
    return expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {line} RLIKE r'{_LINE}'
                 THEN regexp_extract_all(concat({line}, ','), r'{_FIELD_CONTENT}') END"""
    )


def field_text(fields: str, position: str) -> Column:
    """Return the unescaped ``split_fields`` value at a 1-based position; null if out of range."""
    return expr(f"""replace(get({fields}, {position} - 1), '""', '"')""")


def parse_decimal(text: str) -> Column:
    """Parse a finite number with an optional sign and exponent as a double; null if invalid."""
    number = finite(f"try_cast({text} AS double)")
    return when(expr(f"{text} RLIKE r'{_DECIMAL_NUMBER}'"), number)


def parse_long(text: str) -> Column:
    """Parse an optionally signed integer as a long; null if invalid or outside the 64-bit range."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS bigint) END"
    )
