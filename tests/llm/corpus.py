"""Small synthetic test corpora and helpers for comparing results."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_SPACE_WORD = r"[^\x20\x09-\x0D]+"


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"x{rng.randrange(3)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def generate_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, duplicates, extreme ids, special characters and long text."""
    passage = generate_text(900, 45)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, passage),
        (9004, passage),
        (9004, passage),
        (9004, generate_text(901, 30)),
        (-(2**63), "Größe ÄÖ 价格 😀\x00nul \x1c\x85 İ K"),
        (2**63 - 2, passage.upper()),
        (9005, generate_text(902, 60_000)),
        (9006, "again " * 5000),
        (9007, "y" * 300_000),
    ]


def tokenize(text: str | None, pattern: str, fold_case: bool = True) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if fold_case else text)


def table(spark: SparkSession, rows: Iterable[tuple], *cols: str) -> DataFrame:
    """Create a DataFrame with one bigint column followed by string columns."""
    schema = pa.schema(
        [(cols[0], pa.int64()), *((name, pa.string()) for name in cols[1:])]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(cols, r)) for r in rows], schema)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id", "text")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "page_id", "url", "html")


def with_clashing_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Add ``cols``, a null column, a column whose name needs escaping, and a duplicated column."""
    extra_cols = [
        lit(name).alias(name) for name in (*cols, "odd.name `x`", "twice", "twice")
    ]
    return df.select("*", *extra_cols, lit(None).cast("date").alias("unset"))


def collect_row_counts(df: DataFrame, *cols: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in (df.select(*cols) if cols else df).collect())
