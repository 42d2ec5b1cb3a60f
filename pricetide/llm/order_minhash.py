"""Order MinHash document fingerprints for estimating edit similarity.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). A text's k-mers are numbered by occurrence to capture repetition. For each of several random
permutations, the lowest-ranked k-mers are hashed as a tuple in text order to capture ordering.
Standard MinHash ignores both.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_extract_all,
    size,
    zip_with,
)

from pricetide.llm.arrays import GOLDEN_RATIO_64, mix64, run_bounds

_RANK_BATCH_SIZE = 1 << 18
_HALF_WIDTH_BITS = np.uint64(32)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``n_hashes`` 32-bit hashes, each over ``tuple_size`` k-mers of ``k`` UTF-8 bytes."""

    k: int = 8
    tuple_size: int = 2
    n_hashes: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.tuple_size < self.k <= 8 or self.n_hashes < 1:
            raise ValueError("expected 1 <= tuple_size < k <= 8 and at least one hash")

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the hex-encoded ``fingerprint`` of its text.

        A fingerprint depends only on the text, which is never truncated, so ids may be null or
        duplicated. A null text gets the fingerprint of the empty string.
        """
        return docs.select("doc_id", self.fingerprints("text")[0].alias("fingerprint"))

    def compare_versions(self, docs: DataFrame, *version_cols: str) -> DataFrame:
        """Add a ``fingerprint`` of ``text`` and, for each column in ``version_cols``, its
        ``NAME_fingerprint`` and similarity to ``text`` (``near_NAME``). Existing columns with these
        names are overwritten.
        """
        docs = docs.withColumn("fingerprint", self.fingerprints("text", *version_cols))
        base, *others = (
            col("fingerprint")[index] for index in range(len(version_cols) + 1)
        )
        columns = {"fingerprint": base}
        for name, other in zip(version_cols, others):
            columns |= {
                f"{name}_fingerprint": other,
                f"near_{name}": self.likeness(base, other),
            }
        return docs.withColumns(columns)

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array column of the texts' fingerprints, caching those of recent texts."""

        def sketch_rows(*columns: pa.Array) -> pa.Array:
            cached_sketch = lru_cache(maxsize=2 * len(columns))(self.sketch)
            rows = zip(*(column.cast(pa.large_binary()) for column in columns))
            sketches = [
                [cached_sketch(text.as_py() or b"") for text in row] for row in rows
            ]
            return pa.array(sketches, pa.list_(pa.string()))

        return arrow_udf(sketch_rows, "array<string>")(*texts)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching hashes in two fingerprints (1 for identical texts)."""
        hashes = (
            regexp_extract_all(fingerprint, lit(".{8}"), 0)
            for fingerprint in (left, right)
        )
        matches = F.filter(
            zip_with(*hashes, lambda a, b: a == b), lambda is_match: is_match
        )
        return size(matches) / self.n_hashes

    def sketch(self, text: bytes) -> str:
        """Compute the fingerprint of a single text."""
        kmers, positions, occurrence_hashes = self._numbered_kmers(text)
        seeds = mix64(
            np.arange(1, self.n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        min_indices = np.empty((self.n_hashes, self.tuple_size), np.int64)
        batch_size = max(1, _RANK_BATCH_SIZE // len(occurrence_hashes))
        for start in range(0, self.n_hashes, batch_size):
            ranks = multipliers[start : start + batch_size, None] * occurrence_hashes
            for selected in min_indices[start : start + batch_size].T:
                selected[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), selected] = 0xFFFFFFFF
        in_text_order = np.take_along_axis(
            min_indices, positions[min_indices].argsort(axis=1), axis=1
        )
        hashes = seeds
        for kmer_hashes in kmers[in_text_order].T:
            hashes = mix64(hashes ^ kmer_hashes)
        return hashes.astype(">u4").tobytes().hex()

    def _numbered_kmers(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each k-mer's hash, its position, and a hash of (k-mer, occurrence number).

        The text is padded on both sides with a byte that never occurs in UTF-8, so every byte of
        text appears in the same number of k-mers and even an empty text yields enough of them.
        """
        padding = b"\xff" * (self.k - 1)
        n_kmers = len(text) + self.k - 1
        windows = np.ndarray(
            n_kmers, "<u8", b"".join([padding, text, padding, bytes(8)]), strides=1
        )
        sort_keys = mix64(windows << np.uint64(64 - 8 * self.k)) << _HALF_WIDTH_BITS
        sort_keys |= np.arange(n_kmers, dtype=np.uint64)
        sort_keys.sort()
        kmers = sort_keys >> _HALF_WIDTH_BITS
        bounds = run_bounds(kmers)
        occurrence = np.arange(n_kmers) - np.repeat(
            bounds[:-1], bounds[1:] - bounds[:-1]
        )
        occurrence_hashes = mix64(
            kmers << _HALF_WIDTH_BITS | occurrence.view(np.uint64)
        )
        return kmers, sort_keys.astype(np.uint32), occurrence_hashes.astype(np.uint32)
