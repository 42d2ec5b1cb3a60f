"""Detect and remove evaluation benchmark passages in training documents.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased, so matching
ignores punctuation and spacing. A window is an n-gram of ``window`` words from a benchmark item, or
the entire item if it is shorter. The window hashes are broadcast, the documents are scanned without
a shuffle, and each hash match is verified against the item's words.

A benchmark with more than ``broadcast_bytes`` of text is split into chunks of that size, and the
documents are scanned once per chunk. Chunking does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when

from pricetide.llm.arrays import (
    BLOCK_BYTES,
    SortedHashIndex,
    to_utf8_bytes,
    blocks,
    coverage_mask,
    struct_array,
)
from pricetide.llm.frames import pack_extra_columns, unpack_extra_columns
from pricetide.llm.shards import row_key
from pricetide.llm.words import ALPHANUMERIC, WORD_SPANS, RunHasher, SpacedWords, Words
from pricetide.runtime.scratch import new_scratch_path

WINDOW_WORDS = 13
MAX_HIT_SHARE = 0.05

# A chunk's hash index is about five times the size of its text.
BROADCAST_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_share: float = MAX_HIT_SHARE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Report benchmark contamination for each input row.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has the columns ``item_id`` and ``text``. A word is a hit if it falls within any
    matching window. ``item_ids`` lists the distinct matching items as sorted strings. A document is
    contaminated if it has hits and they make up at least ``max_hit_share`` of its words.

    Null and empty texts in either input have no words; long texts are scanned in full. Rows are
    evaluated independently, so ids may be null or duplicated. An item with a null id still produces
    hits but is omitted from ``item_ids``.
    """
    scanned = _scan_contamination(
        pack_extra_columns(docs.select("doc_id", "text")),
        benchmark,
        window,
        broadcast_bytes,
    )
    is_contaminated = _is_contaminated(max_hit_share).alias("contaminated")
    return scanned.select(
        "doc_id", "n_words", "n_hit", "hit_spans", "item_ids", is_contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_share: float = MAX_HIT_SHARE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the rest unchanged."""
    scanned = _scan_contamination(
        pack_extra_columns(docs), benchmark, window, broadcast_bytes
    )
    return unpack_extra_columns(
        scanned.filter(~_is_contaminated(max_hit_share)), like=docs
    )


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the words that ``find_contamination`` counts as hits, keeping all rows."""
    scanned = _scan_contamination(
        pack_extra_columns(docs), benchmark, window, broadcast_bytes
    )
    has_hits = col("n_hit") > 0
    cleaned_text = arrow_udf(_remove_spans, "string")(
        when(has_hits, col("text")), "hit_spans"
    )
    return unpack_extra_columns(
        scanned.withColumn("text", when(has_hits, cleaned_text).otherwise(col("text"))),
        docs,
    )


def _is_contaminated(max_hit_share: float) -> Column:
    threshold = Fraction(max_hit_share).limit_denominator(1_000_000)
    return expr(
        f"n_hit > 0 AND n_hit * {threshold.denominator} >= n_words * {threshold.numerator}"
    )


def _scan_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to packed documents."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    items = benchmark.selectExpr("CAST(item_id AS STRING)", "CAST(text AS BINARY)")
    items = items.filter("length(text) > 0").distinct()
    total_bytes = (
        items.agg(expr("sum(length(text) + coalesce(length(item_id), 0))")).first()[0]
        or 0
    )
    if total_bytes <= broadcast_bytes:
        windows = spark.sparkContext.broadcast(
            _build_window_index(items.collect(), window)
        )
        scanned = docs.withColumn("hits", _find_window_hits(windows)).select(
            *docs.columns, "hits.*"
        )
    else:
        chunks = _chunk_items(
            items.repartition(math.ceil(total_bytes / broadcast_bytes)), broadcast_bytes
        )
        scanned = _scan_in_chunks(docs, chunks, window)
    return scanned.withColumn(
        "n_hit", expr("aggregate(hit_spans, 0L, (n, s) -> n + s.n_words)")
    )


def _chunk_items(items: DataFrame, broadcast_bytes: int) -> Iterator[list]:
    """Yield items in chunks of at most ``broadcast_bytes``. A larger item gets its own chunk."""
    chunk, chunk_size = [], 0
    for item in items.toLocalIterator():
        item_size = len(item.text) + len(item.item_id or "")
        if chunk and chunk_size + item_size > broadcast_bytes:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += item_size
    yield chunk


def _scan_in_chunks(docs: DataFrame, parts: Iterator[list], window: int) -> DataFrame:
    """Write each benchmark chunk's hits to Parquet, then merge and join them to the documents."""
    spark = docs.sparkSession
    hits_path = new_scratch_path(spark, "hits")
    for chunk in parts:
        windows = spark.sparkContext.broadcast(_build_window_index(chunk, window))
        hits = docs.select(row_key(), _find_window_hits(windows).alias("hits")).select(
            "key", "hits.*"
        )
        hits.filter("size(hit_spans) > 0").dropDuplicates(["key"]).write.parquet(
            hits_path, "append"
        )
        windows.destroy()
    merged_hits = (
        spark.read.parquet(hits_path)
        .groupBy("key")
        .agg(
            expr("flatten(collect_list(hit_spans)) AS spans"),
            expr(
                "array_sort(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
            ),
        )
    )
    merge_spans = arrow_udf(_merge_spans, f"n_words bigint, hit_spans {WORD_SPANS}")
    return (
        docs.withColumn("key", row_key())
        .join(merged_hits, "key", "left")
        .withColumn("hits", merge_spans("text", "spans"))
        .selectExpr(*docs.columns, "hits.*", "coalesce(item_ids, array()) AS item_ids")
    )


def _build_window_index(items: list, window: int) -> dict:
    """Build the ``_WindowIndex`` constructor arguments as plain values that can be broadcast."""
    words = Words([bytes(item.text) for item in items], ALPHANUMERIC, fold_case=True)
    starts, lengths, item_indices = words.shingles(window)
    hashes = RunHasher(words)(starts, lengths)
    order = np.argsort(hashes)
    return {
        "hashes": hashes[order],
        "windows": np.column_stack([starts, lengths, item_indices]).astype(np.int32)[
            order
        ],
        "text": words.spaced().data,
        "item_ids": [item.item_id for item in items],
    }


def _find_window_hits(windows: Broadcast) -> Column:
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        window_index = _WindowIndex(**windows.value)
        for texts in batches:
            yield pa.concat_arrays(
                [window_index.scan(block) for block in blocks(texts, BLOCK_BYTES)]
            )

    schema = f"n_words bigint, hit_spans {WORD_SPANS}, item_ids array<string>"
    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in downstream filters.
    return arrow_udf(scan, schema).asNondeterministic()("text")


class _WindowIndex:
    """Index of benchmark windows, stored as (start word, length, item index) and sorted by hash."""

    def __init__(
        self, hashes: np.ndarray, windows: np.ndarray, text: bytes, item_ids: list
    ):
        self._keys = SortedHashIndex(hashes)
        self._windows = windows
        self._lengths = np.flatnonzero(np.bincount(windows[:, 1])).tolist()
        self._text = SpacedWords(text)
        self._item_ids = item_ids

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = Words(to_utf8_bytes(texts), ALPHANUMERIC, fold_case=True)
        hasher = RunHasher(words)
        spaced_words = words.spaced()
        lookup_items = cache(self._items_with)
        hit_bounds = []
        items_by_doc = [set() for _ in range(len(texts))]
        for length in self._lengths:
            starts = words.window_starts(length)
            match_indices, positions = self._keys.find(hasher(starts, length))
            starts = starts[match_indices]
            doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
            verified = map(
                lookup_items, spaced_words.phrases(starts, length), positions.tolist()
            )
            for start, doc_index, matched_ids in zip(
                starts.tolist(), doc_indices.tolist(), verified
            ):
                if matched_ids:
                    hit_bounds += start, start + length
                    items_by_doc[doc_index] |= matched_ids
        hit_mask = coverage_mask(
            *np.array(hit_bounds, np.int64).reshape(-1, 2).T, len(words)
        )
        item_ids = pa.array(
            [sorted(ids - {None}) for ids in items_by_doc], pa.list_(pa.string())
        )
        return struct_array(
            n_words=words.counts, hit_spans=words.spans(hit_mask), item_ids=item_ids
        )

    def _items_with(self, phrase: bytes, place: int) -> set[str | None]:
        """Return ids of items with a window that has the hash at ``place`` and equals ``phrase``."""
        end = np.searchsorted(self._keys.keys, self._keys.keys[place], "right")
        starts, lengths, item_indices = self._windows[place:end].T
        candidates = zip(self._text.phrases(starts, lengths), item_indices.tolist())
        return {
            self._item_ids[index]
            for candidate, index in candidates
            if candidate == phrase
        }


def _iter_span_masks(
    texts: pa.Array, spans: pa.ListArray
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield each text block's words and a mask of the words covered by their text's spans."""
    offset = 0
    for block in blocks(texts, BLOCK_BYTES):
        words = Words(to_utf8_bytes(block), ALPHANUMERIC, fold_case=True)
        block_spans = spans.slice(offset, len(block))
        starts, lengths = (
            field.to_numpy() for field in block_spans.flatten().flatten()
        )
        starts = starts + np.repeat(
            words.bounds[:-1], block_spans.value_lengths().fill_null(0).to_numpy()
        )
        yield words, coverage_mask(starts, starts + lengths, len(words))
        offset += len(block)


def _merge_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            struct_array(n_words=words.counts, hit_spans=words.spans(mask))
            for words, mask in _iter_span_masks(texts, spans)
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [words.without(mask) for words, mask in _iter_span_masks(texts, spans)]
    )
