"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from pricetide.llm import decontamination
from pricetide.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from pricetide.llm.frames import run_and_materialize
from tests.llm.corpus import (
    ALPHANUMERIC_WORD,
    generate_edge_case_rows,
    documents,
    generate_text,
    collect_row_counts,
    table,
    with_clashing_columns,
    tokenize,
)

ITEMS = [
    *((n, generate_text(n, 40)) for n in (2, 10, 11)),
    (3, generate_text(10, 14)),
    (4, "Short, ITEM!"),
    (4, "Short, ITEM!"),
    (5, "价格"),
    (None, generate_text(900, 20)),
    (6, None),
    (7, "?!"),
]
ROWS = [
    (
        1,
        f"{generate_text(50, 30)} {generate_text(10, 40).upper().replace(' ', ', ')}\n{generate_text(2, 13)}",
    ),
    (2, generate_text(11, 12)),
    (3, f"short_item {generate_text(51, 38)}"),
    (4, f"short item {generate_text(51, 39)}"),
    (5, "ends with short"),
    (6, "item starts this"),
]


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text, ALPHANUMERIC_WORD)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words, hit_positions, matched_ids = (
            tokenize(text, ALPHANUMERIC_WORD),
            set(),
            set(),
        )
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = tuple(sorted(str(item_id) for item_id in matched_ids - {None}))
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            sorted_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return expected


def benchmark(spark, items=ITEMS):
    return table(spark, items, "item_id", "text")


def found(spark, rows, items=ITEMS, **kwargs):
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in find_contamination(
            documents(spark, rows), benchmark(spark, items), **kwargs
        ).collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 300])
def test_hits_match_brute_force_with_and_without_benchmark_sharding(
    spark, broadcast_bytes
):
    rows = ROWS + generate_edge_case_rows()
    result = found(spark, rows, broadcast_bytes=broadcast_bytes)
    assert result == brute_force_contamination(rows, ITEMS)
    assert {(1, 83, 53, ("10", "2", "3"), True), (2, 12, 0, (), False)} <= set(result)
    assert {(3, 40, 2, ("4",), True), (4, 41, 2, ("4",), False)} <= set(result)


def test_sharded_benchmark_works_with_shuffle_cleanup(spark):
    docs = documents(spark, ROWS)
    items = benchmark(spark)
    result = run_and_materialize(
        spark, lambda: drop_contaminated(docs, items, broadcast_bytes=500)
    )
    assert sorted(collect_row_counts(result)) == [ROWS[1], *ROWS[3:]]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def make_colliding_hasher(words):
        return lambda starts, lengths: np.zeros(len(starts), np.uint64)

    monkeypatch.setattr(decontamination, "RunHasher", make_colliding_hasher)
    assert found(spark, ROWS) == brute_force_contamination(ROWS, ITEMS)


def test_drop_contaminated_preserves_clean_documents_and_columns(spark):
    clashing_cols = ("hits", "n_words", "n_hit", "item_ids", "others", "contaminated")
    docs = with_clashing_columns(
        documents(spark, [*ROWS, (None, None)]), *clashing_cols
    )
    result = drop_contaminated(docs, with_clashing_columns(benchmark(spark), "doc_id"))
    clean_docs = documents(spark, [ROWS[1], *ROWS[3:], (None, None)])
    assert result.columns == docs.columns
    assert collect_row_counts(result) == collect_row_counts(
        with_clashing_columns(clean_docs, *clashing_cols)
    )


def test_remove_benchmark_spans_removes_only_matched_words(spark):
    rows = [
        (1, "Keep É,\nshort  Item; and this."),
        (2, "价格"),
        (3, None),
        (4, " As it is "),
    ]
    result = remove_benchmark_spans(documents(spark, rows), benchmark(spark))
    assert sorted(collect_row_counts(result)) == [
        (1, "Keep É,\nand this."),
        (2, ""),
        (3, None),
        (4, " As it is "),
    ]


def test_empty_inputs_return_no_rows_or_no_hits(spark):
    assert not found(spark, [])
    assert found(spark, ROWS, items=[]) == brute_force_contamination(ROWS, [])
