"""Tests for the Jaccard similarity join and index search, checked against all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import jaccard_join
from pricetide.llm.divide_skip import InvertedIndex
from pricetide.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    NON_SPACE_WORD,
    generate_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    collect_row_counts,
    with_clashing_columns,
    tokenize,
)

token_sets = st.sets(st.integers(-12, 12), min_size=1)


def brute_force_jaccard_join(
    rows, min_similarity=Fraction(4, 5), shingle_size=5, count_links=True
):
    tokenized_docs = [tokenize(text, NON_SPACE_WORD) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        }
        - {()}
        for words in tokenized_docs
    ]

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        return left != right and overlap and overlap >= min_similarity * union_size

    neighbors = [
        {b for b in range(len(rows)) if is_similar(a, b)} for a in range(len(rows))
    ]
    expected = Counter()
    for row_idx, (doc_id, _) in enumerate(rows):
        component, frontier = set(), {row_idx}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - component
            )
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        expected[
            (
                doc_id,
                len(shingle_sets[row_idx]),
                min_doc_id,
                len(component),
                len(neighbors[row_idx]),
            )[: 4 + count_links]
        ] += 1
    return expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(token_sets, min_size=1, max_size=25), token_sets, st.data())
def test_search_returns_exactly_the_records_meeting_min_overlap(records, query, data):
    start = data.draw(st.integers(0, len(records)))
    min_overlaps = data.draw(st.lists(st.integers(1, 6), max_size=len(records) - start))
    index = InvertedIndex([np.array(sorted(record)) for record in records])
    matches = index.search(
        np.array(sorted(query)), start, np.array(min_overlaps, np.int64)
    )
    assert matches.tolist() == [
        record_id
        for record_id, min_overlap in enumerate(min_overlaps, start)
        if len(records[record_id] & query) >= min_overlap
    ]


def test_transitive_links_ties_duplicates_and_edge_cases_match_brute_force(spark):
    words = generate_text(1, 200).split()
    rows = [(50 - n, " ".join(words[8 * n : 8 * n + 100])) for n in range(12)]
    rows += [
        (60, generate_text(2, 24)),
        (61, generate_text(2, 20)),
        (62, generate_text(3, 24)),
        (63, generate_text(3, 19)),
    ]
    rows += [
        (70, "One two"),
        (71, "one\nTWO "),
        (72, "one two three"),
        (73, "Ä"),
        (74, "ä"),
    ]
    rows += [
        (100 + n, apply_random_edits(generate_text(n % 3 + 4, 150), n, n % 9))
        for n in range(90)
    ]
    rows += generate_edge_case_rows()
    result = collect_row_counts(
        find_near_duplicate_groups(documents(spark, rows), count_links=True)
    )
    assert result == brute_force_jaccard_join(rows)
    assert {
        (61, 16, 60, 2, 1),
        (63, 15, 63, 1, 0),
        (50, 96, 39, 12, 1),
        (71, 1, 70, 2, 1),
    } <= set(result)


@pytest.mark.parametrize("count_links", [False, True])
def test_group_spanning_blocks_has_no_missing_or_duplicate_links(spark, count_links):
    rows = [
        (n, apply_random_edits(generate_text(1, 120), n, n % 8)) for n in range(240)
    ]
    rows += [(7, generate_text(1, 120))] * 60 + [
        (300 + n, f"{generate_text(1, 100)} {generate_text(n, 14)}") for n in range(40)
    ]
    groups = find_near_duplicate_groups(
        documents(spark, rows),
        count_links=count_links,
        shard_bytes=40_000,
        block_sets=25,
    )
    assert collect_row_counts(groups) == brute_force_jaccard_join(
        rows, count_links=count_links
    )


def test_comparisons_are_bounded_for_large_near_duplicate_group(spark, monkeypatch):
    original_compare = jaccard_join._meet
    candidate_counts = []

    def count_and_compare(sets, candidates, threshold):
        candidate_counts.append(candidates.count())
        return original_compare(sets, candidates, threshold)

    monkeypatch.setattr(jaccard_join, "_meet", count_and_compare)
    rows = [
        (n, f"{apply_random_edits(generate_text(1, 150), n, 1)} own{n}")
        for n in range(1500)
    ]
    rows += [
        (2000 + n, f"{generate_text(1, 150)} {generate_text(n + 2, 45)}")
        for n in range(500)
    ]
    groups = find_near_duplicate_groups(documents(spark, rows), block_sets=30)
    assert collect_row_counts(groups, "component_size") == {(1500,): 1500, (1,): 500}
    assert sum(candidate_counts) < 5 * len(rows)


@pytest.mark.parametrize("count_links", [False, True])
def test_custom_threshold_and_shingle_size_match_brute_force(spark, count_links):
    rows = [(n, generate_text(n, 2 + n % 12, vocabulary=5)) for n in range(150)]
    groups = find_near_duplicate_groups(
        documents(spark, rows), 0.55, 2, count_links, block_sets=12
    )
    assert collect_row_counts(groups) == brute_force_jaccard_join(
        rows, Fraction(11, 20), 2, count_links
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    expected_rows = [
        (2, f"{text} more"),
        (4, generate_text(2, 50)),
        (5, None),
        (6, None),
        (None, "alone"),
    ]
    rows = [*expected_rows, (2, f"{text} more"), (3, text), (None, text)]
    clashing_cols = ("key", "others", "set_id", "component_id", "is_first", "n_links")
    docs = with_clashing_columns(documents(spark, rows), *clashing_cols)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert collect_row_counts(result) == collect_row_counts(
        with_clashing_columns(documents(spark, expected_rows), *clashing_cols)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_zero_min_similarity(spark):
    with pytest.raises(ValueError, match="min_similarity"):
        find_near_duplicate_groups(documents(spark, []), min_similarity=0)
