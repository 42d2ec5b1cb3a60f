"""Tests comparing substring deduplication with a brute-force sliding-window search."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from pricetide.llm import substring_dedup
from pricetide.llm.substring_dedup import find_repeats, remove_repeats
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


def brute_force_substring_dedup(rows, window):
    ranked_docs = [
        (
            math.inf if doc_id is None else doc_id,
            doc_id,
            tokenize(text, NON_SPACE_WORD, False),
        )
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, words in sorted(ranked_docs, key=lambda row: row[0]):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + window]), rank)
    expected = Counter()
    for rank, doc_id, words in ranked_docs:
        seen, removed_positions = set(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen or min_rank_by_ngram[ngram] < rank:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), retained] += 1
    return expected


def found(spark, rows, **kwargs):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(tokenize(row.text, NON_SPACE_WORD, False)),
        )
        for row in find_repeats(documents(spark, rows), **kwargs).collect()
    )


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    rows = [
        (2, "Intro:\n a b\tc  end.\n"),
        (1, "x a b c"),
        (3, "p q r p q r"),
        (4, None),
    ]
    result = {
        row.doc_id: row
        for row in find_repeats(documents(spark, rows), window=3).collect()
    }
    assert [result[n].text for n in (1, 2, 3, 4)] == [
        "x a b c",
        "Intro:\n end.\n",
        "p q r ",
        None,
    ]
    assert [result[n].n_recurring for n in (1, 2, 3, 4)] == [3, 3, 6, 0]
    assert [tuple(span) for span in result[2].removed_spans] == [(1, 3)]


def test_duplicates_near_duplicates_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 1500)
    rows = [(n, apply_random_edits(passage, n, n % 7)) for n in range(40)]
    rows += [
        (100 + n, f"{generate_text(n, 30)} {passage[n * 90 : n * 90 + 400]} z")
        for n in range(40)
    ]
    rows += [
        (200 + n, " ".join(["y" * 5000 + str(k % 3) for k in range(30 + n)]))
        for n in range(2)
    ]
    rows += generate_edge_case_rows()
    assert found(spark, rows) == brute_force_substring_dedup(rows, 20)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (4, 6), (11, 2)])
def test_densely_overlapping_repeats_match_brute_force(spark, window, vocabulary):
    rows = [(n // 2, generate_text(n, n % 50, vocabulary)) for n in range(120)]
    assert found(spark, rows, window=window) == brute_force_substring_dedup(
        rows, window
    )


def test_shard_with_multiple_automata_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_AUTOMATON_BYTES", 300)
    rows = [
        (n, f"{generate_text(n % 25, 40)} {generate_text(n, 10)}") for n in range(100)
    ]
    assert found(spark, rows) == brute_force_substring_dedup(rows, 20)


def test_duplicate_rows_exceeding_shard_size_each_return_same_result(spark):
    rows = [(5, generate_text(1, 60))] * 200 + [
        (1, generate_text(1, 30)),
        (9, generate_text(1, 80)),
        (None, None),
    ] * 2
    assert found(spark, rows, shard_bytes=20_000) == brute_force_substring_dedup(
        rows, 20
    )


def test_remove_repeats_preserves_columns_and_drops_only_emptied_documents(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, "d a b c"), (4, None), (5, "")]
    extra_cols = ("shard", "key", "others", "n_words", "n_removed", "column_3")
    docs_df = with_clashing_columns(documents(spark, rows), *extra_cols)
    result_df = remove_repeats(docs_df, window=3)
    expected_df = documents(spark, [(1, "a b c"), (3, "d "), (4, None), (5, "")])
    assert result_df.columns == docs_df.columns
    assert collect_row_counts(result_df) == collect_row_counts(
        with_clashing_columns(expected_df, *extra_cols)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []
