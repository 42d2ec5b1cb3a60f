"""Tests comparing Order MinHash estimates with the exact collision probability."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import comb

import pytest

from pricetide.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    collect_row_counts,
    table,
    with_clashing_columns,
)


def agreement(minhash, left, right):
    a = minhash.sketch(left.encode())
    b = minhash.sketch(right.encode())
    return (
        sum(a[i : i + 8] == b[i : i + 8] for i in range(0, len(a), 8))
        / minhash.n_hashes
    )


def compute_exact_similarity(left, right, k=8):
    """Return the fraction of all occurrence-indexed k-mer pairs that both texts share in order."""

    def index_kmers(text):
        padded = "\0" * (k - 1) + text + "\0" * (k - 1)
        counts = Counter()
        positions = {}
        for i in range(len(text) + k - 1):
            counts[padded[i : i + k]] += 1
            positions[padded[i : i + k], counts[padded[i : i + k]]] = i
        return positions

    a, b = index_kmers(left), index_kmers(right)
    concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return concordant / comb(len(a.keys() | b.keys()), 2)


TEXT = generate_text(1, 120)
SENTENCES = [generate_text(n, 12) for n in range(10)]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (TEXT, apply_random_edits(TEXT, 1, 3)),
        (TEXT, apply_random_edits(TEXT, 1, 30)),
        (TEXT, f"{TEXT} {TEXT}"),
        (TEXT, generate_text(2, 120)),
        (" ".join(SENTENCES), " ".join(reversed(SENTENCES))),
        (" ".join(SENTENCES), " ".join(random.Random(1).sample(SENTENCES, 10))),
    ],
    ids=["few edits", "many edits", "doubled", "unrelated", "reversed", "shuffled"],
)
def test_hash_agreement_approximates_exact_similarity(one, other):
    estimate = agreement(OrderMinHash(n_hashes=4096), one, other)
    assert estimate == pytest.approx(compute_exact_similarity(one, other), abs=0.03)


def test_long_text_similarity_is_not_biased_towards_prefix():
    prefix = generate_text(1, 50_000)
    assert (
        0.03
        < agreement(
            OrderMinHash(n_hashes=256),
            f"{prefix} {generate_text(2, 50_000)}",
            f"{prefix} {generate_text(3, 50_000)}",
        )
        < 0.4
    )


def test_document_fingerprints_match_local_sketches(spark):
    minhash = OrderMinHash()
    rows = generate_edge_case_rows()
    docs_df = with_clashing_columns(documents(spark, rows), "fingerprint")
    expected = Counter(
        (doc_id, minhash.sketch((text or "").encode())) for doc_id, text in rows
    )
    assert collect_row_counts(minhash.fingerprint_documents(docs_df)) == expected
    assert minhash.fingerprint_documents(documents(spark, [])).collect() == []


def test_compare_versions_returns_fraction_of_matching_hashes(spark):
    minhash = OrderMinHash()
    rows = [
        (1, TEXT, TEXT),
        (2, TEXT, apply_random_edits(TEXT, 1, 9)),
        (3, None, ""),
        (4, "", TEXT),
    ]
    result_df = minhash.compare_versions(
        table(spark, rows, "doc_id", "text", "later"), "later"
    )
    similarities = [row.near_later for row in result_df.orderBy("doc_id").collect()]
    assert similarities == [1, agreement(minhash, *rows[1][1:]), 1, 0]
    assert 0.4 < similarities[1] < 1
