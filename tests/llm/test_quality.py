"""Tests for the label model on simulated votes and the quality classifier on held-out labels."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pricetide.llm.quality import train_classifier
from pricetide.llm.queries import read_table
from pricetide.llm.weak_labels import LabelModel, SparseMatrix, fit_logistic, sigmoid
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    generate_text,
    collect_row_counts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def classifier(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    return train_classifier(
        docs_df.filter("doc_id % 2 = 0"), labels_df.drop("quality"), training_texts=4000
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    y_true = np.where(rng.random(50_000) < 0.3, 1, -1)
    votes = np.where(rng.random((len(y_true), 5)) < accuracies, 1, -1) * y_true[:, None]
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prevalence == pytest.approx(0.3, abs=0.02)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (y_true > 0))
    assert (
        np.mean((model.posterior(votes) > 0.5) == (y_true > 0))
        > majority_vote_accuracy + 0.05
    )


def test_fit_logistic_recovers_weights_from_soft_targets():
    features = np.random.default_rng(1).normal(size=(500, 3))
    targets = sigmoid(features @ [2.0, -1.0, 0.0] + 0.5)
    assert fit_logistic(features, targets, ridge=1e-6) == pytest.approx(
        [2, -1, 0, 0.5], abs=1e-3
    )


def test_sparse_fit_matches_dense_fit():
    rng = np.random.default_rng(2)
    dense = rng.normal(size=(300, 20)) * (rng.random((300, 20)) < 0.1)
    dense[-1], dense[:, -1] = 0, 0
    sparse = SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)
    targets = rng.random(300)
    expected = fit_logistic(dense, targets, ridge=0.1)
    assert fit_logistic(sparse, targets, ridge=0.1) == pytest.approx(expected, abs=1e-6)


def test_predictions_match_held_out_labels(spark, large_dir, classifier):
    held_out_df = read_table(spark, large_dir, "documents").filter("doc_id % 2 = 1")
    labels_df = read_table(spark, large_dir, "labels").withColumnRenamed(
        "quality", "good"
    )
    rates = (
        classifier.score(held_out_df)
        .join(labels_df, "doc_id")
        .selectExpr(
            "avg(int(quality < 0.5)) FILTER (WHERE good = 0) AS junk_caught",
            "avg(int(NOT keep)) FILTER (WHERE toxic = 1) AS abuse_caught",
            "avg(int(keep)) FILTER (WHERE good = 1 AND toxic = 0) AS clean_kept",
        )
        .first()
    )
    assert (
        rates.junk_caught > 0.95
        and rates.abuse_caught > 0.95
        and rates.clean_kept > 0.99
    ), rates


def test_learns_large_toxic_vocabulary(spark):
    # Random strings simulate toxic terms in an arbitrary language.
    rng = random.Random(3)
    toxic_terms = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(400)
    ]

    def make_corpus(ids: range, terms_per_doc: int):
        injected = {
            n: rng.sample(toxic_terms, terms_per_doc * (n % 4 == 0)) for n in ids
        }
        return documents(
            spark,
            [(n, " ".join([generate_text(n, 40, 300), *injected[n]])) for n in ids],
        )

    docs_df = make_corpus(range(6000), 10)
    model = train_classifier(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )
    rates = (
        model.score(make_corpus(range(6000, 8000), 8))
        .selectExpr(
            "avg(int(toxicity > 0.5)) FILTER (WHERE doc_id % 4 = 0) AS caught",
            "avg(int(toxicity > 0.5)) FILTER (WHERE doc_id % 4 != 0) AS wronged",
        )
        .first()
    )
    assert rates.caught > 0.99 and rates.wronged == 0, rates


def test_classifies_minority_language_despite_many_toxic_near_duplicates(spark):
    # Random strings simulate the benign and toxic terms of a low-resource language.
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(160)]
    toxic_terms = vocabulary[:60]
    benign_terms = vocabulary[60:]

    def make_minority_rows(ids: range) -> list[tuple[int, str]]:
        injected = {n: rng.sample(toxic_terms, 8 * (n % 4 == 0)) for n in ids}
        return [
            (n, " ".join(rng.choices(benign_terms, k=30) + injected[n])) for n in ids
        ]

    majority_rows = [(n, generate_text(n, 40, 300)) for n in range(1000, 1300)]
    near_duplicates = [
        (n, f"{generate_text(0, 100, 300)} stupid idiot moron {n}")
        for n in range(2000, 6000)
    ]
    docs_df = documents(
        spark, make_minority_rows(range(400)) + majority_rows + near_duplicates
    )
    toxic_expr = "int(doc_id >= 2000 OR doc_id < 400 AND doc_id % 4 = 0) AS toxic"
    model = train_classifier(docs_df, docs_df.selectExpr("doc_id", toxic_expr))
    scores = model.score(
        documents(spark, make_minority_rows(range(400, 800)))
    ).collect()
    assert {row.doc_id for row in scores if not row.keep} == set(range(400, 800, 4))


def test_counts_each_reviewed_text_once_regardless_of_training_sample_size(spark):
    # The nonsense words are synthetic toxic terms.
    rare_rows = [
        (n, f"{generate_text(n, 20, 30)} zorblat quenvik") for n in (0, 1, 2, 3, 3)
    ]
    common_rows = [
        (n, generate_text(n, 20, 30) + " stupid idiot" * (n % 2)) for n in range(4, 300)
    ]
    duplicate_rows = [(n, "plimbor drazzek") for n in range(301, 311, 2)] * 4
    docs_df = documents(spark, rare_rows + common_rows + duplicate_rows)
    reviews_df = docs_df.selectExpr(
        "doc_id", "int(doc_id < 4 OR doc_id % 2 = 1) AS toxic"
    )
    abuse_labeller = train_classifier(
        docs_df, reviews_df, training_texts=30
    ).abuse.fault
    votes = abuse_labeller([b"zorblat quenvik", b"plimbor drazzek", b"w1 w2"]).votes()
    assert votes["reported"].tolist() == [1, 0, 0]


def test_scores_and_filters_edge_cases_preserving_columns(spark, classifier):
    docs_df = with_clashing_columns(
        documents(spark, generate_edge_case_rows()), "quality", "keep", "verdict"
    )
    scores = classifier.score(docs_df).collect()
    assert len(scores) == len(generate_edge_case_rows())
    assert all(0 <= row.quality <= 1 and 0 <= row.toxicity <= 1 for row in scores)
    assert {9001, 9002, 9003, 9006} <= {row.doc_id for row in scores if not row.keep}
    accepted = [
        row for row, score in zip(generate_edge_case_rows(), scores) if score.keep
    ]
    expected_df = with_clashing_columns(
        documents(spark, accepted), "quality", "keep", "verdict"
    )
    assert accepted and collect_row_counts(
        classifier.drop_rejected(docs_df)
    ) == collect_row_counts(expected_df)


def test_training_on_edge_cases_is_independent_of_row_order(spark):
    docs_df = with_clashing_columns(
        documents(spark, generate_edge_case_rows()), "hash", "toxic", "patterns"
    )
    reviews_df = docs_df.select("doc_id", when(col("doc_id") > 9003, 1).alias("toxic"))
    model = train_classifier(docs_df, reviews_df, training_texts=5)
    reversed_model = train_classifier(
        documents(spark, generate_edge_case_rows()[::-1]).coalesce(1), training_texts=5
    )
    assert model.junk.buckets.tolist() == reversed_model.junk.buckets.tolist()
    assert model.junk.weights == pytest.approx(reversed_model.junk.weights)


def test_classifier_trained_on_empty_input_returns_neutral_scores(spark):
    model = train_classifier(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert list(collect_row_counts(model.score(documents(spark, [(1, "text")])))) == [
        (1, 0.5, 0.5, True)
    ]
