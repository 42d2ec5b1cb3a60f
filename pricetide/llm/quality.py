"""A document quality classifier trained with weak supervision.

For each target class in ``quality_signals`` (junk and abuse):

1. Heuristic labelling functions vote on every document, and the vote patterns are counted.
2. Expectation-maximisation on those counts estimates each labelling function's accuracy, which
   gives the posterior probability that a document with a given pattern is positive.
3. The posteriors are used as soft labels to train a logistic regression on hashed features of at
   most ``training_texts`` distinct texts. Feature selection runs in Spark: every hash bucket is
   scored against the labels, and all informative buckets go into the sparse training matrix, with
   no cap on their number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    min_by,
    posexplode_outer,
    xxhash64,
)

from pricetide.llm.arrays import (
    SortedHashIndex,
    to_utf8_bytes,
    first_occurrences,
    list_array,
    mix64,
    sizes_to_offsets,
    run_bounds,
    struct_array,
    map_text_blocks,
    make_text_udf,
)
from pricetide.llm.quality_signals import NO_TOKENS, AbuseSignals, JunkSignals
from pricetide.llm.weak_labels import LabelModel, SparseMatrix, fit_logistic, sigmoid
from pricetide.operators.skew import join_lookup
from pricetide.runtime.scratch import materialize, scratch_scope

TRAINING_SAMPLE_SIZE = 20_000

_RIDGE_PENALTY = 0.1

# A token is considered toxic if it appears in at least _MIN_REPORTS toxic texts and at least
# _MIN_PRECISION of the texts containing it are toxic. Texts without the token have no effect.
_MIN_REPORTS, _MIN_PRECISION = 4, 0.8

# A bucket is informative if it meets _MIN_PRECISION and this strength, which corresponds to
# appearing in about four positive texts and no negative ones. Lower-precision buckets would
# accumulate by chance in long, clean texts.
_MIN_STRENGTH = 1.5

# Always select the top N buckets by strength, since weak features may be informative together.
_MIN_BUCKETS = 192

# A token's bucket is the top 26 bits of its hash.
_BUCKET_MASK = np.uint64((1 << 64) - (1 << 38))

SignalExtractor = Callable[[list[bytes]], JunkSignals | AbuseSignals]


@dataclass(frozen=True)
class Scorer:
    """Logistic regression over selected hash buckets, predicting one target class's probability."""

    fault: SignalExtractor
    labeller_accuracies: dict[str, float]
    buckets: np.ndarray
    weights: np.ndarray

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        features = _feature_matrix(self.fault(texts), self.buckets)
        return sigmoid(features @ self.weights[:-1] + self.weights[-1])


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from the training corpus or a similar one.

    Null or blank texts get quality 0 and are rejected. Long texts are not truncated. Scores depend
    only on the text, so ids may be null or duplicated. Thresholds are inclusive.
    """

    junk: Scorer
    abuse: Scorer

    def score(
        self, docs: DataFrame, min_quality: float = 0.5, max_toxicity: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``quality`` and ``toxicity`` (both 0 to 1), and ``keep`` per row."""
        prediction = self._verdict(min_quality, max_toxicity)
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def drop_rejected(
        self, docs: DataFrame, min_quality: float = 0.5, max_toxicity: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``score`` marks as ``keep``, leaving their columns unchanged."""
        return docs.filter(self._verdict(min_quality, max_toxicity)["keep"])

    def _verdict(self, min_quality: float, max_toxicity: float) -> Column:
        def score_block(block: pa.Array) -> pa.Array:
            texts = to_utf8_bytes(block)
            has_words = [bool(text) and not text.isspace() for text in texts]
            quality = np.round(np.where(has_words, 1 - self.junk(texts), 0), 9)
            toxicity = np.round(self.abuse(texts), 9)
            keep = (quality >= min_quality) & (toxicity <= max_toxicity)
            return struct_array(quality=quality, toxicity=toxicity, keep=keep)

        return make_text_udf(
            score_block, "quality double, toxicity double, keep boolean"
        )("text")


def train_classifier(
    docs: DataFrame,
    reviews: DataFrame | None = None,
    training_texts: int = TRAINING_SAMPLE_SIZE,
) -> QualityClassifier:
    """Train a classifier on the document texts. If they contain no words, every score is 0.5.

    The built-in abuse word lists are English-only. Passing ``reviews`` (``doc_id``, ``toxic`` 0 or
    1) adds a language-agnostic labelling function whose word list is mined from all reviewed texts.
    """
    texts = docs.select("text").filter(col("text").rlike(r"[^ \t-\r]"))
    with scratch_scope(docs.sparkSession):
        toxic_tokens = (
            NO_TOKENS if reviews is None else _learn_toxic_tokens(docs, reviews)
        )
        extractors = [JunkSignals, partial(AbuseSignals, reported=toxic_tokens)]
        sample = materialize(_sample_texts(texts, training_texts))
        label_models = _fit_label_models(texts, extractors)
        scorers = [_fit_scorer(sample, *pair) for pair in zip(extractors, label_models)]
    return QualityClassifier(*scorers)


def _learn_toxic_tokens(docs: DataFrame, reviews: DataFrame) -> np.ndarray:
    """Return the sorted token hashes that are predictive of documents labelled toxic."""

    def count_doc_frequencies(block: pa.Array) -> dict:
        tokens, _, _ = _term_frequencies(AbuseSignals(to_utf8_bytes(block)))
        bounds = run_bounds(tokens)
        return {"token": tokens[bounds[:-1]].view(np.int64), "texts": np.diff(bounds)}

    def count_tokens(texts: DataFrame) -> DataFrame:
        return map_text_blocks(
            texts, count_doc_frequencies, "token bigint, texts bigint"
        )

    reviewed = _reviewed_texts(docs, reviews)
    toxic = reviewed.filter("toxic")
    non_toxic = reviewed.filter("NOT toxic")
    frequent_tokens = materialize(
        count_tokens(toxic)
        .groupBy("token")
        .agg(F.sum("texts").alias("reports"))
        .filter(col("reports") >= _MIN_REPORTS)
    )
    non_toxic_counts = join_lookup(
        count_tokens(non_toxic), frequent_tokens, ["token"], "left_semi"
    )
    non_toxic_counts = non_toxic_counts.groupBy("token").agg(
        F.sum("texts").alias("harmless")
    )
    toxic_tokens = (
        frequent_tokens.join(non_toxic_counts, "token", "left")
        .filter(f"reports >= {_MIN_PRECISION} * (reports + coalesce(harmless, 0))")
        .select("token")
        .toArrow()
    )
    return np.sort(toxic_tokens["token"].to_numpy().view(np.uint64))


def _reviewed_texts(docs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each distinct reviewed ``text``, marked ``toxic`` if any duplicate was labelled toxic.

    Deduplicates by hash to avoid shuffling the full texts.
    """
    labels = (
        reviews.groupBy("doc_id").agg(expr("max(boolean(toxic)) AS toxic")).dropna()
    )
    join_key = xxhash64("doc_id", "text").alias("key")
    canonical_keys = materialize(
        docs.select("doc_id", join_key, xxhash64("text").alias("hash"))
        .join(labels, "doc_id")
        .groupBy("hash", "key")
        .agg(F.max("toxic").alias("toxic"), count("*").alias("rows"))
        .groupBy("hash")
        .agg(
            F.min("key").alias("key"),
            min_by("rows", "key").alias("rows"),
            F.max("toxic").alias("toxic"),
        )
        .drop("hash")
    )
    reviewed = join_lookup(docs.select(join_key, "text"), canonical_keys, ["key"])
    deduplicated = reviewed.filter("rows > 1").distinct()
    return reviewed.filter("rows = 1").union(deduplicated).select("text", "toxic")


def _fit_label_models(
    texts: DataFrame, extractors: list[SignalExtractor]
) -> list[LabelModel]:
    """Fit one label model per extractor in a single pass over all texts.

    Only vote pattern counts are collected: n labelling functions give at most 3 ** n patterns.
    """

    def compute_patterns(block: pa.Array) -> pa.Array:
        encoded = to_utf8_bytes(block)
        votes = (
            map(bytes, _vote_matrix(extractor(encoded))) for extractor in extractors
        )
        return pa.array(list(zip(*votes)), pa.list_(pa.binary()))

    patterns = texts.select(
        make_text_udf(compute_patterns, "array<binary>")("text").alias("patterns")
    )
    exploded = patterns.select(posexplode_outer("patterns").alias("fault", "votes"))
    pattern_counts = sorted(exploded.groupBy("fault", "votes").count().collect())
    models = []
    for index, extractor in enumerate(extractors):
        extractor_rows = [row for row in pattern_counts if row.fault == index]
        votes = np.frombuffer(b"".join(row.votes for row in extractor_rows), np.int8)
        counts = np.array([row["count"] for row in extractor_rows], float)
        models.append(
            LabelModel.fit(votes.reshape(-1, len(extractor([]).votes())), counts)
        )
    return models


def _sample_texts(texts: DataFrame, size: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes, regardless of row order or partitioning."""
    hashed = texts.withColumn("hash", xxhash64("text"))
    lowest_hashes = hashed.select("hash").distinct().orderBy("hash").limit(size)
    cutoff_hash = lowest_hashes.agg(F.max("hash")).first()[0]
    return hashed.filter(col("hash") <= cutoff_hash).dropDuplicates(["hash"])


def _fit_scorer(
    sample: DataFrame, extractor: SignalExtractor, label_model: LabelModel
) -> Scorer:
    buckets = _select_feature_buckets(sample, extractor, label_model)
    weights = fit_logistic(
        *_build_training_set(sample, extractor, label_model, buckets), _RIDGE_PENALTY
    )
    return Scorer(
        extractor,
        dict(zip(extractor([]).votes(), label_model.accuracies.tolist())),
        buckets,
        weights,
    )


def _build_training_set(
    sample: DataFrame,
    extractor: SignalExtractor,
    label_model: LabelModel,
    buckets: np.ndarray,
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the feature matrix and posterior labels, with rows ordered by text hash."""

    def build_examples(block: pa.Array) -> pa.Array:
        signals = extractor(to_utf8_bytes(block))
        features = _feature_matrix(signals, buckets)
        offsets = sizes_to_offsets(np.bincount(features.rows, minlength=len(block)))
        return struct_array(
            columns=list_array(offsets, features.columns.astype(np.int32)),
            values=list_array(offsets, features.values.astype(np.float32)),
            label=label_model.posterior(_vote_matrix(signals)).astype(np.float32),
        )

    example_udf = make_text_udf(
        build_examples, "columns array<int>, values array<float>, label float"
    )
    table = (
        sample.select("hash", example_udf("text").alias("one"))
        .select("hash", "one.*")
        .toArrow()
    )
    _, columns, values, posteriors = (
        c.combine_chunks() for c in table.sort_by("hash").columns
    )
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    features = SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), (len(table), len(buckets))
    )
    return features, posteriors.to_numpy()


def _select_feature_buckets(
    sample: DataFrame, extractor: SignalExtractor, label_model: LabelModel
) -> np.ndarray:
    """Return the sorted buckets whose feature values correlate with the posterior labels.

    Whether a bucket is informative depends only on the texts containing it, not on the overall
    prevalence of the class.
    """

    def compute_bucket_stats(block: pa.Array) -> dict:
        signals = extractor(to_utf8_bytes(block))
        tokens, text_indices, term_counts = _term_frequencies(signals)
        values = signals.value(term_counts, signals.words.counts[text_indices]).astype(
            float
        )
        centred_labels = (
            label_model.posterior(_vote_matrix(signals)) - label_model.prevalence
        )
        starts = run_bounds(tokens & _BUCKET_MASK)[:-1]
        return {
            "bucket": (tokens[starts] & _BUCKET_MASK).view(np.int64),
            "agreement": np.add.reduceat(values * centred_labels[text_indices], starts),
            "mass": np.add.reduceat(values, starts),
            "size": np.add.reduceat(values**2, starts),
        }

    schema = "bucket bigint, agreement double, mass double, size double"
    positive_mass = f"(sum(agreement) + {label_model.prevalence} * sum(mass))"
    bucket_scores = materialize(
        map_text_blocks(sample, compute_bucket_stats, schema)
        .groupBy("bucket")
        .agg(
            expr("round(abs(sum(agreement)) / sqrt(sum(size) + 1), 6) AS strength"),
            expr(f"round({positive_mass} / sqrt(sum(size) + 1), 6) AS own_strength"),
            expr(
                f"round({positive_mass} / sum(mass), 6) >= {_MIN_PRECISION} AS is_precise"
            ),
        )
    )
    informative = bucket_scores.filter(
        f"is_precise AND own_strength >= {_MIN_STRENGTH}"
    )
    top_buckets = bucket_scores.orderBy(desc("strength"), "bucket").limit(_MIN_BUCKETS)
    buckets = informative.union(top_buckets).select("bucket").toArrow()["bucket"]
    return np.unique(buckets.to_numpy().view(np.uint64))


def _term_frequencies(
    signals: JunkSignals | AbuseSignals,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of token, text index and term frequency, sorted by token."""
    tokens = signals.tokens()
    text_indices = np.tile(signals.words.owners(), len(tokens))
    counts = np.bincount(
        first_occurrences(mix64(tokens.ravel()) + text_indices.view(np.uint64))
    )
    first_indices = np.flatnonzero(counts)
    first_indices = first_indices[np.argsort(tokens.ravel()[first_indices])]
    return (
        tokens.ravel()[first_indices],
        text_indices[first_indices],
        counts[first_indices],
    )


def _vote_matrix(signals: JunkSignals | AbuseSignals) -> np.ndarray:
    return np.column_stack(list(signals.votes().values()))


def _feature_matrix(
    signals: JunkSignals | AbuseSignals, buckets: np.ndarray
) -> SparseMatrix:
    """Build a sparse feature matrix with one row per text and one column per bucket."""
    words = signals.words
    matches, columns = SortedHashIndex(buckets).find(
        signals.tokens().ravel() & _BUCKET_MASK
    )
    flat_indices = np.sort(
        words.owners()[matches % max(len(words), 1)] * len(buckets) + columns
    )
    bounds = run_bounds(flat_indices)
    rows, columns = np.divmod(flat_indices[bounds[:-1]], len(buckets))
    values = signals.value(np.diff(bounds), words.counts[rows])
    return SparseMatrix(rows, columns, values, (len(words.texts), len(buckets)))
