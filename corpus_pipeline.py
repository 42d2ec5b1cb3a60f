"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output
is materialized as Parquet in the cluster's shared directory before the next stage starts, so losing
an executor requires recomputing at most part of one stage.

All stages support empty tables, long texts, null or duplicate ids and extra columns of any name.
All but the last preserve the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pricetide.llm import (
    decontamination,
    jaccard_join,
    quality,
    sentence_pieces,
    substring_dedup,
)
from pricetide.llm.frames import run_and_materialize
from pricetide.llm.piece_model import load_model
from pricetide.llm.queries import read_reviews, read_table
from pricetide.runtime.scratch import materialize
from pricetide.runtime.session import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the documents and drop low-quality, abusive, null or wordless texts."""
    return quality.train_classifier(docs, read_reviews(spark, data_dir)).drop_rejected(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Wordless texts are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate passages, drop documents left with no words, and recompute ``n_chars``.

    The first occurrence of each passage is kept. Null and empty texts are unchanged.
    """
    deduplicated = substring_dedup.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Wordless texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document and verify the round trip. Null and empty texts produce no tokens."""
    return sentence_pieces.encode_documents(docs, load_model())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output is retained."""

    def run_stages() -> DataFrame:
        *filter_stages, (_, final_stage) = STAGES
        docs = read_table(spark, data_dir, "documents")
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return final_stage(spark, docs, data_dir)

    return run_and_materialize(spark, run_stages)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
