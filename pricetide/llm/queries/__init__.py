"""Predefined corpus queries that run each operator on a full table with default settings.

Every query takes a Spark session and a directory containing ``documents.parquet``,
``benchmark.parquet`` and ``pages.parquet``. Queries that can be expressed in SQL have a DuckDB
equivalent in a ``.sql`` file of the same name.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, sha2, trim

from pricetide.llm import (
    decontamination,
    jaccard_join,
    licences,
    quality,
    sentence_pieces,
    style_tree,
    substring_dedup,
    url_filter,
    warc,
)
from pricetide.llm.piece_model import load_model
from pricetide.runtime import filesystem
from pricetide.runtime.scratch import new_scratch_path

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the manually annotated ``labels`` table, or return None if it does not exist."""
    has_labels = filesystem.exists(spark, f"{data_dir}/labels.parquet")
    return read_table(spark, data_dir, "labels") if has_labels else None


def get_query_sql(name: str) -> str:
    """Return the SQL equivalent of the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle and link counts, and its near-duplicate group id and size."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), count_links=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining-text digest."""
    normalised_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return substring_dedup.find_repeats(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalised_text, lit("")), 256).alias("kept_sha256"),
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their terms and positions of the four most common notices."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licences.BASE_NOTICES)
    )
    scan_results = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return scan_results.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS BIGINT) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "terms",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching URL rule and whether it is allowed, directly or via aliases."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["verdict", "host", "path"])
    )
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and toxicity with a classifier trained on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return quality.train_classifier(docs, read_reviews(spark, data_dir)).score(docs)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return style_tree.extract_main_text(read_table(spark, data_dir, "pages"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return sentence_pieces.encode_documents(
        read_table(spark, data_dir, "documents"), load_model()
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.capture_index(
        warc.read_warc(spark, archive_dir, with_payload=False)
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )
