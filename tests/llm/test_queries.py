"""Tests comparing the built-in corpus queries with reference SQL or the source sample tables."""

from __future__ import annotations

import html
import os
import re
import subprocess
import sys
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import pricetide
from pricetide.llm import queries
from pricetide.llm.jaccard_join import BLOCK_SETS
from pricetide.llm.warc_format import digest
from tests.llm.corpus import generate_text, collect_row_counts

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.licence_notices,
    queries.url_verdicts,
]


def read_sample_pages(data_dir):
    return pq.read_table(f"{data_dir}/pages.parquet").to_pylist()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'")
        expected = conn.execute(queries.get_query_sql(query.__name__))
        columns = [column[0] for column in expected.description]
        rows = expected.fetchall()
    assert sorted(
        collect_row_counts(query(spark, medium_dir), *columns).elements()
    ) == sorted(rows)


def test_near_duplicate_groups_count_all_links_in_cluster_exceeding_block_size(
    spark, tmp_path
):
    cluster = [f"{generate_text(1, 40)} ending{n}" for n in range(BLOCK_SETS + 44)]
    texts = [*cluster, cluster[0], generate_text(2, 40), None]
    docs_table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    groups = (
        queries.near_duplicate_groups(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.n_links for row in groups] == [len(cluster)] * (len(cluster) + 1) + [
        0,
        0,
    ]


def test_main_texts_match_sample_page_articles(spark, medium_dir):
    expected = {}
    for page in read_sample_pages(medium_dir):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)).split()
            for part in article.split("<p>")
        )
        expected[page["page_id"]] = "\n".join(
            " ".join(words) for words in blocks if words
        )
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, medium_dir).collect()
    } == expected


def test_sample_pages_round_trip_through_warc(spark, medium_dir):
    payloads = {
        page["page_id"]: page["html"].encode() for page in read_sample_pages(medium_dir)
    }
    assert sorted(
        collect_row_counts(queries.archived_pages(spark, medium_dir)).elements()
    ) == sorted(
        (page_id, len(payload), digest(payload)[5:], "response", None, None)
        for page_id, payload in payloads.items()
    )


def test_tasks_run_without_package_installed_on_workers(small_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(pricetide.__file__).parents[1])!r})
from pricetide.llm import queries
from pricetide.runtime.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
for query in (queries.repeated_passages, queries.token_ids, queries.licence_notices):
    assert query(spark, {small_dir!r}).collect()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
