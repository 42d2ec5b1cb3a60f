"""End-to-end tests for the five pipeline stages, using the sample corpus plus synthetic rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from pricetide.llm.piece_model import load_model
from pricetide.llm.sentence_pieces import decode_documents
from pricetide.runtime.scratch import materialize
from tests.llm.corpus import generate_edge_case_rows


def write_corpus(output_dir, small_dir, rows, with_sample=True):
    sample = pq.read_table(f"{small_dir}/documents.parquet")
    test_docs = pa.Table.from_pylist(
        [{"doc_id": n, "text": text} for n, text in rows], sample.schema
    )
    docs = pa.concat_tables([sample] * with_sample + [test_docs])
    for name in ("keep", "key", "n_words", "token_ids"):
        docs = docs.append_column(name, pa.array([name] * len(docs), pa.string()))
    pq.write_table(docs, output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/benchmark.parquet"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, small_dir, tmp_path
):
    benchmark_texts = pq.read_table(f"{small_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    vocabulary = " ".join(benchmark_texts).split()

    def make_text(seed, num_words=150):
        return " ".join(random.Random(seed).choices(vocabulary, k=num_words))

    passage = make_text(9, 60)
    test_docs = {
        1001: f"{make_text(1)}\n{make_text(2)}",
        1002: " ".join(f"{word}###" for word in make_text(3).split()),
        1003: f"{make_text(1)}\n{make_text(2)}",
        1004: f"{make_text(1)} {make_text(2, 140)}",
        1005: f"{make_text(4)} {passage}",
        1006: f"{passage} {make_text(5)}",
        1007: f"{make_text(6)} {max(benchmark_texts, key=len).replace(' ', ', ')}",
    }
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, small_dir, test_docs.items())
    )
    assert result.filter("NOT round_trip").isEmpty()
    texts = dict(
        decode_documents(result.filter("doc_id > 1000"), load_model()).collect()
    )
    assert texts == {1001: test_docs[1001], 1005: test_docs[1005], 1006: make_text(5)}


def test_stages_handle_edge_cases_and_preserve_schema(spark, small_dir, tmp_path):
    data_dir = write_corpus(
        tmp_path, small_dir, generate_edge_case_rows(), with_sample=False
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {
        name: materialize(stage(spark, docs, data_dir))
        for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("tokens").count() == len(generate_edge_case_rows())
    assert all(result.dtypes == docs.dtypes for result in results.values())
    assert (
        results["repeated_passages"]
        .filter("n_chars IS DISTINCT FROM length(text)")
        .isEmpty()
    )


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, small_dir, [], with_sample=False)
    ).isEmpty()
