"""Tests for batched tokenization: parity with the SentencePiece library and exact round trips."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pricetide.llm.piece_model import DEFAULT_MODEL, load_model
from pricetide.llm.sentence_pieces import (
    decode,
    decode_documents,
    encode,
    encode_documents,
)
from tests.llm.corpus import (
    generate_edge_case_rows,
    documents,
    collect_row_counts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return load_model(str(model_path))


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


def generate_texts_from_pieces(processor, count):
    """Generate synthetic texts from random pieces, repeated characters and edge-case strings."""
    rng = random.Random(1)
    pieces = [
        processor.id_to_piece(n).replace("\u2581", " ")
        for n in range(259, len(processor))
    ]
    edge_cases = [
        " ",
        "  ",
        "\r",
        "\n",
        "a",
        "=",
        "-",
        "é",
        "😀",
        "\U0010ffff",
        "\0",
        "<s>",
        "<0x41>",
    ]
    return [
        "".join(
            rng.choice(rng.choice([pieces, edge_cases])) * rng.choice([1, 1, 2, 19])
            for _ in range(n % 12)
        )
        for n in range(count)
    ]


def test_sample_document_token_ids_match_sentencepiece(model, library, medium_dir):
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].combine_chunks()
    token_ids = encode(texts, model)
    assert token_ids.to_pylist() == library.encode(texts.to_pylist())
    assert decode(token_ids, model).equals(texts)


def test_ties_repeats_and_unknown_characters_match_sentencepiece(model, library):
    texts = generate_texts_from_pieces(library, 3000) + [
        " " * n + "a" for n in (*range(40), 255, 256, 700)
    ]
    assert encode(pa.array(texts), model).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.text(), max_size=5))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(model, library, texts):
    token_ids = encode(pa.array(texts, pa.string()), model)
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert decode(token_ids, model).to_pylist() == [
        text.replace("\u2581", " ") for text in texts
    ]


def test_unigram_model_finds_most_probable_segmentation(model_path, library, tmp_path):
    # Assign synthetic log probabilities, quantized so that floating-point sums are exact.
    proto = ModelProto.FromString(model_path.read_bytes())
    rng = random.Random(2)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.randrange(1 << 8, 1 << 14) / (1 << 10)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram = load_model(str(tmp_path / "unigram.model"))
    texts = generate_texts_from_pieces(library, 600)
    expected = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode(
        texts
    )
    actual = encode(pa.array(texts), unigram)
    assert decode(actual, unigram).to_pylist() == texts
    assert [unigram.scores[ids].sum() for ids in actual.to_pylist()] == [
        unigram.scores[ids].sum() for ids in expected
    ]


def test_rejects_model_with_lossy_normalization(model_path, tmp_path):
    proto = ModelProto.FromString(model_path.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        load_model(str(tmp_path / "lossy.model"))


def test_decode_skips_control_tokens_and_replaces_invalid_utf8(model, library):
    hello_ids = library.encode("Hello")
    id_lists = pa.array(
        [[1, *hello_ids, None, 2], [*hello_ids, 3 + 0xFF], None, []],
        pa.list_(pa.int32()),
    )
    assert decode(id_lists, model).to_pylist() == ["Hello", "Hello\ufffd", "", ""]
    with pytest.raises(ValueError, match="vocabulary"):
        decode(pa.array([[-1]]), model)


def test_edge_case_rows_round_trip_through_spark(spark, model, library):
    rows = [*generate_edge_case_rows(), (1, "a\u2581b")]
    docs_df = with_clashing_columns(documents(spark, rows), "encoded", "token_ids")
    encoded_df = encode_documents(docs_df, model)
    actual = Counter(
        (r.doc_id, tuple(r.token_ids), r.n_tokens, r.round_trip)
        for r in encoded_df.collect()
    )
    expected_ids = [tuple(library.encode(text or "")) for _, text in rows]
    assert actual == Counter(
        (row[0], ids, len(ids), row[0] != 1) for row, ids in zip(rows, expected_ids)
    )
    expected_texts = Counter(
        (doc_id, (text or "").replace("\u2581", " ")) for doc_id, text in rows
    )
    assert collect_row_counts(decode_documents(encoded_df, model)) == expected_texts


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )
