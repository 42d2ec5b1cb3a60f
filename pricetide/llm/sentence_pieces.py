"""SentencePiece encoding and decoding using a batched Viterbi search in NumPy.

Texts are split into words at boundaries that no piece can span, and each distinct word in a block
is encoded once. Words of equal length are batched together: at each position, the hashes of all
substrings ending there are looked up in the sorted piece keys, and a vectorised argmax selects the
best piece as the backpointer.

Unigram models score a path by the log probabilities of its pieces. BPE scores are merge ranks, and
maximising their sum does not give the BPE encoding, so BPE transitions are instead scored by
whether a piece may follow the previous one. Exactly one valid path remains, and its ids match
SentencePiece's output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pricetide.llm.arrays import (
    to_utf8_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    batch_ranges,
)
from pricetide.llm.piece_model import NO_PIECE, SPACE_MARK, PieceModel, extend_keys

# Larger blocks contain more duplicate words, which reduces the total search work.
_BLOCK_BYTES = 6 << 20
_MAX_LATTICE_CELLS = 1 << 17
_ID_BATCH_SIZE = 1 << 18

# Words this long are too rare to batch by length, so applying BPE merges directly is faster.
_LONG_WORD_BYTES = 256


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row and return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether the ids decode to the original text. It is false only for
    texts containing U+2581, which every model treats as a space. Null or empty texts produce no
    tokens, and long texts are not truncated. Rows are encoded independently, so ``doc_id`` may be
    null or duplicated.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block as soon as it is encoded, since ids take more memory than the text."""
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for start, end in batch_ranges(sizes, _BLOCK_BYTES):
                doc_ids, texts = batch[start:end].columns
                ids = encode(texts, model)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "token_ids": ids,
                        "n_tokens": ids.value_lengths().cast("int64"),
                        "round_trip": pc.equal(decode(ids, model), texts.fill_null("")),
                    }
                )

    input_df = docs.select("doc_id", "text")
    token_fields = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return input_df.mapInArrow(
        encode_blocks, f"{input_df.drop('text').schema.toDDL()}, {token_fields}"
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``.

    A null list decodes to an empty string. Control pieces and null ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Out-of-vocabulary ids raise an error.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decode(ids, model)

    return encoded.select(
        "doc_id", arrow_udf(decode_batch, "string")("token_ids").alias("text")
    )


def encode(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    prefix = b" " * model.adds_space
    marker = SPACE_MARK.encode()
    normalised = [
        text and prefix + text.replace(marker, b" ") for text in to_utf8_bytes(texts)
    ]
    text_starts = sizes_to_offsets([len(text) for text in normalised])
    data = np.frombuffer(b"".join(normalised), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joinable[data[:-1], data[1:]]
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    ids_per_word = _encode_words(words.dictionary, model).take(words.indices)
    return list_array(
        ids_per_word.offsets.to_numpy()[np.searchsorted(offsets, text_starts)],
        ids_per_word.values,
    )


def decode(id_lists: pa.ListArray, model: PieceModel) -> pa.Array:
    """Decode each list of token ids to text."""
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = []
    for start, end in batch_ranges(counts, _ID_BATCH_SIZE):
        flat_ids = id_lists[start:end].flatten()
        ids = flat_ids.fill_null(NO_PIECE).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(model.sizes):
            raise ValueError("a token id is outside the model's vocabulary")
        sizes = model.sizes[ids] * flat_ids.is_valid().to_numpy(zero_copy_only=False)
        data = model.surface_bytes[
            concat_ranges(model.surface_starts[ids], sizes)
        ].tobytes()
        offsets = sizes_to_offsets(sizes)[sizes_to_offsets(counts[start:end])].tolist()
        texts += [
            data[a:b].decode(errors="replace") for a, b in zip(offsets, offsets[1:])
        ]
    return pa.array(
        [text.removeprefix(" " * model.adds_space) for text in texts], pa.string()
    )


def _encode_words(words: pa.LargeBinaryArray, model: PieceModel) -> pa.ListArray:
    """Encode distinct words as lists of token ids, batching them by length."""
    sizes = pc.binary_length(words).to_numpy()
    starts = sizes_to_offsets(sizes)
    data = np.frombuffer(words.buffers()[2], np.uint8, starts[-1])
    # A word has at most as many pieces as bytes, so one output slot per byte is enough.
    ids = np.full(len(data), -1, np.int32)
    size_order = np.argsort(sizes)
    for size_group in np.split(size_order, run_bounds(sizes[size_order])[1:])[:-1]:
        size = int(sizes[size_group[0]])
        if model.is_bpe and size > _LONG_WORD_BYTES:
            for start in starts[size_group]:
                piece_ids, _ = model.merge(data[start : start + size].tobytes())
                ids[start : start + len(piece_ids)] = piece_ids
            continue
        batch_size = max(1, _MAX_LATTICE_CELLS // size)
        for offset in range(0, len(size_group), batch_size):
            positions = (
                starts[size_group[offset : offset + batch_size]]
                + np.arange(size)[:, None]
            )
            ids[positions] = _viterbi(data[positions], model)
    return list_array(sizes_to_offsets(ids >= 0)[starts], ids[ids >= 0])


def _viterbi(word_bytes: np.ndarray, model: PieceModel) -> np.ndarray:
    """Segment words (one per column) and return the id of the piece ending at each byte, or -1."""
    n_bytes, n_words = word_bytes.shape
    word_indices = np.arange(n_words)
    best_scores = np.zeros((n_bytes + 1, n_words))
    backpointers = np.full((n_bytes + 1, n_words), NO_PIECE, np.int32)
    suffix_keys = np.zeros((model.longest + 1, n_words), np.uint64)
    for end in range(1, n_bytes + 1):
        max_len = min(end, model.longest)
        suffix_keys[1 : max_len + 1] = extend_keys(
            suffix_keys[:max_len], word_bytes[end - 1]
        )
        matches, pieces = model.find(suffix_keys[1 : max_len + 1].ravel())
        prev_states = matches + (end - 1 - 2 * (matches // n_words)) * n_words
        if model.is_bpe:
            edge_scores = np.where(
                model.may_follow(backpointers.ravel()[prev_states], pieces),
                0.0,
                -np.inf,
            )
        else:
            edge_scores = model.scores[pieces]
        scores = np.full(max_len * n_words, -np.inf)
        candidates = np.empty(max_len * n_words, np.int32)
        scores[matches], candidates[matches] = (
            best_scores.ravel()[prev_states] + edge_scores,
            pieces,
        )
        best_indices = (
            scores.reshape(max_len, n_words).argmax(axis=0) * n_words + word_indices
        )
        # Use byte fallback where no valid piece ends at this position.
        has_piece = scores[best_indices] > -np.inf
        best_scores[end] = np.where(
            has_piece, scores[best_indices], best_scores[end - 1]
        )
        backpointers[end] = np.where(
            has_piece, candidates[best_indices], model.byte_ids[word_bytes[end - 1]]
        )

    path = np.full((n_bytes, n_words), -1, np.int32)
    positions = np.full(n_words, n_bytes)
    for end in range(n_bytes, 0, -1):
        active = np.flatnonzero(positions == end)
        path[end - 1, active] = backpointers[end, active]
        positions[active] -= model.sizes[backpointers[end, active]]
    return path
