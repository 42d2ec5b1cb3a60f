"""Vectorized tokenization and n-gram hashing, using word offsets into a shared byte buffer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)

# Tokenization rules: byte translation tables that map every delimiter to a space.
ALPHANUMERIC = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0x20 for b in range(256)
)
NON_SPACE = bytes(0x20 if bytes([b]).isspace() else b for b in range(256))

WORD_SPANS = "array<struct<first_word: bigint, n_words: bigint>>"

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Words:
    """A tokenized batch of UTF-8 texts, with words indexed consecutively across the batch.

    Text ``t`` contains words ``bounds[t] .. bounds[t + 1] - 1``, and word ``w`` is
    ``data[starts[w]:ends[w]]``. Case folding applies to ASCII letters only.
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes, fold_case: bool
    ):
        self.texts = texts
        # Pad the buffer so an 8-byte load from any position inside a word stays in bounds.
        joined = b" ".join([b"", *texts, b" " * 7])
        self.data = joined.translate(
            translation_table.lower() if fold_case else translation_table
        )
        in_word = np.frombuffer(self.data, np.uint8) != 0x20
        self.starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
        self.ends = np.flatnonzero(in_word[1:] < in_word[:-1]) + 1
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, length and text index of every shingle.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_ids = np.repeat(np.arange(len(self.texts)), shingle_counts)
        return (
            concat_ranges(self.bounds[:-1], shingle_counts),
            np.minimum(self.counts, width)[text_ids],
            text_ids,
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.ends - self.starts
        hashes = self._hash_chunks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        offsets = np.repeat(self.starts[long_words], extra_chunks) + 8 * concat_ranges(
            np.ones_like(long_words), extra_chunks
        )
        chunk_hashes = self._hash_chunks(
            offsets, np.repeat(self.ends[long_words], extra_chunks) - offsets
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def stem_hashes(self, prefix_len: int) -> np.ndarray:
        """Hash the first ``prefix_len`` bytes (at most 8) of each word.

        The hashes are salted to keep them distinct from full-word hashes.
        """
        prefix_hashes = self._hash_chunks(
            self.starts, np.minimum(self.ends - self.starts, prefix_len)
        )
        return mix64(prefix_hashes + np.uint64(prefix_len))

    def spaced(self) -> SpacedWords:
        """Collapse delimiters to a single space before, between and after the words."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = np.ones(len(data), bool)
        keep_mask[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
        return SpacedWords(data[keep_mask].tobytes())

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's spans of masked words as ``WORD_SPANS``, zero-indexed per text."""
        text_ids, first_words, last_words = self._runs(mask)
        spans = struct_array(
            first_word=first_words - self.bounds[text_ids],
            n_words=last_words - first_words + 1,
        )
        return list_array(np.searchsorted(first_words, self.bounds), spans)

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with only the masked words and their trailing delimiters removed."""
        text_ids, first_words, last_words = self._runs(mask)
        next_starts = np.append(self.starts, len(self.data))[last_words + 1]
        drop_ranges = (
            np.column_stack([self.starts[first_words], next_starts])
            - self.text_starts[text_ids, None]
        )
        range_bounds = np.searchsorted(first_words, self.bounds)
        filtered = list(self.texts)
        for text_id in np.flatnonzero(np.diff(range_bounds)):
            offsets = [
                0,
                *drop_ranges[range_bounds[text_id] : range_bounds[text_id + 1]]
                .ravel()
                .tolist(),
                None,
            ]
            filtered[text_id] = b"".join(
                filtered[text_id][a:b] for a, b in zip(offsets[::2], offsets[1::2])
            )
        return pa.array(filtered, pa.binary()).view(pa.string())

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and first and last word indices of every run of masked words."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        first_words = np.flatnonzero(mask & ~continues_run[:-1])
        last_words = np.flatnonzero(mask & ~continues_run[1:])
        return (
            np.searchsorted(self.bounds, first_words, "right") - 1,
            first_words,
            last_words,
        )

    def _hash_chunks(
        self, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[offsets]
        chunks <<= (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        chunks += remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
        return mix64(chunks)


class SpacedWords:
    """Words delimited by single spaces, so equal word sequences are byte-identical.

    ``gaps[w]`` is the offset of the space before word ``w``.
    """

    def __init__(self, data: bytes):
        self.data = data
        self.gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20)

    def phrases(
        self, first_words: np.ndarray, lengths: np.ndarray | int
    ) -> list[bytes]:
        """Return the bytes of each word span, including its leading and trailing space."""
        starts = self.gaps[first_words].tolist()
        ends = (self.gaps[first_words + lengths] + 1).tolist()
        return [self.data[start:end] for start, end in zip(starts, ends)]


class RunHasher:
    """Computes the polynomial rolling hash of a word span of any length in constant time."""

    def __init__(self, words: Words):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words.hashes() * np.full(len(words), GOLDEN_RATIO_64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(len(words), _GOLDEN_RATIO_64_INVERSE).cumprod()

    def __call__(
        self, first_words: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        hashes = self._sums[first_words + lengths]
        hashes -= self._sums[first_words]
        hashes *= self._inverse_powers[first_words]
        return hashes
