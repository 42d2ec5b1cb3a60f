"""Exact substring deduplication using Aho-Corasick automata.

Words are split on ASCII whitespace and compared case-sensitively. A word is removed if it lies in
a window of ``window`` words that also occurs earlier, either in a document with a smaller id or at
an earlier position in the same one. Windows are matched on the input text, before any removal.

1. *Find candidates.* A window's anchor (minimizer) is the minimum hash of its half-window n-grams.
   Equal windows have equal anchors and adjacent windows usually share one, so counting a few
   anchors across shards filters out nearly all unique text.
2. *Confirm.* Candidate windows are compared by 128-bit digests of their words, which also gives
   the smallest id of a document containing each.
3. *Locate.* Each shard merges its duplicate windows into passages, compiles these into
   Aho-Corasick automata and scans all its documents with them. Automata are sharded by where the
   passages occur, so no document has to be matched against the automata of the whole corpus.
"""

from __future__ import annotations

import re
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from pricetide.llm.arrays import (
    to_utf8_bytes,
    coverage_mask,
    first_occurrences,
    mix64,
    run_bounds,
    batch_ranges,
)
from pricetide.llm.frames import unpack_extra_columns
from pricetide.llm.shards import (
    SHARD_BYTES,
    Shards,
    count_across_shards,
    counts_in_other_shards,
    unpack_column,
    unpack_senders,
    pack_messages,
)
from pricetide.llm.words import NON_SPACE, WORD_SPANS, RunHasher, SpacedWords, Words

WINDOW_WORDS = 20

# An automaton uses about 50 bytes per passage byte. Shards over this limit build several automata.
_AUTOMATON_BYTES = 3 << 19

# Tries are freed recursively, so their depth must be bounded: longer passages are split into
# chunks, and longer words are replaced by their digests.
_PASSAGE_WINDOWS = 512
_SPELLED_WORD_BYTES = 64

_DIGEST_BATCH_SIZE = 1 << 16


def find_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed``, ``removed_spans`` and
    ``n_recurring`` (words in any duplicated passage, including first occurrences) for each row.

    Null text has no words and stays null. Text is never truncated, and text without duplicates is
    returned byte for byte. Null ids sort last. Rows that share an id, including duplicate rows, are
    not deduplicated against each other, only against smaller ids and themselves.
    """
    return _deduplicate_passages(
        docs.select("doc_id", "text"), window, shard_bytes
    ).drop("key", "others")


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Deduplicate text as in ``find_repeats`` and drop documents that have every word removed."""
    deduped = _deduplicate_passages(docs, window, shard_bytes)
    return unpack_extra_columns(
        deduped.filter("n_removed = 0 OR n_removed < n_words"), like=docs
    )


def _deduplicate_passages(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    shards = Shards(docs, shard_bytes)
    shard_count = shards.count
    anchor_counts = count_across_shards(
        shards, lambda table: _Shard(table, window).anchors()[0]
    )
    candidates = shards.receive(
        anchor_counts,
        lambda table, responses: _Shard(table, window).report_suspects(
            responses, shard_count
        ),
        "receiver int, sender int, high array<bigint>, low array<bigint>, "
        "position array<int>, first_id array<bigint>",
    )
    confirmed = shards.by_receiver(candidates).applyInArrow(
        _confirm_duplicate_windows,
        "receiver int, sender int, position array<int>, first_id array<bigint>",
    )
    deduped = shards.receive(
        confirmed,
        lambda table, responses: _Shard(table, window).strike(responses),
        f"{shards.carried('key', 'others', 'doc_id')}, text string, n_words bigint, "
        f"n_removed bigint, removed_spans {WORD_SPANS}, n_recurring bigint",
    )
    return shards.for_every_row(deduped)


def _confirm_duplicate_windows(messages: pa.Table) -> pa.Table:
    """Send each shard its windows that also occur in other shards, with their minimum doc id."""
    high = unpack_column(messages, "high")
    low = unpack_column(messages, "low")
    order = np.lexsort((low, high))
    bounds = run_bounds(high[order], low[order])
    shards_per_digest = np.diff(bounds)
    first_ids = np.minimum.reduceat(
        unpack_column(messages, "first_id")[order], bounds[:-1]
    )
    is_duplicated = np.repeat(shards_per_digest > 1, shards_per_digest)
    return pack_messages(
        messages["receiver"][0].as_py(),
        unpack_senders(messages, "position")[order[is_duplicated]],
        position=unpack_column(messages, "position")[order[is_duplicated]],
        first_id=np.repeat(first_ids, shards_per_digest)[is_duplicated],
    )


class _Shard:
    """A shard's documents, sorted by id so word offsets are stable across passes and retries."""

    def __init__(self, docs: pa.Table, window: int):
        self.docs = docs.sort_by("key")
        self.ids = pc.struct_field(self.docs["key"], "rank").to_numpy()
        self.words = Words(to_utf8_bytes(self.docs["text"]), NON_SPACE, fold_case=False)
        self.window = window
        self.starts = self.words.window_starts(window)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' anchors, run-length encoded as (anchor hashes, run lengths)."""
        ngram_size = (self.window + 1) // 2
        min_hashes = RunHasher(self.words)(
            np.arange(len(self.words) - ngram_size + 1), ngram_size
        )
        span = 1
        ngrams_per_window = self.window - ngram_size + 1
        while span < ngrams_per_window:
            step = min(span, ngrams_per_window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        min_hashes = min_hashes[self.starts]
        bounds = run_bounds(min_hashes)
        return mix64(min_hashes[bounds[:-1]]), np.diff(bounds)

    def report_suspects(self, anchor_counts: pa.Table, shard_count: int) -> pa.Table:
        """Emit the digest and first occurrence of each window whose anchor is in another shard."""
        anchors, run_lengths = self.anchors()
        is_shared = counts_in_other_shards(anchors, anchor_counts, shard_count) > 0
        candidates = self.starts[np.repeat(is_shared, run_lengths)]
        first_idx = first_occurrences(RunHasher(self.words)(candidates, self.window))
        candidates = candidates[first_idx == np.arange(len(candidates))]
        spaced = self.words.spaced()
        digests = b"".join(
            b"".join(map(xxhash.xxh3_128_digest, spaced.phrases(batch, self.window)))
            for batch in np.array_split(
                candidates, len(candidates) // _DIGEST_BATCH_SIZE + 1
            )
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        return pack_messages(
            self.docs["shard"][0].as_py(),
            low % shard_count,
            high=high,
            low=low,
            position=candidates.astype(np.int32),
            first_id=self.ids[self.words.owners()[candidates]],
        )

    def strike(self, confirmed: pa.Table) -> pa.Table:
        """Locate every occurrence of the duplicated passages and remove all but the first."""
        words = self.words
        offsets, lengths, first_ids = self._passages(confirmed)
        passage_idx, ends = self._locate(offsets, lengths)
        starts = ends - lengths[passage_idx]
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        seen_in_doc = first_occurrences(
            doc_idx * len(offsets) + passage_idx
        ) < np.arange(len(starts))
        is_repeat = seen_in_doc | (first_ids[passage_idx] < self.ids[doc_idx])
        removal_mask = coverage_mask(starts[is_repeat], ends[is_repeat], len(words))
        return pa.table(
            {
                **{name: self.docs[name] for name in ("key", "others", "doc_id")},
                "text": pc.if_else(
                    self.docs["text"].is_null(), None, words.without(removal_mask)
                ),
                "n_words": words.counts,
                "n_removed": words.sum_per_text(removal_mask),
                "removed_spans": words.spans(removal_mask),
                "n_recurring": words.sum_per_text(
                    coverage_mask(starts, ends, len(words))
                ),
            }
        )

    def _passages(
        self, confirmed: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word offset, length in words and minimum doc id of each duplicated passage.

        Adjacent windows are merged only if neither occurs in the shard without the other. Every
        occurrence of a duplicated window is therefore part of an occurrence of its passage.
        """
        starts, doc_idx = self.starts, self.words.owners()
        first_starts = starts[
            first_occurrences(RunHasher(self.words)(starts, self.window))
        ]
        is_duplicated = np.zeros(len(self.words), bool)
        is_duplicated[first_starts[first_starts != starts]] = True
        is_duplicated[unpack_column(confirmed, "position")] = True
        first_ids = self.ids[doc_idx]
        first_ids[unpack_column(confirmed, "position")] = unpack_column(
            confirmed, "first_id"
        )

        runs = run_bounds(first_starts - starts, doc_idx[starts])
        is_boundary = np.zeros(len(self.words) + 1, bool)
        is_boundary[first_starts[runs[:-1]]] = is_boundary[
            first_starts[runs[1:] - 1] + 1
        ] = True
        is_boundary[::_PASSAGE_WINDOWS] = True

        windows = np.flatnonzero(is_duplicated)
        bounds = run_bounds(
            windows - np.arange(len(windows)),
            first_ids[windows],
            np.cumsum(is_boundary[windows]),
        )
        offsets = windows[bounds[:-1]]
        return offsets, np.diff(bounds) + self.window - 1, first_ids[offsets]

    def _locate(
        self, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and end word offset of each match, in text order per passage."""
        spaced = self._spelled()
        doc_bounds = spaced.gaps[self.words.bounds].tolist()
        passage_bytes = spaced.gaps[offsets + lengths] - spaced.gaps[offsets]
        matches = [np.empty((0, 2), np.int64)]
        for low, high in batch_ranges(passage_bytes, _AUTOMATON_BYTES):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            phrases = spaced.phrases(offsets[low:high], lengths[low:high])
            for idx, phrase in enumerate(phrases, low):
                automaton.add_word(phrase.decode("latin-1"), idx)
            automaton.make_automaton()
            for start, end in zip(doc_bounds, doc_bounds[1:]):
                text = spaced.data[start : end + 1].decode("latin-1")
                doc_matches = np.fromiter(
                    chain.from_iterable(automaton.iter(text)), np.int64
                )
                if len(doc_matches):
                    matches.append(doc_matches.reshape(-1, 2) + (start, 0))
        end_byte_offsets, passage_idx = np.concatenate(matches).T
        return passage_idx, np.searchsorted(spaced.gaps, end_byte_offsets)

    def _spelled(self) -> SpacedWords:
        """Return the automaton input text, with long words replaced by their digests.

        Digests are prefixed with a tab, which cannot occur in a word.
        """
        spaced = self.words.spaced()
        if (self.words.ends - self.words.starts).max(initial=0) <= _SPELLED_WORD_BYTES:
            return spaced
        long_word_re = re.compile(b" [^ ]{%d,}" % (_SPELLED_WORD_BYTES + 1))
        return SpacedWords(
            long_word_re.sub(
                lambda m: b" \t%x" % xxhash.xxh3_128_intdigest(m[0]), spaced.data
            )
        )
