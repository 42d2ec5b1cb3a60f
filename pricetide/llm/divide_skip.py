"""DivideSkip T-occurrence search over the posting lists of one block of sets.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008). Near-duplicates produce long, similar posting lists, so this adds two optimizations: tokens
with identical lists share one weighted list, and record ids are run-length encoded.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from heapq import heappop, heappush, heapreplace

import numpy as np

from pricetide.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, run_bounds

# The paper's cost ratio of a probe to a merge step, which sets how many lists count as long.
_PROBE_COST = 0.0085

_PROBE_BATCH_SIZE = 1 << 14


class InvertedIndex:
    """Maps each token to the ids of the records that contain it."""

    def __init__(self, records: list[np.ndarray]):
        tokens = np.concatenate([np.empty(0, np.int64), *records])
        order = np.argsort(tokens, kind="stable")
        record_ids = np.repeat(
            np.arange(len(records)), [len(record) for record in records]
        )[order]
        bounds = run_bounds(tokens[order])
        self._tokens = tokens[order[bounds[:-1]]]

        record_hashes = mix64(
            np.arange(1, len(records) + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        list_hashes = np.add.reduceat(record_hashes[record_ids], bounds[:-1])
        _, unique_indices, self._list_of = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(bounds)[unique_indices]

        # Keys are list_id * stride + record_id. Runs are stored as alternating start and end edges.
        self._stride = len(records) + 1
        list_keys = np.arange(len(unique_indices) + 1) * self._stride
        keys = record_ids[concat_ranges(bounds[unique_indices], self._lengths)]
        keys += np.repeat(list_keys[:-1], self._lengths)
        runs = run_bounds(keys - np.arange(len(keys)))
        self._edge_keys = np.column_stack(
            [keys[runs[:-1]], keys[runs[1:] - 1] + 1]
        ).ravel()
        self._edge_bounds = np.searchsorted(self._edge_keys, list_keys).tolist()
        self._edges = memoryview(self._edge_keys % self._stride)

    def search(
        self, query: np.ndarray, start: int, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return record ids ``start + i`` that contain at least ``thresholds[i]`` query tokens."""
        if not len(thresholds):
            return np.empty(0, np.int64)
        positions = np.minimum(
            np.searchsorted(self._tokens, query), len(self._tokens) - 1
        )
        list_ids = self._list_of[positions[self._tokens[positions] == query]]
        min_overlap = int(thresholds.min())
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64)
        list_ids, weights = np.unique(list_ids, return_counts=True)
        longest_first = np.argsort(-self._lengths[list_ids])
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]

        long_weight = min(
            min_overlap - 1,
            min_overlap / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1),
        )
        n_long = np.searchsorted(np.cumsum(weights), long_weight, "right")
        candidates, overlaps = self._merge_skip(
            list_ids[n_long:],
            weights[n_long:],
            min_overlap - int(weights[:n_long].sum()),
            start,
            start + len(thresholds),
        )
        remaining_overlap = thresholds[candidates - start] - overlaps
        return self._probe(
            list_ids[:n_long][::-1],
            weights[:n_long][::-1],
            candidates,
            remaining_overlap,
        )

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        threshold: int,
        start: int,
        stop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and weighted overlaps of records in ``[start, stop)`` that meet the threshold.

        The heap holds each list's next run edge. Whenever no run is active, the top lists whose
        combined weight is below the threshold skip ahead to the next list's current record.
        """
        edges, heap = self._edges, []

        def seek(record_id: int, edge: int, end: int, weight: int) -> None:
            run_start = bisect_right(edges, record_id, edge, end) & ~1
            if run_start < end:
                heappush(
                    heap, (max(edges[run_start], record_id), run_start, end, weight)
                )

        for list_id, weight in zip(list_ids.tolist(), weights.tolist()):
            seek(
                start,
                self._edge_bounds[list_id],
                self._edge_bounds[list_id + 1],
                weight,
            )

        matches = []
        active_weight = 0
        segment_start = start
        while heap and segment_start < stop:
            if not active_weight:
                skipped, skipped_weight = [], 0
                while heap and skipped_weight + heap[0][3] < threshold:
                    skipped.append(heappop(heap))
                    skipped_weight += skipped[-1][3]
                if not heap:
                    break
                next_candidate = heap[0][0]
                for _, edge, end, weight in skipped:
                    seek(next_candidate, edge, end, weight)
            record_id, edge, end, weight = heap[0]
            if active_weight >= threshold and record_id > segment_start:
                matches += (
                    segment_start,
                    min(record_id, stop) - segment_start,
                    active_weight,
                )
            segment_start = record_id
            active_weight += -weight if edge & 1 else weight
            if edge + 1 < end:
                heapreplace(heap, (edges[edge + 1], edge + 1, end, weight))
            else:
                heappop(heap)
        starts, sizes, overlaps = np.array(matches, np.int64).reshape(-1, 3).T
        return concat_ranges(starts, sizes), np.repeat(overlaps, sizes)

    def _probe(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        candidates: np.ndarray,
        remaining_overlap: np.ndarray,
    ) -> np.ndarray:
        """Binary search the lists for candidates whose matched weight meets ``remaining_overlap``."""
        slack = weights.sum() - remaining_overlap
        while True:
            candidates = candidates[slack >= 0]
            slack = slack[slack >= 0]
            if not len(list_ids) or not len(candidates):
                return candidates
            batch_size = max(1, _PROBE_BATCH_SIZE // len(candidates))
            keys = list_ids[:batch_size, None] * self._stride + candidates
            outside_runs = ~np.searchsorted(self._edge_keys, keys, "right") & 1
            slack -= weights[:batch_size] @ outside_runs
            list_ids = list_ids[batch_size:]
            weights = weights[batch_size:]
