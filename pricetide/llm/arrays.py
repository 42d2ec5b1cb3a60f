"""NumPy and Arrow building blocks for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

# A kernel's working arrays are some tens of times the size of the text it is given.
BLOCK_BYTES = 1 << 20

# 2^64 over the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    returns: DataType | str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that hands ``kernel`` whole texts, about ``block_bytes`` at a time."""

    def over_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(block) for block in blocks(texts, block_bytes)])

    return arrow_udf(over_blocks, returns)


def map_text_blocks(
    docs: DataFrame, kernel: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """The rows, given as columns, that ``kernel`` makes of each block of the documents' texts."""

    def over_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_BYTES):
                yield pa.record_batch(kernel(block))

    return docs.select("text").mapInArrow(over_blocks, schema)


def blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of the texts, each under ``block_bytes`` apart from its last text."""
    for start, end in batch_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes
    ):
        yield texts.slice(start, end - start)


def batch_ranges(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes, apart from the last in each, sum to under a budget."""
    edges = run_bounds(sizes_to_offsets(sizes)[:-1] // budget).tolist()
    return zip(edges, edges[1:])


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Each text in UTF-8. A null text is empty.

    Kernels start here and go on in NumPy, which can't use what Arrow's pool has kept from the
    worker's earlier batches and tasks. So that memory is handed back first.
    """
    pa.default_memory_pool().release_unused()
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive pieces starts, and then where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size - 1``, one after the other."""
    offsets = sizes_to_offsets(sizes)
    values = np.repeat(starts - offsets[:-1], sizes)
    values += np.arange(offsets[-1])
    return values


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns starts, and then the row count."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def first_occurrences(keys: np.ndarray) -> np.ndarray:
    """For each key, the index at which it first occurs."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    firsts = np.empty_like(order)
    firsts[order] = np.repeat(np.minimum.reduceat(order, bounds[:-1]), np.diff(bounds))
    return firsts


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one range ``start .. end - 1``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SortedHashIndex:
    """Sorted 64-bit hashes, behind a table of their top bits that turns most misses away."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = len(keys).bit_length() + 4
        self._shift = np.uint64(64 - bits)
        self._seen = np.zeros(1 << bits, bool)
        self._seen[keys >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The indices of the probes that are keys, and the first place of each among the keys."""
        likely = np.flatnonzero(self._seen[(probes >> self._shift).view(np.int64)])
        wanted = probes[likely]
        places = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[places] == wanted
        return likely[found], places[found]

    def contains(self, probes: np.ndarray) -> np.ndarray:
        flags = np.zeros(probes.shape, bool)
        flags.ravel()[self.find(probes.ravel())[0]] = True
        return flags
