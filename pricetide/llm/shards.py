"""Sharding utilities for computing corpus-wide window statistics with bounded task memory.

Documents are hash-partitioned on id and text into shards of a few megabytes, so neither a single
source nor a group of duplicates causes skew. Each shard pre-aggregates its keys and sends every
distinct key once to the bucket that owns it, and the bucket sends a response back. Keys are
batched into messages: one row of parallel arrays per sender and receiver, not one row per window.

A task needs about 40 times a shard's size in memory. Larger shards produce fewer, larger messages,
so for terabyte-scale corpora raise ``shard_bytes`` as far as executor memory allows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from pricetide.llm.arrays import SortedHashIndex, list_array, run_bounds
from pricetide.llm.frames import MAX_ID, pack_extra_columns, shuffle_partitions

SHARD_BYTES = 6 << 20

# Estimated per-row overhead, in addition to the text.
_ROW_BYTES = 64

_SHARDS_PER_TASK = 64


def row_key() -> Column:
    """Build a row key that sorts by id (nulls last), then by a hash of id and text."""
    rank = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return struct(rank.alias("rank"), xxhash64("doc_id", "text").alias("tie")).alias(
        "key"
    )


class Shards:
    """Documents hash-partitioned into ``count`` shards, which tasks process one at a time.

    Tasks receive the columns ``shard``, ``key``, ``doc_id``, ``text`` and ``others``. All passes in
    a query reuse a single shuffle of the text. If duplicate rows could skew a shard, the input is
    deduplicated first and ``for_every_row`` joins the results back to the duplicates.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        self._input = pack_extra_columns(docs).withColumn("key", row_key())
        row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        total_bytes, max_duplicate_bytes = (
            self._input.groupBy("doc_id")
            .agg(F.sum(row_bytes).alias("size"), count("*").alias("rows"))
            .agg(F.sum("size"), F.max(when(col("rows") > 1, col("size"))))
            .first()
        )
        self.count = max(
            math.ceil((total_bytes or 0) / shard_bytes),
            shuffle_partitions(docs.sparkSession),
        )
        self._tasks = max(
            math.ceil(self.count / _SHARDS_PER_TASK),
            shuffle_partitions(docs.sparkSession),
        )
        self._collapsed = (max_duplicate_bytes or 0) > shard_bytes // 4
        rows_to_shard = (
            self._input.dropDuplicates(["key"]) if self._collapsed else self._input
        )
        self.rows = rows_to_shard.withColumn(
            "shard", pmod("key.tie", lit(self.count)).cast("int")
        ).repartitionById(self._tasks, "shard")

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self.rows.groupBy("shard").applyInArrow(func, schema)

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard with its incoming messages and apply ``func(docs, messages)``."""
        cogrouped = self.rows.groupBy("shard").cogroup(self.by_receiver(messages))
        return cogrouped.applyInArrow(func, schema)

    def by_receiver(self, messages: DataFrame) -> GroupedData:
        return messages.repartitionById(self._tasks, "receiver").groupBy("receiver")

    def carried(self, *columns: str) -> str:
        """Return the DDL schema of the given pass-through columns."""
        return self.rows.select(*columns).schema.toDDL()

    def for_every_row(self, results: DataFrame) -> DataFrame:
        """Return one result per input row, joining on ``key`` if the input was deduplicated."""
        if not self._collapsed:
            return results
        return self._input.select("key", "others").join(results.drop("others"), "key")


def pack_messages(
    sender: int, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack parallel arrays of entries into one message row per receiver."""
    order = np.argsort(receivers, kind="stable")
    bounds = run_bounds(receivers[order])
    headers = {
        "receiver": receivers[order[bounds[:-1]]].astype(np.int32),
        "sender": np.full(len(bounds) - 1, sender, np.int32),
    }
    payload = {
        name: list_array(bounds, values[order]) for name, values in columns.items()
    }
    return pa.table(headers | payload)


def unpack_column(messages: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column of the messages into a single array."""
    return messages[name].combine_chunks().flatten().to_numpy()


def unpack_senders(messages: pa.Table, name: str) -> np.ndarray:
    """Return the sender of each entry in a flattened list column."""
    return np.repeat(
        messages["sender"].to_numpy(), pc.list_value_length(messages[name]).to_numpy()
    )


def count_across_shards(
    shards: Shards, hash_func: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Count hashes across shards and return the responses that ``counts_in_other_shards`` reads.

    A hash is identified by its slot: its bucket plus 32 more bits. The bucket count scales with
    the corpus, so at any size collisions overcount a few hashes in ten thousand. Hashes are never
    undercounted.
    """
    bucket_count = shards.count

    def count_local_hashes(docs: pa.Table) -> pa.Table:
        slots = np.sort(_hash_slots(hash_func(docs), bucket_count))
        bounds = run_bounds(slots)
        distinct_slots = slots[bounds[:-1]]
        return pack_messages(
            docs["shard"][0].as_py(),
            distinct_slots >> np.uint64(32),
            slot=distinct_slots.astype(np.int32),
            count=np.diff(bounds).astype(np.int32),
        )

    def merge_counts(messages: pa.Table) -> pa.Table:
        slots = unpack_column(messages, "slot")
        counts = unpack_column(messages, "count")
        order = np.argsort(slots)
        bounds = run_bounds(slots[order])
        totals = np.add.reduceat(counts[order], bounds[:-1], dtype=np.int64)
        remote_counts = np.repeat(totals, np.diff(bounds)) - counts[order]
        shared_idx = order[remote_counts > 0]
        return pack_messages(
            messages["receiver"][0].as_py(),
            unpack_senders(messages, "slot")[shared_idx],
            slot=slots[shared_idx],
            count=remote_counts[remote_counts > 0],
        )

    schema_template = "receiver int, sender int, slot array<int>, count array<{}>"
    local_counts = shards.apply(count_local_hashes, schema_template.format("int"))
    return shards.by_receiver(local_counts).applyInArrow(
        merge_counts, schema_template.format("bigint")
    )


def counts_in_other_shards(
    hashes: np.ndarray, responses: pa.Table, shard_count: int
) -> np.ndarray:
    """Return how often each hash's slot occurs in all other shards."""
    buckets = unpack_senders(responses, "slot").astype(np.uint64)
    keys = _swap_halves(
        buckets << np.uint64(32) | unpack_column(responses, "slot").view(np.uint32)
    )
    order = np.argsort(keys)
    hash_idx, key_idx = SortedHashIndex(keys[order]).find(
        _swap_halves(_hash_slots(hashes, shard_count))
    )
    counts = np.zeros(len(hashes), np.int64)
    counts[hash_idx] = unpack_column(responses, "count")[order[key_idx]]
    return counts


def corpus_counts(
    hashes: np.ndarray, responses: pa.Table, shard_count: int
) -> np.ndarray:
    """Return the corpus-wide count of each hash's slot. Counts are consistent across shards."""
    _, slot_idx, local_counts = np.unique(
        _hash_slots(hashes, shard_count), return_inverse=True, return_counts=True
    )
    return local_counts[slot_idx] + counts_in_other_shards(
        hashes, responses, shard_count
    )


def _hash_slots(hashes: np.ndarray, bucket_count: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with its bucket number, keeping the low 32 bits."""
    high_mask = np.uint64(0xFFFFFFFF00000000)
    return (
        (hashes >> np.uint64(32)) * np.uint64(bucket_count)
    ) & high_mask | hashes & ~high_mask


def _swap_halves(slots: np.ndarray) -> np.ndarray:
    return slots << np.uint64(32) | slots >> np.uint64(32)
