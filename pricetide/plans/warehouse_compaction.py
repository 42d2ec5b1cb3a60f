"""Compact the small files that repeated imports create in the raw and clean tables."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Container

from pricetide.plans import warehouse_import
from pricetide.runtime.session import run_concurrently
from pricetide.sources import compaction
from pricetide.sources.warehouse import CLEAN, RAW, Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
COMPACTED_TABLES = (RAW, CLEAN)


def compact(warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each month whose files average under half the target size. Data is unchanged.

    Loads from unfinished imports are skipped. If interrupted, the next compaction or import
    completes the pending work.
    """
    compaction.commit_staged_swaps(warehouse)
    completed_load_ids = warehouse_import.get_derived_load_ids(warehouse)
    new_load_id = warehouse_import.next_untracked_load_id(warehouse)
    compaction_plan = {
        table: _find_fragmented_months(
            warehouse, table, completed_load_ids, target_file_bytes
        )
        for table in COMPACTED_TABLES
    }
    if not any(compaction_plan.values()):
        return

    def stage_compaction(table: str) -> None:
        for month, (load_ids, file_count) in compaction_plan[table].items():
            compaction.stage_swap(
                warehouse, table, month, load_ids, new_load_id, file_count
            )
            log.info(
                "%s: merged %d loads of %d into %d files",
                table,
                len(load_ids),
                month,
                file_count,
            )

    warehouse_import.record_derived_loads(warehouse, [new_load_id])
    run_concurrently(
        warehouse.spark, lambda: stage_compaction(RAW), lambda: stage_compaction(CLEAN)
    )
    compaction.commit_staged_swaps(warehouse)


def file_counts(warehouse: Warehouse, table: str) -> dict[int, int]:
    """Return the number of data files in each monthly partition of a table."""
    counts = defaultdict(int)
    for partition in warehouse.partitions(table):
        counts[partition["ym"]] += len(warehouse.file_sizes(table, partition))
    return counts


def _find_fragmented_months(
    warehouse: Warehouse,
    table: str,
    completed_load_ids: Container[int],
    target_file_bytes: int,
) -> dict[int, tuple[list[int], int]]:
    """Map each month that needs compaction to its completed load IDs and target file count."""
    load_ids_by_month = defaultdict(list)
    sizes_by_month = defaultdict(list)
    for partition in warehouse.partitions(table):
        if partition["load_id"] in completed_load_ids:
            load_ids_by_month[partition["ym"]].append(partition["load_id"])
            sizes_by_month[partition["ym"]] += warehouse.file_sizes(table, partition)
    return {
        month: (
            load_ids_by_month[month],
            math.ceil(sum(file_sizes) / target_file_bytes),
        )
        for month, file_sizes in sizes_by_month.items()
        if len(file_sizes) > math.ceil(2 * sum(file_sizes) / target_file_bytes)
    }
