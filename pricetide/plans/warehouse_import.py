"""Importing quote files into the warehouse's raw, clean and SKU summary tables.

``import_folder`` loads whatever a folder holds. ``import_new_files`` keeps a ledger and loads
each file exactly once, across failures and reruns. Every load has partitions of its own in the raw
and the clean table, and only the days that it has rows for are summarised again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from pricetide.functions.dates import is_in_dates
from pricetide.operators.cleaning import apply_basic_cleaning
from pricetide.operators.quote_lines import accepted_rows, rejected_lines, parse_lines
from pricetide.operators.summaries import basic_sku_daily
from pricetide.runtime.scratch import materialize, scratch_scope
from pricetide.runtime.session import run_concurrently
from pricetide.schemas import INT, LONG, TEXT, build_schema
from pricetide.sources import compaction, quote_files
from pricetide.sources.deliveries import FileSet
from pricetide.sources.ledger import BatchLog, ProgressLog
from pricetide.sources.warehouse import (
    CLEAN,
    RAW,
    SKU_SUMMARY,
    Warehouse,
    in_months,
    get_distinct_months,
)

log = logging.getLogger(__name__)

FILES_PER_LOAD = 1000

# Imports that bypass the ledger all write their rejected lines under this batch ID.
_UNTRACKED_IMPORT_ID = 0

_IMPORTED_FILE_SCHEMA = build_schema(file_name=TEXT, load_id=INT, rejected_rows=LONG)
_DERIVED_LOAD_SCHEMA = build_schema(load_id=INT)
_REJECTED_LINE_SCHEMA = build_schema(
    file_name=TEXT, reject_reason=TEXT, rejected_text=TEXT
)


def import_folder(
    warehouse: Warehouse, folder: str, replace_months: bool = False
) -> None:
    """Import a folder's CSV files. Reruns append duplicates unless ``replace_months`` is set."""
    with scratch_scope(warehouse.spark):
        files = quote_files.find_quote_files(warehouse.spark, folder)
        replaced_months = _load(
            warehouse, quote_files.scan_files(files), replace_months
        )
    derive_loads(warehouse, replaced_months)


def import_lines(
    warehouse: Warehouse, lines: DataFrame, replace_months: bool = False
) -> None:
    """Import a DataFrame of file lines, with the same semantics as ``import_folder``."""
    derive_loads(warehouse, load_raw(warehouse, lines, replace_months))


def load_raw(
    warehouse: Warehouse, lines: DataFrame, replace_months: bool = False
) -> set[int]:
    """Write valid lines to the raw table, quarantine the rest, and return the replaced months."""
    with scratch_scope(warehouse.spark):
        return _load(warehouse, materialize(parse_lines(lines)), replace_months)


def derive_loads(warehouse: Warehouse, replaced_months: Collection[int] = ()) -> None:
    """Clean and summarise every committed load that is not yet recorded as derived."""
    derived_ids = get_derived_load_ids(warehouse)
    next_load_id = _import_ledger(warehouse).next_number("load_id")
    pending_partitions = [
        partition
        for partition in warehouse.partitions(RAW)
        if partition["load_id"] not in derived_ids
        and partition["load_id"] < next_load_id
    ]
    if not pending_partitions:
        return
    load_ids, months = (
        {partition[key] for partition in pending_partitions}
        for key in ("load_id", "ym")
    )
    is_pending = col("load_id").isin(sorted(load_ids))
    warehouse.replace(
        CLEAN,
        apply_basic_cleaning(warehouse.read(RAW).filter(is_pending)),
        lambda partition: partition["load_id"] in load_ids
        or partition["ym"] in replaced_months,
    )
    clean = warehouse.read(CLEAN).filter(in_months(months))
    affected_dates = [
        row.date for row in clean.filter(is_pending).select("date").distinct().collect()
    ]
    is_affected = is_in_dates("date", affected_dates) | in_months(replaced_months)
    with scratch_scope(warehouse.spark):
        warehouse.replace_rows(
            SKU_SUMMARY, basic_sku_daily(clean.filter(is_affected)), months, is_affected
        )
    record_derived_loads(warehouse, load_ids)


def get_derived_load_ids(warehouse: Warehouse) -> set[int]:
    """Return the IDs of the loads already applied to the clean and summary tables."""
    return {row.load_id for row in _derived_ledger(warehouse).read().collect()}


def record_derived_loads(warehouse: Warehouse, loads: Collection[int]) -> None:
    load_id_column = explode(lit(sorted(loads))).alias("load_id")
    _derived_ledger(warehouse).record(
        warehouse.spark.range(0, 1, 1, 1).select(load_id_column)
    )


def next_untracked_load_id(warehouse: Warehouse) -> int:
    """Return an unused load ID, counting down to avoid collisions with the ledger's IDs."""
    raw_load_ids = (partition["load_id"] for partition in warehouse.partitions(RAW))
    return min([1, *raw_load_ids, *get_derived_load_ids(warehouse)]) - 1


def import_new_files(
    warehouse: Warehouse,
    folder: str,
    files_per_load: int = FILES_PER_LOAD,
    should_stop: Callable[[int], bool] = lambda load_id: False,
) -> bool:
    """Import files missing from the ledger in batches, and return True once all are imported.

    Each load writes its own partitions and is committed to the ledger last. A retry after a
    failure reuses the load ID, so it overwrites any output of the uncommitted load.
    ``should_stop`` is called with the load ID after the load's raw rows are written.
    """
    spark = warehouse.spark
    compaction.commit_staged_swaps(warehouse)
    ledger = _import_ledger(warehouse)
    files = quote_files.find_quote_files(spark, folder)
    new_files = files.catalogue().join(ledger.read(), "file_name", "left_anti")
    pending_names = sorted({row.file_name for row in new_files.collect()})
    for offset in range(0, len(pending_names), files_per_load):
        batch = files.named(pending_names[offset : offset + files_per_load])
        load_id = ledger.next_number("load_id")
        with scratch_scope(spark):
            parsed_lines = quote_files.scan_files(batch)
            _write_load(warehouse, parsed_lines, load_id)
            if should_stop(load_id):
                log.info("stopped before recording load %d", load_id)
                return False
            ledger.record(_ledger_entries(batch, parsed_lines, load_id))
        log.info("load %d imported %d files", load_id, len(batch.names))
    derive_loads(warehouse)
    return True


def imported_files(warehouse: Warehouse) -> DataFrame:
    """Return each file in the ledger with totals for its current rows in the raw table."""
    file_totals = (
        warehouse.read(RAW)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS loaded_rows"),
            expr("sum(sales) AS total_sales"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )
    files = (
        _import_ledger(warehouse)
        .read()
        .join(file_totals, "file_name", "left")
        .fillna(0)
    )
    return files.select(
        "file_name",
        "loaded_rows",
        "rejected_rows",
        "total_sales",
        "first_date",
        "last_date",
    )


def rejected_lines_log(warehouse: Warehouse) -> BatchLog:
    """Return the log of rejected lines, with their source file and reject reason."""
    return BatchLog(
        warehouse.spark, f"{warehouse.location}/imports/rejects", _REJECTED_LINE_SCHEMA
    )


def _write_load(warehouse: Warehouse, parsed_lines: DataFrame, load_id: int) -> None:
    rows = accepted_rows(parsed_lines).withColumn("load_id", lit(load_id))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            RAW, rows, lambda partition: partition["load_id"] == load_id
        ),
        lambda: rejected_lines_log(warehouse).put(
            rejected_lines(parsed_lines), load_id
        ),
    )


def _load(
    warehouse: Warehouse, parsed_lines: DataFrame, replace_months: bool
) -> set[int]:
    compaction.commit_staged_swaps(warehouse)
    rows = accepted_rows(parsed_lines).withColumn(
        "load_id", lit(next_untracked_load_id(warehouse))
    )
    replaced_months = get_distinct_months(rows) if replace_months else set()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            RAW, rows, lambda partition: partition["ym"] in replaced_months
        ),
        lambda: _set_aside(rejected_lines_log(warehouse), parsed_lines, replace_months),
    )
    return replaced_months


def _set_aside(
    reject_log: BatchLog, parsed_lines: DataFrame, replace_files: bool
) -> None:
    if replace_files:
        existing_rejects = reject_log.read_batch(_UNTRACKED_IMPORT_ID)
        file_names = parsed_lines.select("file_name").distinct()
        retained_rejects = materialize(
            existing_rejects.join(file_names, "file_name", "left_anti")
        )
        reject_log.put(
            retained_rejects.unionByName(rejected_lines(parsed_lines)),
            _UNTRACKED_IMPORT_ID,
        )
    else:
        reject_log.extend(rejected_lines(parsed_lines), _UNTRACKED_IMPORT_ID)


def _ledger_entries(batch: FileSet, parsed_lines: DataFrame, load_id: int) -> DataFrame:
    """Build one ledger entry per file, including header-only files."""
    file_names = batch.catalogue().select("file_name").distinct()
    reject_counts = rejected_lines(parsed_lines).groupBy("file_name").count()
    return file_names.join(reject_counts, "file_name", "left").selectExpr(
        "file_name", f"{load_id} AS load_id", "coalesce(count, 0) AS rejected_rows"
    )


def _import_ledger(warehouse: Warehouse) -> ProgressLog:
    return ProgressLog(
        warehouse.spark, f"{warehouse.location}/imports/ledger", _IMPORTED_FILE_SCHEMA
    )


def _derived_ledger(warehouse: Warehouse) -> ProgressLog:
    return ProgressLog(
        warehouse.spark, f"{warehouse.location}/imports/derived", _DERIVED_LOAD_SCHEMA
    )
