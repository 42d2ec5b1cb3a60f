"""Crash-safe small-file compaction for the warehouse's monthly partitions.

Compacted files are written to a staging folder and validated. Writing the swap plan there is the
commit point: any job that finds the plan alongside staged data files completes the swap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from pricetide.runtime import filesystem
from pricetide.sources.formats import overwrite_output
from pricetide.sources.warehouse import TABLES, Warehouse

_STAGING_FOLDER = "compaction"
_SWAP_PLAN_FILE = "_swap.json"


def stage_swap(
    warehouse: Warehouse,
    table: str,
    month: int,
    loads: Sequence[int],
    new_load: int,
    file_count: int,
) -> None:
    """Compact the given loads of a month into sorted staging files and write the swap plan."""
    spark, layout = warehouse.spark, TABLES[table]
    staging_folder = f"{warehouse.location}/{_STAGING_FOLDER}/{table}-{month}"
    source_df = warehouse.read(table).filter(
        (col("ym") == month) & col("load_id").isin(*loads)
    )
    source_df = source_df.select(*layout.columns)
    repartitioned_df = source_df.repartitionByRange(file_count, *layout.columns)
    overwrite_output(
        repartitioned_df.sortWithinPartitions(*layout.sorted_by),
        staging_folder,
        "parquet",
    )
    if control_totals(
        spark.read.schema(source_df.schema).parquet(staging_folder)
    ) != control_totals(source_df):
        raise RuntimeError(
            f"the compacted files of {table} for {month} differ from the stored ones"
        )
    plan = {"table": table, "month": month, "loads": list(loads), "new_load": new_load}
    filesystem.write_json(spark, f"{staging_folder}/{_SWAP_PLAN_FILE}", plan)


def commit_staged_swaps(warehouse: Warehouse) -> None:
    """Apply pending swaps. Every job calls this before modifying the raw or clean table."""
    spark = warehouse.spark
    for name in filesystem.list_names(spark, f"{warehouse.location}/{_STAGING_FOLDER}"):
        staging_folder = f"{warehouse.location}/{_STAGING_FOLDER}/{name}"
        if filesystem.list_names(spark, staging_folder) and filesystem.exists(
            spark, f"{staging_folder}/{_SWAP_PLAN_FILE}"
        ):
            plan = filesystem.read_json(spark, f"{staging_folder}/{_SWAP_PLAN_FILE}")
            for load_id in plan["loads"]:
                warehouse.clear(
                    plan["table"], {"ym": plan["month"], "load_id": load_id}
                )
            target_partition = {"ym": plan["month"], "load_id": plan["new_load"]}
            warehouse.adopt(
                plan["table"], target_partition, f"{_STAGING_FOLDER}/{name}"
            )


def control_totals(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes, both independent of row order and file layout."""
    row_hash = xxhash64(*df.columns).cast("decimal(20, 0)")
    return df.select(count("*"), F.sum(row_hash)).first()
