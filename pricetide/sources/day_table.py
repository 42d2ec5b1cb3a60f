"""A dataset partitioned by date (``dt=DATE``), so each day can be overwritten independently."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    row_number,
    spark_partition_id,
    unix_date,
)
from pyspark.sql.types import StructType

from pricetide.operators.relational import union_all
from pricetide.operators.skew import Groups, apply_per_group_ordered
from pricetide.runtime import filesystem
from pricetide.runtime.session import RowCounter, empty_dataframe, small_splits
from pricetide.sources.formats import CSV_OPTIONS, configure_append, overwrite_output

_DATE_PARTITION_PREFIX = "dt="

# Session config: shuffle by date if output files would otherwise average fewer rows than this.
MIN_FILE_ROWS_CONF = "spark.pricetide.minFileRows"
_DEFAULT_MIN_FILE_ROWS = 5_000


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet or CSV table partitioned by its non-null ``date`` column.

    Set ``small_days`` for summaries with only a few rows per day. Pass ``in_place`` to skip the
    shuffle on write when each task already holds only a few days. ``sorted_by`` sorts each file;
    clustering similar rows improves compression on disk and in downstream shuffles.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    small_days: bool = False
    sorted_by: Sequence[str] = ()

    def days(self) -> set[date]:
        """Return the dates that have a partition directory."""
        return {
            date.fromisoformat(name.removeprefix(_DATE_PARTITION_PREFIX))
            for name in filesystem.list_names(self.spark, self.path)
            if name.startswith(_DATE_PARTITION_PREFIX)
        }

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only ``days`` without listing files in other partitions."""
        existing_days = self.days() if days is None else self.days().intersection(days)
        if not existing_days:
            return empty_dataframe(self.spark, self.schema)
        paths = [self._folder(day) for day in sorted(existing_days)]
        return self.spark.read.load(
            paths, self.file_format, self.schema, **self._options
        )

    def append(self, df: DataFrame, in_place: bool = False) -> None:
        configure_append(self._writer(self._by_day(df, in_place))).save(self.path)

    def append_from_scan(self, df: DataFrame) -> None:
        """Append input that is cheap to scan twice, shuffling only to avoid small files."""
        with small_splits(df.sparkSession):
            self.append(df, _meets_min_file_rows(df))

    def append_new(
        self,
        df: DataFrame,
        days: Collection[date],
        keys: Sequence[str],
        first_by: Sequence[str] = (),
    ) -> None:
        """Append the rows for ``days`` whose keys don't exist yet, making retries idempotent.

        With ``first_by``, new rows are deduplicated to the first row per key in that order. If the
        first key is ``date``, one shuffle finds existing keys, deduplicates and partitions by date.
        """

        def filter_new_rows(subset_df: DataFrame, groups: Groups) -> DataFrame:
            window = Window.partitionBy(*groups.keys).orderBy("_is_new", *first_by)
            rank = (row_number() if first_by else F.rank()).over(window)
            return subset_df.withColumn("_place", rank).filter("_place = 1 AND _is_new")

        existing_keys_df = self.read(days).select(*keys, lit(False).alias("_is_new"))
        combined_df = union_all([df.withColumn("_is_new", lit(True)), existing_keys_df])
        self.append(
            apply_per_group_ordered(combined_df, keys, filter_new_rows),
            in_place=keys[0] == "date",
        )

    def replace(
        self,
        df: DataFrame,
        days: Collection[date],
        in_place: bool = False,
        **options: str,
    ) -> int:
        """Overwrite only the partitions for ``days`` and return the number of rows written.

        Dynamic partition overwrite only replaces partitions that receive rows. An existing
        partition whose files are unchanged received none, so it is overwritten with an empty file.
        """
        previous_files = {
            day: self._files(day) for day in self.days().intersection(days)
        }
        counter = RowCounter(self._by_day(df, in_place))
        writer = self._writer(counter.rows).options(**options)
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")
        for day, files in previous_files.items():
            if self._files(day) == files:
                empty_df = empty_dataframe(self.spark, self.schema)
                overwrite_output(
                    empty_df, self._folder(day), self.file_format, **self._options
                )
        return counter.count()

    def replace_from_scan(
        self, df: DataFrame, days: Collection[date], **options: str
    ) -> int:
        """Overwrite with input that is cheap to scan twice, shuffling only to avoid small files."""
        with small_splits(df.sparkSession):
            return self.replace(df, days, _meets_min_file_rows(df), **options)

    @property
    def _options(self) -> dict[str, str]:
        return CSV_OPTIONS if self.file_format == "csv" else {"compression": "zstd"}

    def _folder(self, day: date) -> str:
        return f"{self.path}/{_DATE_PARTITION_PREFIX}{day}"

    def _files(self, day: date) -> list[str]:
        return filesystem.list_names(self.spark, self._folder(day))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.sorted_by:
            df = df.sortWithinPartitions("dt", *self.sorted_by)
        return (
            df.write.format(self.file_format).options(**self._options).partitionBy("dt")
        )

    def _by_day(self, df: DataFrame, in_place: bool) -> DataFrame:
        """Add the ``dt`` partition column and repartition by it unless ``in_place`` is set.

        Rebalancing writes one file for a typical day and splits a large day across tasks. It is
        avoided for ``small_days``, where a single task would end up writing every file serially.
        """
        output_df = df.to(self.schema).withColumn("dt", col("date"))
        if in_place:
            return output_df
        if self.small_days:
            num_partitions = self.spark.sparkContext.defaultParallelism
            return output_df.repartition(num_partitions, unix_date("dt"))
        return output_df.hint("rebalance", "dt")


def _meets_min_file_rows(df: DataFrame) -> bool:
    """Check if one file per task and date would average enough rows. Scans mainly ``date``."""
    min_rows = int(
        df.sparkSession.conf.get(MIN_FILE_ROWS_CONF, str(_DEFAULT_MIN_FILE_ROWS))
    )
    row_counts_df = df.select("date").groupBy(spark_partition_id(), "date").count()
    return (row_counts_df.agg(avg("count")).first()[0] or 0) >= min_rows
