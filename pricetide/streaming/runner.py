"""Base class for streaming jobs that process a directory of files in micro-batches.

Spark replays a batch if the job stops before that batch is committed, so every sink in this
package is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricetide.runtime.scratch import scratch_scope
from pricetide.runtime.session import small_splits
from pricetide.schemas import DELIVERED_QUOTES
from pricetide.settings import INDEX_PERIOD, Period
from pricetide.sources.versioned_table import PartitionedTable, VersionedTable


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under one root directory."""

    input_schema: StructType = DELIVERED_QUOTES

    def __init__(self, spark: SparkSession, root: str, period: Period = INDEX_PERIOD):
        self.spark = spark
        self.root = root
        self.period = period

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. Aggregations emit only the rows updated by each batch."""
        return stream_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``transform``'s output to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from ``input_dir``, resuming from the checkpoint if one exists.

        With a trigger ``interval`` such as '5 minutes', the job keeps running. Without one, it
        processes all available files and stops.
        """
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
        )
        # A streaming query retains the session config it was started with.
        with small_splits(self.spark):
            return writer.start()

    def replay(
        self, history: DataFrame, order_col: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay a table through a new job in batches ordered by ``order_col``; return the result.

        The job stops after each batch and resumes from its checkpoint for the next.
        """
        input_dir = f"{self.root}/replay_inbox"
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = [
            int(q) for q in history.approxQuantile(order_col, probabilities, 0.01)
        ]
        for lower, upper in pairwise([None, *boundaries, None]):
            batch_df = (
                history if lower is None else history.filter(f"{order_col} > {lower}")
            )
            batch_df = (
                batch_df
                if upper is None
                else batch_df.filter(f"{order_col} <= {upper}")
            )
            batch_df.to(self.input_schema).write.parquet(input_dir, mode="append")
            self.start(input_dir).awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store_batch(batch_df, batch_id)

    def _table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, keys)

    def _large_table(
        self, name: str, schema: StructType, keys: Sequence[str], partition_expr: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", schema, keys, partition=partition_expr
        )
