"""Base classes for streaming jobs, providing checkpointing and exactly-once batch writes."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from webtally.runtime import session_settings
from webtally.sources.files import Folder
from webtally.sources.tables import MergedTable

_START_LOCK = threading.Lock()
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Late data is always accepted, so state is never evicted; RocksDB keeps it off the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a mounted disk, Spark's defaults spawn a shell command per checkpoint file and a task per listed file.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


class StreamingJob(ABC):
    """A streaming job that maintains a table in `folder` and resumes from its checkpoint on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input streams."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `"1 minute"`), or with `availableNow` if omitted.

        `partitions` fixes the state partition count on the first start; it defaults to the shuffle partition count.
        """
        checkpoint = Folder(self.spark, f"{self.folder}/checkpoint").path
        defaults = STATE_STORE_SETTINGS | (
            MOUNTED_DISK_SETTINGS if checkpoint.startswith("file:") else {}
        )
        overrides = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.write_batch)
        )
        # A query copies the session config at startup, so these settings are only needed during `start()`.
        with _START_LOCK:
            unset_defaults = {
                key: value
                for key, value in defaults.items()
                if self.spark.conf.get(key, None) is None
            }
            with session_settings(self.spark, unset_defaults | overrides):
                return writer.start()

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()


class TableJob(StreamingJob):
    """A streaming job that writes each micro-batch to a `MergedTable` as one tagged commit."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergedTable(spark, f"{folder}/table", self.fold)

    def fold(self, changes: DataFrame) -> DataFrame:
        """Reduce the change log to the table's current rows."""
        return changes

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Commit a batch's changes under `tag`. Implementations must consume the entire batch exactly once."""
        self.table.merge(batch_df, tag)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch unless it has already been committed."""
        tag = f"batch-{batch_id}"
        if self.table.has(tag):
            # Spark only commits a batch's state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, tag)

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.table.read()
