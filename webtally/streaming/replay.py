"""Replay historical data through a streaming job to backfill its table or test restart recovery.

The data arrives out of order in several batches, and the job is stopped and restarted for each one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from webtally.runtime import create_scratch_folder
from webtally.sources.archive import unpack_archive, with_archive_names
from webtally.sources.files import Folder
from webtally.streaming.job import StreamingJob
from webtally.streaming.sessions import CleanExports

DEFAULT_NUM_BATCHES = 3


def _assign_batch(key: Column | str, num_batches: int) -> Column:
    return pmod(xxhash64(key), lit(num_batches))


class BatchedTableSource:
    """Streams a table in batches. Each row goes to exactly one batch, so duplicates may arrive in different ones."""

    def __init__(self, df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES):
        self._rows = df
        root = create_scratch_folder(df.sparkSession, "feed")
        self._waiting, self._inbox = (
            Folder(df.sparkSession, f"{root}/{name}") for name in ("waiting", "inbox")
        )
        self._inbox.create()
        batched_df = df.withColumn(
            "delivery", _assign_batch(monotonically_increasing_id(), num_batches)
        )
        batched_df.write.partitionBy("delivery").parquet(self._waiting.path)

    def deliver(self, batch_index: int) -> DataFrame:
        """Move one staged batch into the stream's input directory and return its rows."""
        name = f"delivery={batch_index}"
        if name in self._waiting.names():
            self._waiting.move(name, self._inbox)
        else:
            self._rows.limit(0).write.parquet(f"{self._inbox.path}/{name}")
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            f"{self._inbox.path}/{name}"
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the delivered batches."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(self._inbox.path, recursiveFileLookup=True)


def replay(
    job: StreamingJob, *tables: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay tables through a job, one table per input stream, and return the job's result."""
    sources = [BatchedTableSource(table, num_batches) for table in tables]
    # Spark never coalesces state partitions, so scale the partition count to the input size.
    scan_tasks = sum(table.rdd.getNumPartitions() for table in tables)
    num_partitions = max(scan_tasks, job.spark.sparkContext.defaultParallelism)
    for batch_index in range(num_batches):
        for source in sources:
            source.deliver(batch_index)
        job.catch_up(
            *[source.stream() for source in sources], partitions=num_partitions
        )
    return job.read()


def replay_archive(
    job: CleanExports, archive: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Unpack an archive of CSV files into the job's inbox in batches, process each, and return the job's result."""
    for batch_index in range(num_batches):
        unpack_archive(
            archive.filter(_assign_batch("file_name", num_batches) == batch_index),
            job.inbox,
        )
        job.catch_up()
    return with_archive_names(job.read(), archive)
