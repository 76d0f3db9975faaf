"""Deduplication of redelivered rows, regardless of how often or how late they arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by the numeric `key` column, within and across micro-batches.

    Streaming deduplication shuffles all rows with the same key to one task. To limit skew, each Arrow batch is
    deduplicated before the shuffle, so that task receives only one row in thousands for a hot key.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )
