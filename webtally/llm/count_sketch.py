"""Count hashes across a corpus in a fixed-size sketch, which takes 32 MB regardless of corpus size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from webtally.llm.documents import chunk_batches, map_batches
from webtally.llm.texts import CHUNK_BYTES, Texts

_PAGES, _PAGE_CELLS = 1 << 10, 1 << 12
# Each page is serialized using the smallest unsigned dtype that fits its counts.
_COUNTS_SCHEMA = "page int, counts binary"


def cells(hashes: np.ndarray) -> np.ndarray:
    """Return the sketch cell index for each hash."""
    return (hashes & (_PAGES * _PAGE_CELLS - 1)).view(np.int64)


def build_count_sketch(
    docs: DataFrame, hash_fn: Callable[[Texts], np.ndarray]
) -> np.ndarray:
    """Count the hashes in each cell across all texts. Tasks compute partial counts, which are summed by page."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros((_PAGES, _PAGE_CELLS), np.int64)
        for batch in chunk_batches(batches, CHUNK_BYTES // 4):
            np.add.at(counts.ravel(), cells(hash_fn(Texts.of(batch["text"]))), 1)
        return _serialize_pages(
            {
                page: page_counts
                for page, page_counts in enumerate(counts)
                if page_counts.any()
            }
        )

    partial_counts = map_batches(
        docs.select("text"), count_partition, _COUNTS_SCHEMA
    ).repartition("page")
    pages = _sum_page_counts(
        map_batches(
            partial_counts,
            lambda batches: _serialize_pages(_sum_page_counts(batches)),
            _COUNTS_SCHEMA,
        )
        .toArrow()
        .to_batches()
    )
    return np.concatenate(
        [pages.get(page, np.zeros(_PAGE_CELLS, np.int64)) for page in range(_PAGES)]
    )


def _serialize_pages(pages: dict[int, np.ndarray]) -> Iterator[dict]:
    serialized = [
        counts.astype(np.min_scalar_type(counts.max())).tobytes()
        for counts in pages.values()
    ]
    yield {"page": list(pages), "counts": serialized}


def _sum_page_counts(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    pages = {}
    for batch in batches:
        for page, counts in zip(batch["page"].to_pylist(), batch["counts"].to_pylist()):
            pages[page] = pages.get(page, 0) + np.frombuffer(
                counts, f"u{len(counts) // _PAGE_CELLS}"
            ).astype(np.int64)
    return pages
