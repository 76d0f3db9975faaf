"""Helpers for half-open document spans, represented as pairs of NumPy arrays or as an Arrow column."""

import numpy as np
import pyarrow as pa

from webtally.llm.arrays import list_array, lengths_to_offsets, struct_array

SPANS_TYPE = "array<struct<start int, stop int>>"

Spans = tuple[np.ndarray, np.ndarray]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    if len(starts) < 2:
        return starts, stops
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    return starts[np.append(True, gaps)], stops[np.append(gaps, True)]


def spans_by_row(column: pa.ListArray) -> list[Spans]:
    """Convert an Arrow span column to per-row (starts, stops) arrays; null rows produce empty arrays."""
    flat = column.flatten()
    starts = flat.field("start").to_numpy()
    stops = flat.field("stop").to_numpy()
    offsets = lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    return [
        (starts[begin:end], stops[begin:end])
        for begin, end in zip(offsets, offsets[1:])
    ]


def spans_column(rows: list[Spans]) -> pa.ListArray:
    """Convert per-row spans to an Arrow list column. Requires at least one row."""
    starts, stops = zip(*rows)
    flat = struct_array(start=np.concatenate(starts), stop=np.concatenate(stops))
    return list_array(np.array([len(row) for row in starts]), flat)


def total_span_lengths(rows: list[Spans]) -> np.ndarray:
    """Return the total length of each row's spans."""
    return np.array([(stops - starts).sum() for starts, stops in rows])
