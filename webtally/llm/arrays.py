"""NumPy idioms for ragged data, hashes and tie groups, used inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For rows of these lengths laid end to end, the row of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose sizes add up to `limit` at most; a larger row stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row and wherever a column differs from the row before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def refine_sort_order(order: np.ndarray, first: np.ndarray, keys: np.ndarray) -> None:
    """Sort tie groups by one more key, in place; groups that the key doesn't split aren't touched.

    `order` lists items, `first` is true where a tie group begins, and `keys` is aligned with both.
    """
    splits = (keys[1:] != keys[:-1]) & ~first[1:]
    if not splits.any():
        return
    group = np.cumsum(first) - 1
    is_split = np.zeros(group[-1] + 1, bool)
    is_split[group[1:][splits]] = True
    places = np.flatnonzero(is_split[group])
    moved = places[np.argsort(keys[places])]
    if group[-1]:
        moved = moved[np.sort(group[moved] << 32 | np.arange(len(moved))) & 0xFFFFFFFF]
    order[places] = order[moved]
    first[places] |= run_start_mask(keys[moved])


def group_minimum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row the least value of its group, where `first` is true at the start of each group."""
    starts = np.flatnonzero(first)
    return np.repeat(
        np.minimum.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Rows of these lengths as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Named columns as one Arrow struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class HashIndex:
    """Ascending distinct hashes, with a table of their low bits that turns most absent keys away in one step."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._mask = (1 << min(25, max(16, (32 * len(hashes)).bit_length()))) - 1
        self._present = np.zeros(self._mask + 1, bool)
        self._present[self._slots(hashes)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in `keys` of those that are indexed, and their places in `hashes`."""
        likely = np.flatnonzero(self._present[self._slots(keys)])
        entries = np.minimum(
            np.searchsorted(self.hashes, keys[likely]), len(self.hashes) - 1
        )
        found = self.hashes[entries] == keys[likely]
        return likely[found], entries[found]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys & self._mask).astype(np.intp)
