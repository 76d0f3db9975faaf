"""Text batches stored as flat byte or word arrays, so that tasks avoid per-word Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from webtally.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)

# Texts are processed in chunks of this size because the derived arrays are many times larger than the input.
CHUNK_BYTES = 1 << 20

# Lookup tables for two tokenization modes, flagging the byte values that can be part of a word.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Texts:
    """UTF-8 texts concatenated in `raw`; text `i` is `raw[offsets[i]:offsets[i + 1]]`."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty texts."""
        offsets = _byte_offsets(column := _fill_nulls(column))
        raw = (
            column.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
            if offsets[-1] > offsets[0]
            else b""
        )
        return cls(raw, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only, preserving byte offsets."""
        return Texts(self.raw.lower(), self.offsets)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each span."""
        raw = self.raw
        return [raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]

    def octets(self, byte_order: str = "<", padding: int = 0) -> np.ndarray:
        """Return the eight bytes starting at each position as a uint64, zero-padded past the end of the buffer."""
        return np.ndarray(
            len(self.raw) + padding,
            f"{byte_order}u8",
            self.raw + bytes(padding + 8),
            strides=1,
        )

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` bytes (at least eight) at each position; n-grams may cross text boundaries."""
        return _rolling_hash(
            mix64(np.array(self.octets())), [*range(0, size - 8, 8), size - 8]
        )

    def words(self, word_bytes: bytes = NON_SPACE) -> "Words":
        """Tokenize each text into maximal runs of the bytes flagged in `word_bytes`."""
        in_word = np.frombuffer(b"\0" + self.raw.translate(word_bytes) + b"\0", bool)
        before, after = in_word[:-1], in_word[1:]
        is_start, is_stop = after > before, before > after
        is_start[self.offsets], is_stop[self.offsets] = (
            after[self.offsets],
            before[self.offsets],
        )
        starts = np.flatnonzero(is_start)
        return Words(
            self, starts, np.flatnonzero(is_stop), np.searchsorted(starts, self.offsets)
        )


@dataclass
class Words:
    """The words of `texts` as byte spans; text `i` has the words from `offsets[i]` up to `offsets[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.texts)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.stops - self.starts
        hashes = mix64(self.leading(8)) + sizes.view(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        n_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_blocks)
        depth = 8 * concat_ranges(1, n_blocks)
        tail = (
            self._octets[self.starts[word_idx] + depth]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - depth, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail) + depth.view(np.uint64)),
            lengths_to_offsets(n_blocks)[:-1],
        )
        return mix64(hashes)

    def leading(self, n_bytes: int) -> np.ndarray:
        """Pack the first `n_bytes` bytes (at most eight) of each word into an integer."""
        return (
            self._octets[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.stops - self.starts, n_bytes)]
        )

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each word span, including separators between words. Spans must be non-empty."""
        return self.texts.cut(self.starts[starts], self.stops[stops - 1])

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words at each position; n-grams may cross text boundaries."""
        return self.patterns(list(range(size)))

    def patterns(self, relative_offsets: list[int]) -> np.ndarray:
        """Hash the words at `relative_offsets` from each position. The offsets must be ascending."""
        return _rolling_hash(self.hashes, relative_offsets)

    def without(self, text_index: int, starts: np.ndarray, stops: np.ndarray) -> bytes:
        """Return one text with the given sorted, disjoint word spans and their trailing separators removed."""
        word_start, word_stop = self.offsets[text_index : text_index + 2]
        begin, end = self.texts.offsets[text_index : text_index + 2]
        boundaries = np.append(self.starts[word_start:word_stop], end)
        return b"".join(
            self.texts.cut(
                np.append(begin, boundaries[stops]), np.append(boundaries[starts], end)
            )
        )

    @cached_property
    def _octets(self) -> np.ndarray:
        return self.texts.octets()


def iter_chunk_slices(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a text column into row slices of at most `max_bytes`; an oversized text gets its own slice, unsplit."""
    return slice_by_size(np.diff(_byte_offsets(column)), max_bytes)


def string_array(texts: list[bytes]) -> pa.Array:
    """Convert UTF-8 byte strings to an Arrow string column."""
    return pa.array(texts, pa.binary()).view(pa.string())


def _fill_nulls(column: pa.Array) -> pa.Array:
    return column.fill_null("") if column.null_count else column


def _byte_offsets(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    offsets = np.frombuffer(
        column.buffers()[1],
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    return offsets[column.offset :].astype(np.int64)


def _rolling_hash(hashes: np.ndarray, relative_offsets: list[int]) -> np.ndarray:
    n_windows = max(0, len(hashes) - relative_offsets[-1])
    combined = np.zeros(n_windows, np.uint64)
    for offset in relative_offsets:
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
