"""Length-limited canonical Huffman codes with vectorised encoding and decoding."""

from functools import cached_property

import numpy as np

from webtally.llm.arrays import lengths_to_offsets, run_start_mask

# Bounds the size of the decoding table, which has 2 ** (maximum code length) entries.
MAX_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge (Larmore and Hirschberg, 1990)."""
    if not 1 <= max_bits <= MAX_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_BITS} and leave room for {len(counts)} codes"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        items = np.append(leaves, packages)
        merge_order = np.argsort(items, kind="stable")
        leaf_masks.append(merge_order < len(leaves))
        packages = (
            items[merge_order[: len(merge_order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        )

    # Select the 2n - 2 lowest-weight items of the last level. Each level that selects a symbol adds a bit to its code.
    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[order[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given symbols and code lengths, ordered by length and then by symbol."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self._symbols = symbols[order].astype(np.int64)
        self._lengths = lengths[order].astype(np.int64)
        self._longest = int(self._lengths.max(initial=1))
        self._patterns = 1 << (self._longest - self._lengths)

    def encode(self, symbols: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bytes (most significant bit first) and the bit offset of every `interval`-th symbol."""
        entries = self._encoding_table[symbols]
        lengths = (entries & 0xFF).view(np.int64)
        codes = entries >> 8 << 8
        offsets = lengths_to_offsets(lengths)
        word_indices = offsets[:-1] >> 6
        shifts = (offsets[:-1] & 63).view(np.uint64)
        first_indices = np.flatnonzero(run_start_mask(word_indices))
        last_indices = np.append(first_indices[1:], len(symbols)) - 1
        # The last code that starts in a 64-bit word may overflow into the next word.
        words = np.append(
            np.bitwise_or.reduceat(codes >> shifts, first_indices), np.uint64(0)
        )
        words[1:] |= codes[last_indices] << (63 - shifts[last_indices]) << 1
        return (
            words.astype(">u8").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[:-1:interval],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, interval: int
    ) -> np.ndarray:
        """Decode `interval` symbols from all checkpoints at once. Symbols past the end of the data are undefined."""
        symbol_table, length_table = self._decoding_table
        padded = payload + bytes(interval * self._longest // 8 + 8)
        uint32_windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1)
        bit_pos = checkpoints.astype(np.int64)
        symbols = np.empty((interval, len(bit_pos)), np.uint32)
        for step in range(interval):
            pattern = uint32_windows[bit_pos >> 3] >> (
                32 - self._longest - (bit_pos & 7)
            ) & ((1 << self._longest) - 1)
            symbols[step] = symbol_table[pattern]
            bit_pos += length_table[pattern]
        return symbols.T.ravel()

    @cached_property
    def _encoding_table(self) -> np.ndarray:
        """Lookup table indexed by symbol, with the code in the high bits and its length in the low byte."""
        codes = lengths_to_offsets(self._patterns)[:-1].view(np.uint64) << (
            64 - self._longest
        )
        table = np.zeros(self._symbols.max() + 1, np.uint64)
        table[self._symbols] = codes | self._lengths.view(np.uint64)
        return table

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables that map each bit pattern to the symbol and length of the code it starts with."""
        symbols = self._symbols.astype(np.uint32)
        lengths = self._lengths.astype(np.uint8)
        return np.repeat(symbols, self._patterns), np.repeat(lengths, self._patterns)
