"""Tokenize text with a `tokenizers` file, caching token ids per word to avoid repeated encoding."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from webtally.llm.arrays import distinct, lengths_to_offsets, concat_ranges
from webtally.llm.documents import chunk_batches
from webtally.llm.shared import BroadcastResource
from webtally.llm.texts import Texts, Words

# Token ids are stored and exchanged as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

# Per-worker cache limits for words and token ids (80 MB in total).
_WORD_SLOTS, _MAX_IDS = 1 << 21, 1 << 23
_WORDS_PER_CALL = 256
_BYTE_LEVEL_SPACE = "Ġ"

_VISIBLE_ASCII = np.array([0x21 <= byte <= 0x7E for byte in range(256)])
# In UTF-8, every non-ASCII whitespace character starts with the byte C2, E1, E2 or E3.
_BEGINS_NO_SPACE = _VISIBLE_ASCII | np.array(
    [byte > 0xC2 and not 0xE1 <= byte <= 0xE3 for byte in range(256)]
)
_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE = "It's  a\ttest.\n\nOf the 12 345 écoles, ΣΑΣ ,\nx \u0301x \xa0 y!\n  and \u2003 so on \r\n... 日本 語 "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`: identical ids, several times faster.

    Texts are split into words at boundaries that no token can span, and token ids are cached per word. Falls back
    to encoding whole texts if splitting changes the tokenizer's output for a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        # Direct-mapped cache of (word hash, prefix bytes, packed id span). A collision evicts the existing entry.
        self._slots = np.zeros((_WORD_SLOTS, 3), np.int64)
        self._ids = bytearray()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if len(self._ids) > TOKEN.itemsize * _MAX_IDS:
            self._slots[:], self._ids = 0, bytearray()
        boundaries = (
            _find_word_boundaries(texts)
            if self._cuts_are_safe
            else distinct(texts.offsets)
        )
        words = Words(
            texts,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, texts.offsets),
        )
        spans = self._look_up(words)
        lengths = spans & 0xFFFFFFFF
        ids = np.frombuffer(self._ids, TOKEN).take(concat_ranges(spans >> 32, lengths))
        return ids, np.diff(lengths_to_offsets(lengths)[words.offsets])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cuts_are_safe(self) -> bool:
        probe_text = _PROBE + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = Texts.of(pa.array([probe_text]))
        boundaries = _find_word_boundaries(probe)
        words = [word.decode() for word in probe.cut(boundaries[:-1], boundaries[1:])]
        return self._one_by_one([probe_text])[0] == self._one_by_one(words)[0]

    @cached_property
    def _word_marks(self) -> tuple[np.ndarray, bool]:
        """A mask of the token ids that mark word boundaries, and whether they mark word ends rather than starts."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            is_boundary[token_id] = (
                token.endswith(suffix)
                if suffix
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
        return is_boundary, bool(suffix)

    def _look_up(self, words: Words) -> np.ndarray:
        """Return each word's span in the id cache, packed as `offset << 32 | length`, encoding any cache misses."""
        hashes = words.hashes.view(np.int64)
        prefixes = words.leading(8).view(np.int64)
        slots = hashes & (_WORD_SLOTS - 1)
        cached_hashes, cached_prefixes, spans = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_hashes != hashes) | (cached_prefixes != prefixes)
        )
        _, first_indices, inverse_indices = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans[misses] = self._remember(
            [
                word.decode(errors="replace")
                for word in words.cut(unique_misses, unique_misses + 1)
            ]
        )[inverse_indices]
        self._slots[slots[unique_misses]] = np.column_stack(
            [hashes[unique_misses], prefixes[unique_misses], spans[unique_misses]]
        )
        return spans

    def _remember(self, words: list[str]) -> np.ndarray:
        spans = np.zeros(len(words), np.int64)
        can_concat = (
            np.array([word[0] == " " and word[1:].isalpha() for word in words], bool)
            & self._cuts_are_safe
        )
        for mask, tokenize in (
            (can_concat, self._in_one_text),
            (~can_concat, self._one_by_one),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                ids, lengths = tokenize(
                    [words[index] for index in batch_indices.tolist()]
                )
                spans[batch_indices] = (
                    len(self._ids) // TOKEN.itemsize + lengths_to_offsets(lengths)[:-1]
                ) << 32 | lengths
                self._ids += np.array(ids, TOKEN).tobytes()
        return spans

    def _one_by_one(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        ids_per_word = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        return list(chain.from_iterable(ids_per_word)), np.fromiter(
            map(len, ids_per_word), np.int64
        )

    def _in_one_text(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode space-prefixed alphabetic words as one concatenated string, which halves the cost.

        Falls back to encoding each word separately if the word boundaries cannot be recovered from the ids.
        """
        (ids, _), (is_boundary, marks_word_end) = (
            self._one_by_one(["".join(words)]),
            self._word_marks,
        )
        boundaries = np.flatnonzero(is_boundary[ids])
        if len(boundaries) != len(words):
            return self._one_by_one(words)
        return ids, (
            np.diff(boundaries, prepend=-1)
            if marks_word_end
            else np.diff(boundaries, append=len(ids))
        )


class BroadcastTokenizer:
    """Tokenizer for Spark tasks. The file, only a few megabytes, is read once on the driver and broadcast."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._encoder = BroadcastResource(
            spark, Encoder, Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk of rows with its token ids and per-text token counts, appending the end id to every text."""
        for batch in chunk_batches(batches):
            ids, lengths = self._encoder.value.encode(Texts.of(batch["text"]))
            yield batch, np.insert(ids, np.cumsum(lengths), self._end_id), lengths + 1


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets of text boundaries and of safe split points at spaces, newlines, commas and periods."""
    data = np.frombuffer(texts.raw + b"\0", np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    newlines = np.flatnonzero(data == ord("\n"))
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    newlines = newlines[_VISIBLE_ASCII[data[newlines - 1]]]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[spaces] = _BEGINS_NO_SPACE[data[spaces + 1]]
    is_boundary[punctuation] = _ASCII_LETTER[data[punctuation - 1]]
    is_boundary[newlines[_BEGINS_NO_SPACE[data[newlines + 1]]] + 1] = True
    is_boundary[newlines] = is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
