"""Brute-force reference implementations of the corpus operators. Documents are (id, text) pairs with unique ids."""

import re
from collections import Counter
from itertools import combinations

WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def spans(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]


def deduplicate_byte_windows(documents, window_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(documents):
        raw_bytes, removed_positions = (text or "").encode(), set()
        for start, window in enumerate(windows(raw_bytes, window_size)):
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        kept_bytes = bytes(
            value for pos, value in enumerate(raw_bytes) if pos not in removed_positions
        )
        result.append(
            (
                doc_id,
                len(raw_bytes),
                len(removed_positions),
                spans(removed_positions),
                kept_bytes,
            )
        )
    return result


def deduplicate_word_windows(documents, window_size: int) -> list[tuple]:
    words_by_doc = {
        doc_id: tuple(re.findall(WHITESPACE_WORD_PATTERN, text or ""))
        for doc_id, text in documents
    }
    window_counts = Counter(
        window
        for words in words_by_doc.values()
        for window in windows(words, window_size)
    )
    result = []
    for doc_id, words in words_by_doc.items():
        starts = [
            start
            for start, window in enumerate(windows(words, window_size))
            if window_counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        kept_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                spans(removed_positions),
                " ".join(kept_words),
            )
        )
    return result


def shingles(text: str | None, size: int) -> set[tuple]:
    words = tuple(re.findall(WHITESPACE_WORD_PATTERN, lower(text)))
    return set(windows(words, size)) or ({words} if words else set())


def find_similar_pairs(documents, shingle_size: int, min_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in documents}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n
        and 100 * n >= min_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def similarity_components(
    documents, shingle_size: int, min_percent: int
) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id, _ in documents}
    for a, b, _ in find_similar_pairs(documents, shingle_size, min_percent):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles(text, shingle_size)), min(components[doc_id]))
        for doc_id, text in documents
    ]


def compute_benchmark_overlap(
    documents, benchmark_items, window_size: int = 13
) -> list[tuple]:
    """Return (doc_id, word count, matched word count, sorted matching item ids) for each document."""
    item_ids_by_window = {}
    for item_id, text in benchmark_items:
        words = tuple(re.findall(ALPHANUMERIC_WORD_PATTERN, lower(text)))
        for window in windows(words, window_size) or ([words] if words else []):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    result = []
    for doc_id, text in documents:
        words, matched_positions, matched_ids = (
            tuple(re.findall(ALPHANUMERIC_WORD_PATTERN, lower(text))),
            set(),
            set(),
        )
        for length in {len(window) for window in item_ids_by_window}:
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(str(item) for item in matched_ids if item is not None),
            )
        )
    return result


def compute_text_statistics(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated trigrams."""
    words = tuple(re.findall(WHITESPACE_WORD_PATTERN, text or ""))
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(WHITESPACE_WORD_PATTERN, line)
    ]
    trigram_counts = Counter(windows(words, 3))
    starts = [
        start
        for start, window in enumerate(windows(words, 3))
        if trigram_counts[window] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
