"""Detect licence texts and notices in documents by matching templates on the Dice coefficient of word bigrams."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, coalesce, struct, when

from webtally.llm.arrays import (
    HashIndex,
    distinct,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from webtally.llm.documents import map_texts, with_struct_fields
from webtally.llm.licence_templates import (
    COPYLEFT,
    PERMISSIVE,
    RESTRICTED,
    TEMPLATES,
    LicenceTemplate,
)
from webtally.llm.shared import BroadcastResource
from webtally.llm.texts import ALPHANUMERIC, Texts, Words

MAX_TEMPLATE_BYTES = 32 << 20

# Maps synonyms and spelling variants found in notices to their canonical form.
_EQUIVALENTS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "available": "licensed",
    "v": "version",
    "a": "the",
}
# UTF-8 byte patterns for typographic spaces, dashes and quotes, and for Latin-1 symbols such as the copyright sign.
_WIDE_PUNCTUATION = (re.compile(rb"\xe2\x80[\x80-\xbf]"), b"   "), (
    re.compile(rb"\xc2[\xa0-\xbf]"),
    b"  ",
)

_MATCHES_TYPE = (
    "array<struct<licence string, terms string, dice double, start long, stop long>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_percent: int = 85,
) -> DataFrame:
    """Add each document's detected `licences` (best match first) and their strictest `terms`, without a shuffle.

    Case, punctuation, whitespace and a few synonyms are normalised. A passage of any length and position matches a
    template if the Dice coefficient of their bigram sets is at least `min_percent`. Each match has `licence`, `terms`,
    `dice`, and the byte offsets `start` and `stop`. Where matches overlap, the highest-scoring one is kept; ties are
    broken by longer template, then earlier position, then template order.

    Texts with no match, including null and empty texts, get no licences and null terms; long texts are scanned in
    full. Rows are processed independently, regardless of id. Empty input returns an empty result. Other columns pass
    through, unless an output column has the same name.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            "These templates are too large to broadcast; scan for them in several parts"
        )
    matcher = BroadcastResource(
        docs.sparkSession, TemplateMatcher, list(map(tuple, templates)), min_percent
    )
    matches = map_texts(lambda texts: matcher.value.scan(texts), _MATCHES_TYPE)
    terms_cols = [
        when(array_contains("licences.terms", kind), kind)
        for kind in (RESTRICTED, COPYLEFT, PERMISSIVE)
    ]
    return with_struct_fields(docs, struct(matches.alias("licences"))).withColumn(
        "terms", coalesce(*terms_cols)
    )


def normalised_words(texts: Texts) -> Words:
    """Tokenise texts into words, giving equivalent words the same hash and preserving byte offsets."""
    raw = texts.raw.lower()
    for pattern, spaces in _WIDE_PUNCTUATION:
        raw = pattern.sub(spaces, raw)
    words = Texts(raw, texts.offsets).words(ALPHANUMERIC)
    synonym_hashes = (
        Texts.of(pa.array(map(" ".join, _EQUIVALENTS.items()))).words().hashes
    )
    for variant, canonical in synonym_hashes.reshape(-1, 2):
        words.hashes[words.hashes == variant] = canonical
    return words


class _PassageMatch(NamedTuple):
    """A template match covering the bigrams from `start` (inclusive) to `stop` (exclusive)."""

    dice: float
    template: int
    start: int
    stop: int


class TemplateMatcher:
    """Matches texts against licence templates.

    With threshold t, a passage must share at least t / (2 - t) of a template's bigrams and have at most (2 - t) / t
    times as many. These size bounds prune nearly all templates for a text, and nearly all positions for the rest.
    """

    def __init__(self, templates: Sequence[LicenceTemplate], min_percent: int):
        self._templates = templates
        self._percent = min_percent
        words = normalised_words(
            Texts.of(pa.array([text for _, _, text in templates], pa.string()))
        )
        counts = np.maximum(words.lengths - 1, 0)
        bigrams = words.grams(2)[concat_ranges(words.offsets[:-1], counts)]
        template_ids = lengths_to_row_indices(counts)
        order = np.lexsort((template_ids, bigrams))
        order = order[run_start_mask(bigrams[order], template_ids[order])]
        self._bigrams = bigrams[order]
        self._template = template_ids[order]
        self._index = HashIndex(distinct(self._bigrams))
        self._sizes = np.bincount(self._template, minlength=len(templates))
        self._least_shared = -(-self._sizes * min_percent // (200 - min_percent))
        self._longest = counts * (200 - min_percent) // min_percent

    def scan(self, texts: Texts) -> pa.Array:
        """Return the list of licence matches for each text."""
        words = normalised_words(texts)
        bigrams = words.grams(2)
        matches = [[] for _ in range(len(texts))]
        for text_id, templates in self._candidates(words, bigrams):
            word_start, word_stop = words.offsets[text_id : text_id + 2]
            for dice, template_id, start, stop in self._best_passages(
                bigrams[word_start : word_stop - 1], templates
            ):
                licence, terms, _ = self._templates[template_id]
                span = {
                    "start": words.starts[word_start + start],
                    "stop": words.stops[word_start + stop],
                }
                span = {
                    name: int(position - texts.offsets[text_id])
                    for name, position in span.items()
                }
                matches[text_id].append(
                    {"licence": licence, "terms": terms, "dice": dice, **span}
                )
        return pa.array(matches)

    def _candidates(
        self, words: Words, bigrams: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return (text index, template indices) pairs for which the whole text meets the minimum bigram overlap."""
        positions, entries = self._index.find(bigrams)
        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        hits = distinct(
            (text_ids << 32 | entries)[positions + 1 < words.offsets[text_ids + 1]]
        )
        hashes = self._index.hashes[hits & 0xFFFFFFFF]
        left, right = (
            np.searchsorted(self._bigrams, hashes, side) for side in ("left", "right")
        )
        pair_keys = (
            np.repeat(hits >> 32, right - left) << 32
            | self._template[concat_ranges(left, right - left)]
        )
        pairs, overlaps = np.unique(pair_keys, return_counts=True)
        pairs = pairs[overlaps >= self._least_shared[pairs & 0xFFFFFFFF]]
        starts = np.flatnonzero(run_start_mask(pairs >> 32))
        return zip(pairs[starts] >> 32, np.split(pairs & 0xFFFFFFFF, starts[1:]))

    def _best_passages(
        self, bigrams: np.ndarray, templates: np.ndarray
    ) -> Iterator[_PassageMatch]:
        order = np.argsort(bigrams, kind="stable")
        prev_pos = np.empty(len(bigrams), np.int64)
        prev_pos[order] = np.where(
            run_start_mask(bigrams[order]), -1, np.roll(order, 1)
        )
        passages = [
            passage
            for template_id in templates
            for passage in self._passages(bigrams, prev_pos, template_id)
        ]
        passages.sort(
            key=lambda match: (
                -match.dice,
                -self._sizes[match.template],
                match.start,
                match.template,
            )
        )
        is_covered = np.zeros(len(bigrams), bool)
        for passage in passages:
            if not is_covered[passage.start : passage.stop].any():
                is_covered[passage.start : passage.stop] = True
                yield passage

    def _passages(
        self, bigrams: np.ndarray, prev_pos: np.ndarray, template_id: int
    ) -> Iterator[_PassageMatch]:
        """Yield the highest-scoring match, if any, at each start position, preferring the longest on ties.

        `prev_pos` holds the position of each bigram's previous occurrence, or -1 if there is none.
        """
        in_template = np.isin(bigrams, self._bigrams[self._template == template_id])
        hits = np.flatnonzero(in_template)
        max_length = self._longest[template_id]
        hits_in_window = np.searchsorted(hits, hits + max_length) - np.arange(len(hits))
        for start in hits[hits_in_window >= self._least_shared[template_id]].tolist():
            is_new = prev_pos[start : start + max_length] < start
            is_hit = in_template[start : start + max_length]
            overlaps = np.cumsum(is_new & is_hit)
            sizes = np.cumsum(is_new) + self._sizes[template_id]
            best = len(sizes) - 1 - int(np.argmax((is_hit * overlaps / sizes)[::-1]))
            if 200 * overlaps[best] >= self._percent * sizes[best]:
                yield _PassageMatch(
                    2 * overlaps[best] / sizes[best],
                    template_id,
                    start,
                    start + best + 1,
                )
