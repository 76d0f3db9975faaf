"""Co-locate all occurrences of a repeated passage in one task, without shuffling a row per position.

Both passage deduplicators look up a *probe*, a fixed-length substring, at every position of every text. A probe
is keyed by its *anchor*, the minimum hash of its short n-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Equal probes have equal anchors, and adjacent probes usually share an anchor, so they are shuffled as one *run*.
Frequent n-grams rank last (Jain et al., 2020); otherwise boilerplate would anchor all the unique text around it.

1. List all runs and count them by anchor. A run whose anchor occurs only once can't contain a duplicate.
2. Shuffle the text around each remaining run, its *excerpt*, by anchor.
3. In each task, pass the excerpts in bounded blocks to a `WindowMatcher`, which finds equal windows.

Hashes are only used for partitioning; matchers compare the actual text. An anchor with too much text for one block
is *hot*. Its excerpts are matched map-side, and only unresolved windows are shuffled, each keyed by its own hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, lit, pmod, struct

from webtally.llm.arrays import (
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)
from webtally.llm.count_sketch import cells, build_count_sketch
from webtally.llm.documents import KEY, document_key, chunk_batches, map_batches
from webtally.llm.texts import CHUNK_BYTES, Texts, Words
from webtally.operators.groups import lookup
from webtally.runtime import Workspace, materialize, shuffle_cleanup

# Longer runs, which only occur in periodic text, are split to keep excerpts small.
_MAX_RUN = 1024
# N-grams in this top fraction of sketch cells by count are treated as common. Affects performance, not results.
_COMMON_SHARE = 0.01

_RUNS = "id long, variant long, anchor long, start int, probes int, recurs boolean"
# `start` and `length` locate an excerpt in its document, and `lead` is the offset of its first probe. A row with
# null text is a known duplicate span. `key` is the anchor, or a negative hash for rows derived from hot anchors.
_EXCERPTS = "key long, id long, variant long, start int, length int, lead int, probes int, text binary"
_SPANS = "id long, variant long, start int, length int"
_ORDER = ("key", *KEY, "start", "lead")


@dataclass
class ExcerptBlock:
    """Excerpts concatenated in `units`, sorted by key and then by corpus position."""

    units: Texts | Words
    key: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    probes: np.ndarray


class WindowMatcher(Protocol):
    """Interface for finding duplicate windows. All lengths are in the matcher's units (bytes or words)."""

    window: int
    probe: int
    gram: int
    stride: int
    keeps_first: bool

    def units(self, texts: Texts) -> Texts | Words:
        """Convert the texts to sequences of units."""

    def earliest(self, block: ExcerptBlock) -> np.ndarray:
        """Map each block position to the start of an earlier identical window, or to itself if there is none."""


def find_repeated_spans(
    docs: DataFrame, matcher: WindowMatcher, hot_units: int
) -> DataFrame:
    """Return the `spans` (`start`, `stop`) of repeated windows per document `KEY`, unordered and possibly overlapping.

    Only probes at multiples of `matcher.stride` are indexed. An anchor is hot if its total excerpt length exceeds
    `hot_units`.
    """
    texts = docs.select(*document_key(), col("text").cast("string"))
    with Workspace(docs.sparkSession, "repeats") as workspace, shuffle_cleanup(
        docs.sparkSession
    ):
        counts = build_count_sketch(
            texts, lambda chunk: matcher.units(chunk).grams(matcher.gram)
        )
        is_common = docs.sparkSession.sparkContext.broadcast(
            counts > np.quantile(counts, 1 - _COMMON_SHARE)
        )
        with Workspace(docs.sparkSession, "runs") as runs_workspace:
            runs = runs_workspace.store(
                map_batches(texts, partial(_find_probe_runs, matcher, is_common), _RUNS)
            )
            candidate_runs = workspace.store(_shared_runs(runs, matcher, hot_units))
        # Sort deterministically so a retried task resolves the same hot windows as the failed attempt.
        candidate_docs = texts.join(candidate_runs, list(KEY)).sortWithinPartitions(
            *KEY
        )
        excerpts = map_batches(
            candidate_docs, partial(_extract_excerpts, matcher), _EXCERPTS
        )
        partitioned_excerpts = excerpts.repartition("key").sortWithinPartitions(*_ORDER)
        spans = map_batches(
            partitioned_excerpts, partial(_match_excerpts, matcher), _SPANS
        )
        span = struct("start", (col("start") + col("length")).alias("stop"))
        return materialize(spans.groupBy(*KEY).agg(collect_set(span).alias("spans")))


def _find_probe_runs(
    matcher: WindowMatcher, is_common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    grams_per_probe = matcher.probe - matcher.gram + 1
    for batch in chunk_batches(batches, CHUNK_BYTES // 4):
        units = matcher.units(Texts.of(batch["text"]))
        probe_counts = np.where(
            units.lengths < matcher.window, 0, units.lengths - matcher.probe + 1
        )
        if not probe_counts.any():
            continue
        gram_hashes = units.grams(matcher.gram)
        gram_hashes = np.where(
            is_common.value.take(cells(gram_hashes)),
            gram_hashes | 1 << 63,
            gram_hashes >> 1,
        )
        anchors = _sliding_minimum(gram_hashes, grams_per_probe)
        ends = units.offsets[:-1] + probe_counts
        is_boundary = np.append(run_start_mask(anchors), np.zeros(matcher.probe, bool))
        is_boundary[units.offsets] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(units.offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < ends[text_idx]
        text_idx, start, run_lengths = (
            text_idx[in_bounds],
            boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds],
        )

        # A run can only contain an internal duplicate if its anchor occurs in it at least twice.
        low_bits = np.pad(gram_hashes.astype(np.uint32), (0, grams_per_probe))
        hits = (
            sliding_window_view(low_bits, 2 * grams_per_probe - 1)[start]
            == anchors[start].astype(np.uint32)[:, None]
        )
        anchor_recurs = (run_lengths > grams_per_probe) | (
            np.count_nonzero(hits, axis=1) > 1
        )

        chunk_counts = -(-run_lengths // _MAX_RUN)
        run_idx, chunk_offsets = lengths_to_row_indices(
            chunk_counts
        ), _MAX_RUN * concat_ranges(0, chunk_counts)
        yield {
            **{name: batch[name].to_numpy()[text_idx[run_idx]] for name in KEY},
            "anchor": (anchors[start[run_idx]] >> 8).view(np.int64),
            "start": (start - units.offsets[text_idx])[run_idx] + chunk_offsets,
            "probes": np.minimum(run_lengths[run_idx] - chunk_offsets, _MAX_RUN),
            "recurs": anchor_recurs[run_idx],
        }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _shared_runs(runs: DataFrame, matcher: WindowMatcher, hot_units: int) -> DataFrame:
    """Collect each document's `runs` whose anchor occurs at least twice and has at least one indexed probe."""
    has_indexed_probe = pmod(-col("start"), lit(matcher.stride)) < col("probes")
    excerpt_length = col("probes") + (2 * matcher.window - matcher.probe - 1)
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum(col("recurs").cast("int") + 1).alias("sightings"),
        bool_or(has_indexed_probe).alias("indexed"),
        (F.sum(excerpt_length) > hot_units).alias("hot"),
    )
    shared_anchors = anchor_stats.filter("sightings > 1 AND indexed").select(
        "anchor", "hot"
    )
    candidate_runs = lookup(runs.drop("recurs"), shared_anchors, ["anchor"], "inner")
    return candidate_runs.groupBy(*KEY).agg(
        collect_set(struct("anchor", "start", "probes", "hot")).alias("runs")
    )


def _extract_excerpts(
    matcher: WindowMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in chunk_batches(batches, 4 * CHUNK_BYTES):
        units = matcher.units(Texts.of(batch["text"]))
        runs = batch["runs"].flatten()
        anchor, run_start, probes, hot = (
            runs.field(name).to_numpy(False)
            for name in ("anchor", "start", "probes", "hot")
        )
        text_idx = lengths_to_row_indices(batch["runs"].value_lengths().to_numpy())
        start = np.maximum(run_start - (matcher.window - matcher.probe), 0)
        length = (
            np.minimum(run_start + probes + matcher.window - 1, units.lengths[text_idx])
            - start
        )
        columns = {name: batch[name].to_numpy()[text_idx] for name in KEY}
        columns |= {
            "key": anchor,
            "start": start,
            "length": length,
            "lead": run_start - start,
            "probes": probes,
        }
        flat_start = units.offsets[text_idx] + start
        order = np.lexsort([columns[name] for name in reversed(_ORDER)])
        for is_hot in (False, True):
            selected_rows = order[hot[order] == is_hot]
            for chunk in slice_by_size(length[selected_rows], CHUNK_BYTES // 4):
                rows = selected_rows[chunk]
                excerpts = {name: column[rows] for name, column in columns.items()}
                excerpts["text"] = pa.array(
                    units.cut(flat_start[rows], flat_start[rows] + length[rows]),
                    pa.binary(),
                )
                yield from (
                    _split_hot_excerpts(matcher, pa.record_batch(excerpts))
                    if is_hot
                    else [excerpts]
                )


def _split_hot_excerpts(
    matcher: WindowMatcher, excerpts: pa.RecordBatch
) -> Iterator[dict]:
    """Yield the duplicate spans within these excerpts, then each distinct window as a separate excerpt."""
    matches = _Matches(matcher, excerpts)
    spans = matches.spans()
    zeros = np.zeros_like(spans["start"])
    partition_keys = _set_sign_bit(spans["id"] ^ spans["variant"])
    yield spans | {
        "key": partition_keys,
        "lead": zeros,
        "probes": zeros,
        "text": pa.nulls(len(zeros), pa.binary()),
    }

    positions = matches.windows[matches.is_first]
    yield matches.locate(matches.row[matches.is_first], positions) | {
        "key": _set_sign_bit(
            matches.units.grams(matcher.window)[positions].view(np.int64)
        ),
        "length": np.full(len(positions), matcher.window),
        "lead": np.zeros_like(positions),
        "probes": np.full(len(positions), matcher.window - matcher.probe + 1),
        "text": pa.array(
            matches.units.cut(positions, positions + matcher.window), pa.binary()
        ),
    }


def _set_sign_bit(hashes: np.ndarray) -> np.ndarray:
    return hashes | np.iinfo(np.int64).min


def _match_excerpts(
    matcher: WindowMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    carryover = []
    for batch in chunk_batches(batches):
        if batch["text"].null_count:
            yield batch.filter(batch["text"].is_null())
        rows = pa.concat_batches([*carryover, batch.filter(batch["text"].is_valid())])
        if not len(rows):
            continue
        is_new_key = run_start_mask(rows["key"].to_numpy())
        is_singleton = (
            is_new_key
            & np.append(is_new_key[1:], False)
            & (rows["length"].to_numpy() == matcher.window)
        )
        matches = _Matches(matcher, rows.filter(~is_singleton))
        yield matches.spans()
        # The last key may continue in the next batch. For an anchor, carry over all excerpts, as there are few.
        # For a window hash, one copy of each window is enough.
        keys = matches.excerpts["key"].to_numpy()
        keep_mask = keys >= 0
        keep_mask[matches.row[matches.is_first]] = True
        carryover = [matches.excerpts.filter(keep_mask & (keys == keys[-1]))]


class _Matches:
    """Match results for sorted excerpts: each window's position (`windows`), excerpt `row` and duplicate status."""

    def __init__(self, matcher: WindowMatcher, excerpts: pa.RecordBatch):
        # Deduplicate excerpts from duplicate input rows, which don't count as repeats in the corpus.
        self.excerpts = excerpts.filter(
            run_start_mask(*(excerpts[name].to_numpy() for name in _ORDER))
        )
        self.units = matcher.units(Texts.of(self.excerpts["text"]))
        self._window = matcher.window
        counts = self.units.lengths - matcher.window + 1
        self.row, self.windows = lengths_to_row_indices(counts), concat_ranges(
            self.units.offsets[:-1], counts
        )
        columns = [
            self.excerpts[name].to_numpy()
            for name in ("key", "start", "lead", "probes")
        ]
        earliest = matcher.earliest(ExcerptBlock(self.units, *columns))[self.windows]
        self.is_first = earliest == self.windows
        self._repeats = ~self.is_first
        if not matcher.keeps_first:
            self._repeats |= np.isin(
                self.windows, earliest[self._repeats], kind="table"
            )

    def spans(self) -> dict:
        """Merge consecutive repeated windows into spans."""
        positions = self.windows[self._repeats]
        row = self.row[self._repeats]
        is_span_start = run_start_mask(positions - np.arange(len(positions)), row)
        length = (
            positions[np.roll(is_span_start, -1)]
            - positions[is_span_start]
            + self._window
        )
        return self.locate(row[is_span_start], positions[is_span_start]) | {
            "length": length
        }

    def locate(self, row: np.ndarray, positions: np.ndarray) -> dict:
        """Map block positions to their document `KEY` and `start` offset within the document."""
        start = (
            self.excerpts["start"].to_numpy()[row] + positions - self.units.offsets[row]
        )
        return {name: self.excerpts[name].to_numpy()[row] for name in KEY} | {
            "start": start
        }
