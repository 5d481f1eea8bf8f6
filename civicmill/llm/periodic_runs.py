"""Detect and collapse periodic runs of words, such as repetition loops in generated text or scraped menus.

A run spans at least two periods, so every word in it occurs at least twice. A segment of text can therefore be split
at any word that occurs only once in it, which makes more words unique in the resulting segments. Splitting repeats
until no segment changes, which eliminates ordinary prose. Only the remaining segments are scanned, at each lag.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.llm.batches import (
    NON_SPACE,
    Texts,
    WordSpans,
    bounded_ranges,
    expand_group_indices,
    lengths_to_offsets,
    make_text_udf,
)
from civicmill.llm.rows import unwrap_row, wrap_row

MIN_RUN_WORDS = 12

_RUN_FIELDS = ["start", "length", "period"]
_FINDINGS_DDL = """struct<
    runs: array<struct<start: bigint, length: bigint, period: bigint>>, n_dropped: bigint, collapsed: string>"""
_VECTORIZED_LEVELS = 8
_PROBE_BATCH_SIZE = 1 << 19


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add each text's periodic ``runs``, the ``collapsed`` text, and the number of words removed (``n_dropped``).

    Words are split on ASCII whitespace, compared exactly, and indexed from 0. A run is a maximal span of ``length``
    words from ``start`` that contains its smallest ``period`` at least twice and has at least ``min_words`` words.
    Runs may overlap and nest; they are sorted by start, then period.

    Collapsing removes every word after a run's first period, along with the preceding whitespace. A null or empty text
    has no runs and is unchanged. Texts are not truncated, and n words take about n (log n)^2 steps in the worst case.
    Rows are independent, so there is no shuffle, duplicate rows are preserved, and empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")

    def process_batch(texts: Texts) -> pa.Array:
        words = texts.words(NON_SPACE)
        ids = texts.word_ids(words)
        starts, lengths, periods = scan_lags(
            ids, *stable_segments(ids, words.bounds, min_words), min_words
        )
        run_offsets = np.searchsorted(starts, words.bounds)
        local_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
        runs = pa.ListArray.from_arrays(
            run_offsets,
            pa.StructArray.from_arrays([local_starts, lengths, periods], _RUN_FIELDS),
        )
        drop_mask = _coverage_mask(starts + periods, starts + lengths, len(ids))
        columns = [
            runs,
            np.diff(lengths_to_offsets(drop_mask)[words.bounds]),
            _remove_words(texts, words, drop_mask),
        ]
        return pa.StructArray.from_arrays(columns, ["runs", "n_dropped", "collapsed"])

    df = wrap_row(
        docs,
        text=F.col(text_col),
        found=make_text_udf(process_batch, _FINDINGS_DDL)(text_col),
    )
    collapsed = F.coalesce("found.collapsed", "text").alias("collapsed")
    return unwrap_row(
        df.select("row", "found.runs", "found.n_dropped", collapsed),
        "runs",
        "n_dropped",
        "collapsed",
    )


def stable_segments(
    ids: np.ndarray, bounds: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal segments of at least ``min_words`` words in which every word repeats.

    The first recursion levels are vectorized across all segments of all texts delimited by ``bounds``.
    """
    prev_pos, next_pos = _find_adjacent_occurrences(ids)
    starts, ends, stable = bounds[:-1], bounds[1:], []
    for _ in range(_VECTORIZED_LEVELS):
        long_enough = ends - starts >= min_words
        starts = starts[long_enough]
        ends = ends[long_enough]
        segment_idx, local_idx = expand_group_indices(ends - starts)
        positions = starts[segment_idx] + local_idx
        is_unique = (prev_pos[positions] < starts[segment_idx]) & (
            next_pos[positions] >= ends[segment_idx]
        )
        needs_split = np.bincount(segment_idx[is_unique], minlength=len(starts)) > 0
        split_points = positions[is_unique]
        stable += zip(starts[~needs_split].tolist(), ends[~needs_split].tolist())
        starts = np.sort(np.r_[starts[needs_split], split_points + 1])
        ends = np.sort(np.r_[ends[needs_split], split_points])
    stable += _split_bidirectionally(
        list(zip(starts.tolist(), ends.tolist())), prev_pos, next_pos, min_words
    )
    return tuple(np.array(sorted(stable), np.int64).reshape(-1, 2).T)


def scan_lags(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the starts, lengths and periods of all runs in the segments, sorted by start, then period.

    At a lag equal to its period, a run appears as a streak of positions where ``ids[i] == ids[i + lag]``, with a known
    minimum length. Probing with that length as the stride hits every streak, which is then extended in both directions.
    """
    # Concatenate the segments, delimited by unique sentinel values.
    sentinel_pos = lengths_to_offsets(ends - starts + 1)
    segment_idx, local_idx = expand_group_indices(ends - starts)
    flat_ids = -1 - np.arange(sentinel_pos[-1] + 1)
    flat_ids[sentinel_pos[segment_idx] + 1 + local_idx] = ids[
        starts[segment_idx] + local_idx
    ]
    phrase_index = _PhraseIndex(flat_ids)

    segment_idx, lags = expand_group_indices((ends - starts) // 2)
    lags += 1
    min_lengths = np.maximum(min_words - lags, lags)
    n_probes = ((ends - starts)[segment_idx] - lags) // min_lengths
    run_batches = [np.empty((3, 0), np.int64)]
    for batch_start, batch_end in bounded_ranges(
        lengths_to_offsets(n_probes), _PROBE_BATCH_SIZE
    ):
        scan_idx, local_idx = expand_group_indices(n_probes[batch_start:batch_end])
        scan_idx += batch_start
        positions = (
            sentinel_pos[segment_idx[scan_idx]]
            + (local_idx + 1) * min_lengths[scan_idx]
        )
        is_match = flat_ids[positions] == flat_ids[positions + lags[scan_idx]]
        scan_idx = scan_idx[is_match]
        positions = positions[is_match]
        streak_starts = phrase_index.streak_start(positions, lags[scan_idx])
        is_first_probe = positions - streak_starts < min_lengths[scan_idx]
        scan_idx = scan_idx[is_first_probe]
        streak_starts = streak_starts[is_first_probe]
        lengths = phrase_index.streak_end(streak_starts, lags[scan_idx]) - streak_starts
        run_starts = (
            streak_starts
            - 1
            - sentinel_pos[segment_idx[scan_idx]]
            + starts[segment_idx[scan_idx]]
        )
        run_batches.append(
            np.stack([run_starts, lengths + lags[scan_idx], lags[scan_idx]])[
                :, lengths >= min_lengths[scan_idx]
            ]
        )

    # Deduplicate runs found again at multiples of their period. For equal starts, the longer run has the longer period.
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


class _PhraseIndex:
    """Prefix-doubling index that ranks all phrases of 1, 2, 4, ... words, to extend any streak in O(log n) steps."""

    def __init__(self, words: np.ndarray) -> None:
        self._levels, keys, width = [], words, 1
        while len((unique := np.unique_inverse(keys)).values) < len(words):
            ranks = unique.inverse_indices
            self._levels.insert(0, (width, ranks.astype(np.int32)))
            keys = ranks * len(words) + ranks.take(
                np.arange(len(words)) + width, mode="clip"
            )
            width *= 2

    def streak_start(self, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        for width, ranks in self._levels:
            candidates = np.maximum(positions - width, 0)
            positions = np.where(
                ranks[candidates] == ranks[candidates + lags], candidates, positions
            )
        return positions

    def streak_end(self, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        for width, ranks in self._levels:
            positions = positions + width * (
                ranks[positions] == ranks[positions + lags]
            )
        return positions


def _find_adjacent_occurrences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of each word's previous and next occurrence, or -1 and ``len(ids)`` if there is none."""
    sorted_ids, positions = np.divmod(
        np.sort(ids * len(ids) + np.arange(len(ids))), len(ids)
    )
    repeats = np.flatnonzero(sorted_ids[1:] == sorted_ids[:-1])
    prev_pos = np.full(len(ids), -1)
    next_pos = np.full(len(ids), len(ids))
    prev_pos[positions[repeats + 1]], next_pos[positions[repeats]] = (
        positions[repeats],
        positions[repeats + 1],
    )
    return prev_pos, next_pos


def _split_bidirectionally(
    pending: list[tuple[int, int]],
    prev_pos: np.ndarray,
    next_pos: np.ndarray,
    min_words: int,
) -> Iterator[tuple[int, int]]:
    """Split ``pending`` segments until stable. Searching from both ends makes each split linear in its smaller part."""
    while pending:
        start, end = pending.pop()
        if end - start < min_words:
            continue
        search_order = (
            pos
            for step in range((end - start + 1) // 2)
            for pos in (start + step, end - 1 - step)
        )
        split_point = next(
            (
                pos
                for pos in search_order
                if prev_pos[pos] < start and next_pos[pos] >= end
            ),
            None,
        )
        if split_point is None:
            yield start, end
        else:
            pending += [(start, split_point), (split_point + 1, end)]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _remove_words(texts: Texts, words: WordSpans, drop_mask: np.ndarray) -> pa.Array:
    """Remove the masked words, returning null for unchanged texts. Assumes a text's first word is never masked."""
    boundaries = np.flatnonzero(np.diff(drop_mask, prepend=False, append=False)) - 1
    split_points = words.ends[boundaries].tolist()
    split_offsets = np.searchsorted(boundaries, words.bounds)
    collapsed = [None] * texts.size
    for i in np.flatnonzero(np.diff(split_offsets)).tolist():
        keep_bounds = [
            texts.offsets[i],
            *split_points[split_offsets[i] : split_offsets[i + 1]],
            texts.offsets[i + 1],
        ]
        collapsed[i] = b"".join(
            texts.data[start:end]
            for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
        )
    return pa.array(collapsed, pa.binary()).view(pa.string())
