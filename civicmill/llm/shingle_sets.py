"""Shingle sets, prefix-filter signatures and exact Jaccard comparison for a small batch of texts."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from civicmill.llm.batches import (
    NON_SPACE,
    chain,
    expand_group_indices,
    lengths_to_offsets,
    mix_hashes,
    iter_text_slices,
)

_INT64_LIMIT = 1 << 63


class ShingleSets(NamedTuple):
    """The distinct shingles of each text, flattened in text order.

    ``keys`` are collision-free but valid only within this batch. ``hashes`` are consistent across batches.
    """

    sizes: np.ndarray
    keys: np.ndarray
    hashes: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


class Signatures(NamedTuple):
    """Signatures ordered by text index (``owners``).

    At the first signature two matching sets share, neither set's size exceeds the other's ``reaches`` bound.
    """

    owners: np.ndarray
    values: np.ndarray
    reaches: np.ndarray


def build_shingle_sets(column: pa.Array, shingle_words: int) -> ShingleSets:
    """Build the shingle sets for a non-empty array of texts.

    A text with fewer than ``shingle_words`` words has one shingle, and a text with no words has none.
    """
    [texts] = iter_text_slices(column, column.nbytes)
    texts = texts.lower()
    words = texts.words(NON_SPACE)
    counts = words.counts()
    set_ids, offsets = expand_group_indices(
        np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
    )
    starts = words.bounds[set_ids] + offsets
    ends = words.bounds[set_ids + 1]
    # Append a sentinel to both arrays, used to pad texts that are shorter than a shingle.
    word_ids = np.append(texts.word_ids(words) + 1, 0)
    word_hashes = np.append(texts.hashes(words.starts, words.ends), np.uint64(0))
    keys = word_ids[starts]
    hashes = word_hashes[starts]
    for step in range(1, shingle_words):
        positions = np.where(starts + step < ends, starts + step, -1)
        keys = _encode_pair(keys, word_ids[positions])
        hashes = chain(hashes, word_hashes[positions])
    dedup_keys = _encode_pair(set_ids, keys)
    order = np.argsort(dedup_keys)
    distinct = order[np.diff(dedup_keys[order], prepend=-1) != 0]
    return ShingleSets(
        np.bincount(set_ids[distinct], minlength=texts.size),
        keys[distinct],
        mix_hashes(hashes[distinct]),
    )


def max_missing_shingles(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum number of each set's shingles that can be missing from a matching set."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


def prefix_signatures(
    sets: ShingleSets, levels: np.ndarray, class_levels: np.ndarray, threshold: Fraction
) -> Signatures:
    """Generate signatures for each text such that any two matching sets share at least one.

    ``levels`` increase with shingle frequency, starting at 0 for shingles unique to one text. A shingle whose level
    exceeds n of the ``class_levels`` is in class n + 1. Sets with too many unique shingles to match get no signatures.

    The number of hash buckets grows with set size, in powers of two. Two sets are matched at the bucket count of
    the smaller one, so each set also gets signatures for the bucket counts of the smallest sets it could match.
    """
    set_ids, max_missing = sets.owners(), max_missing_shingles(sets.sizes, threshold)
    can_match = (
        np.bincount(set_ids[levels == 0], minlength=len(max_missing)) <= max_missing
    )
    order = np.flatnonzero(can_match[set_ids])
    order = order[np.lexsort([sets.hashes[order], levels[order], set_ids[order]])]
    set_ids, hashes, levels = set_ids[order], sets.hashes[order], levels[order]
    classes = 1 + np.searchsorted(class_levels, levels)

    chunks = [(set_ids[:0], hashes[:0], set_ids[:0])]

    def add_signatures(
        is_selected: np.ndarray, classes: np.ndarray, bucket_bits: int
    ) -> np.ndarray:
        indices = np.flatnonzero(is_selected[set_ids])
        last_idx, values, n_missing, too_short = _prefix_combinations(
            set_ids[indices],
            hashes[indices],
            classes[indices],
            bucket_bits,
            max_missing,
        )
        is_shared = levels[indices[last_idx]] > 0
        chunks.append(
            (
                set_ids[indices[last_idx[is_shared]]],
                values[is_shared],
                n_missing[is_shared],
            )
        )
        return is_selected & too_short

    min_bits, max_bits = (
        np.frexp(max_missing_shingles(sizes, threshold) + 1)[1] - 1
        for sizes in (sets.sizes - max_missing, sets.sizes)
    )
    too_short = [
        add_signatures((min_bits <= bits) & (bits <= max_bits), classes, bits)
        for bits in range(max_bits.max() + 1)
    ]
    # Two matching sets that are both too short for a full prefix may share no combination, so add single shingles.
    add_signatures(np.any(too_short, axis=0), np.ones_like(classes), 0)

    set_ids, values, n_missing = map(np.concatenate, zip(*chunks))
    order = np.lexsort([n_missing, values, set_ids])
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(set_ids[order]) != 0) | (np.diff(values[order]) != 0)
    set_ids, values, n_missing = (
        column[order[is_first]] for column in (set_ids, values, n_missing)
    )
    sizes, (numerator, denominator) = sets.sizes[set_ids], threshold.as_integer_ratio()
    return Signatures(
        set_ids,
        values.view(np.int64),
        (sizes - n_missing) * (numerator + denominator) // numerator - sizes,
    )


def find_spanning_edges(
    sets: ShingleSets, groups: np.ndarray, max_sizes: np.ndarray, threshold: Fraction
) -> list[tuple[int, int]]:
    """Return spanning forest edges between ``groups`` with matching sets, skipping already connected pairs."""
    sizes, groups, deltas, edges = (
        sets.sizes,
        groups.copy(),
        _DeltaEncodedSets(sets, threshold),
        [],
    )
    for set_id in range(len(sizes) - 1):
        is_candidate = (
            (groups != groups[set_id])
            & (sizes <= max_sizes[set_id])
            & (max_sizes >= sizes[set_id])
        )
        if not len(candidates := set_id + np.flatnonzero(is_candidate[set_id:])):
            continue
        if len(matched_groups := np.unique(groups[deltas.linked(set_id, candidates)])):
            edges += [(group, int(groups[set_id])) for group in matched_groups.tolist()]
            groups[np.isin(groups, matched_groups)] = groups[set_id]
    return edges


def count_linked_copies(
    sets: ShingleSets,
    copy_counts: np.ndarray,
    earlier_hubs: pa.ListArray,
    n_left: int,
    threshold: Fraction,
) -> np.ndarray:
    """Sum ``copy_counts`` over each set's matches, skipping pairs that share one of their ``earlier_hubs``.

    The first ``n_left`` sets are compared with the rest. If ``n_left`` is 0, all pairs are compared.
    """
    deltas = _DeltaEncodedSets(sets, threshold)
    counts = np.zeros(len(copy_counts), np.int64)
    hub_ids = np.unique_inverse(earlier_hubs.flatten().to_numpy()).inverse_indices
    hubs_by_set = _RaggedArray(earlier_hubs.value_lengths().to_numpy(), hub_ids)
    for set_id in range(n_left or len(copy_counts)):
        candidates = np.arange(n_left or set_id + 1, len(copy_counts))
        matches = deltas.linked(
            set_id, candidates[hubs_by_set.shared(set_id, candidates) == 0]
        )
        counts[set_id] += copy_counts[matches].sum()
        counts[matches] += copy_counts[set_id]
    return counts


class _RaggedArray:
    """Variable-length rows of distinct small integers, stored in a flat array."""

    def __init__(self, lengths: np.ndarray, items: np.ndarray) -> None:
        self.lengths = lengths
        self._firsts = lengths_to_offsets(lengths)
        self._items = items
        self._marked = np.full(items.max(initial=0) + 1, -1)

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the size of the intersection of ``row`` with each of ``other_rows``."""
        self._marked[self._items[self._firsts[row] : self._firsts[row + 1]]] = row
        other_idx, offsets = expand_group_indices(self.lengths[other_rows])
        is_shared = (
            self._marked[self._items[self._firsts[other_rows][other_idx] + offsets]]
            == row
        )
        return np.bincount(other_idx[is_shared], minlength=len(other_rows))


class _DeltaEncodedSets:
    """Sets stored as symmetric differences from the majority shingles, which is compact for near-duplicates."""

    def __init__(self, sets: ShingleSets, threshold: Fraction) -> None:
        self._sizes = sets.sizes
        self._threshold = threshold
        n_sets = len(sets.sizes)
        _, shingles, counts = np.unique(
            sets.keys, return_inverse=True, return_counts=True
        )
        majority = np.add.outer(
            np.arange(n_sets) * len(counts), np.flatnonzero(2 * counts > n_sets)
        ).ravel()
        set_ids, shingles = np.divmod(
            np.setxor1d(sets.owners() * len(counts) + shingles, majority, True),
            len(counts),
        )
        self._lists = _RaggedArray(np.bincount(set_ids, minlength=n_sets), shingles)

    def linked(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to set ``set_id`` meets the threshold."""
        lengths, (numerator, denominator) = (
            self._lists.lengths,
            self._threshold.as_integer_ratio(),
        )
        total_size = self._sizes[set_id] + self._sizes[candidates]
        diff_size = (
            lengths[set_id]
            + lengths[candidates]
            - 2 * self._lists.shared(set_id, candidates)
        )
        return candidates[
            denominator * (total_size - diff_size)
            >= numerator * (total_size + diff_size)
        ]


def _prefix_combinations(
    set_ids: np.ndarray,
    hashes: np.ndarray,
    classes: np.ndarray,
    bucket_bits: int,
    max_missing: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate all k-combinations of class-k shingles that share a bucket within their set's prefix.

    Another set that shares no combination has at most k - 1 of the shingles in each bucket, so every additional
    shingle there implies a missing one. The prefix is extended until that count exceeds ``max_missing``. Returns
    each combination's last shingle index, hash and preceding missing count, plus a mask of the sets that are too
    short for a full prefix.
    """
    buckets = _encode_pair(
        _encode_pair(set_ids, classes),
        (hashes & np.uint64((1 << bucket_bits) - 1)).view(np.int64),
    )
    bucket_order = np.argsort(buckets, kind="stable")
    positions = np.argsort(bucket_order)
    bucket_starts = np.searchsorted(buckets[bucket_order], buckets)
    eligible_idx = np.flatnonzero(positions - bucket_starts >= classes - 1)
    n_eligible = np.bincount(set_ids[eligible_idx], minlength=len(max_missing))
    _, n_missing = expand_group_indices(n_eligible)
    in_prefix = n_missing <= max_missing[set_ids[eligible_idx]]
    last_idx = eligible_idx[in_prefix]
    n_missing = n_missing[in_prefix]

    values = hashes[last_idx]
    min_positions = positions[last_idx]
    combinations = []
    for size in range(1, classes.max(initial=1) + 1):
        is_complete = classes[last_idx] == size
        combinations.append(
            (last_idx[is_complete], values[is_complete], n_missing[is_complete])
        )
        parent_idx, offsets = expand_group_indices(
            np.where(is_complete, 0, min_positions - bucket_starts[last_idx])
        )
        last_idx = last_idx[parent_idx]
        n_missing = n_missing[parent_idx]
        min_positions = bucket_starts[last_idx] + offsets
        values = chain(values[parent_idx], hashes[bucket_order[min_positions]])
    return *map(np.concatenate, zip(*combinations)), n_eligible <= max_missing


def _encode_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair of non-negative integers as a single integer, preserving lexicographic order."""
    if (int(first.max(initial=0)) + 1) * (
        int(second.max(initial=0)) + 1
    ) >= _INT64_LIMIT:
        first, second = (
            np.unique_inverse(values).inverse_indices for values in (first, second)
        )
    return first * (second.max(initial=0) + 1) + second
