"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) construction for a single shard.

SA-IS follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009); PLCP follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009). A text is an integer array terminated by a unique 0 sentinel.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Eight comparison results fill a 64-bit word, whose trailing zeros give the common prefix length.
ROW_SYMBOLS = 8


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the text's suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_s_type(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    induced_sort = _make_induced_sorter(text, is_s_type)
    order = induced_sort(lms_positions[_stable_argsort(text[lms_positions])])
    sorted_lms = order.compress(is_lms[order])
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[build_suffix_array(ranks)]
    return induced_sort(sorted_lms)


def build_plcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in the suffix array.

    If both suffixes are preceded by the same symbol, the value is reducible:
    ``plcp[i] = plcp[i - 1] - 1``. Only irreducible values are computed by direct comparison.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    irreducible = np.flatnonzero((np.roll(text, 1) != text[predecessors - 1])[:-1])
    ends = np.zeros_like(order)
    ends[-1] = len(text) - 1
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text) - irreducible
    )
    return np.maximum.accumulate(ends) - np.arange(len(text), dtype=order.dtype)


def _classify_s_type(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose next distinct symbol is larger, plus the sentinel."""
    run_ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    symbols = text[run_ends]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(run_ends, prepend=-1)
    )


def _make_induced_sorter(
    text: np.ndarray, is_s_type: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sorts all suffixes given ordered leftmost S-type (LMS) suffixes.

    A forward scan induces L-type suffixes from LMS, then a backward scan induces S-type from L-type.
    """
    is_inducible_s = np.append(is_s_type[:-1], False)
    l_scan = _InductionScan(text, ~is_s_type)
    s_scan = _InductionScan(text.max() - text, is_inducible_s)

    def induced_sort(lms_positions: np.ndarray) -> np.ndarray:
        entries = l_scan(lms_positions)
        return s_scan(entries.compress(~is_inducible_s.take(entries))[::-1])[::-1]

    return induced_sort


class _InductionScan:
    """A bucket scan that, for each suffix ``i``, puts ``i - 1`` at its bucket's head if inducible.

    Seeds are placed after the slots reserved for induced suffixes in each bucket. Entries before
    the first empty slot are independent of each other, so they are processed as one batch.
    """

    def __init__(self, buckets: np.ndarray, is_inducible: np.ndarray) -> None:
        self._buckets = buckets
        n_buckets = buckets.max() + 1
        # Target buckets are 1-based, and 0 means none. NumPy sorts 16-bit integers in linear time.
        self._targets = np.zeros(len(buckets) + 1, np.min_scalar_type(n_buckets))
        self._targets[1:] = (buckets + 1) * is_inducible
        self._n_open = np.bincount(self._targets, minlength=n_buckets + 1)[1:]

    def __call__(self, seeds: np.ndarray) -> np.ndarray:
        seed_buckets = self._buckets.take(seeds)
        sizes = self._n_open + np.bincount(seed_buckets, minlength=len(self._n_open))
        heads = np.concatenate([[0], np.cumsum(sizes) - sizes])
        slots = np.empty(sizes.sum(), np.intp)
        occupied = bytearray(int(sizes.sum()) + 1)
        is_filled = np.frombuffer(occupied, bool)
        indices = np.arange(len(slots))
        positions = indices[: len(seeds)] + np.cumsum(self._n_open).take(seed_buckets)
        slots[positions], is_filled[positions] = seeds, True

        start = 0
        while start < len(slots):
            end = occupied.find(0, start)
            entries, start = slots[start:end], end
            targets = self._targets.take(entries)
            order = _stable_argsort(targets)[len(targets) - np.count_nonzero(targets) :]
            targets = targets.take(order).astype(np.intp)
            offsets = indices[: len(order)]
            positions = np.maximum.accumulate(heads.take(targets) - offsets) + offsets
            slots[positions], is_filled[positions] = entries.take(order) - 1, True
            heads[targets] = positions + 1
        return slots


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    if keys.itemsize <= 2:
        return keys.argsort(kind="stable")
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    lcp_lengths = _common_prefix_lengths(
        text, sorted_lms[1:], sorted_lms[:-1], lengths[1:]
    )
    is_new_rank = (lengths[1:] != lengths[:-1]) | (lcp_lengths < lengths[1:])
    by_position[sorted_lms] = np.concatenate([[0], np.cumsum(is_new_rank)])
    return by_position[lms_positions]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at ``max_lengths``."""
    lengths = np.zeros(len(left), np.intp)
    active_pairs = np.arange(len(left))
    # Each iteration compares one window of symbols for the pairs that still match.
    windows = sliding_window_view(np.pad(text, (0, ROW_SYMBOLS)), ROW_SYMBOLS)
    for offset in range(0, len(text), ROW_SYMBOLS):
        is_mismatch = (
            windows[left[active_pairs] + offset]
            != windows[right[active_pairs] + offset]
        )
        flags = is_mismatch.view("<u8").ravel()
        lengths[active_pairs] = offset + (
            np.bitwise_count(~flags & (flags - 1)) >> 3
        ).astype(np.intp)
        active_pairs = active_pairs.compress(
            (flags == 0) & (max_lengths[active_pairs] > offset + ROW_SYMBOLS)
        )
        if not len(active_pairs):
            break
    return np.minimum(lengths, max_lengths)
