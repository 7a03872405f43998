"""Suffix arrays, longest common prefix (LCP) arrays and maximal repeats for integer sequences."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, which holds each suffix's common prefix length with the next.

    The last symbol must be a unique sentinel. Prefix doubling re-sorts only the suffixes that are still tied (Larsson
    and Sadakane, 2007). The ranks from each pass are then used to compute the LCP values one bit at a time.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    unresolved = np.arange(size)
    rank = np.empty(size, np.int32)
    rank_history = []
    while len(unresolved):
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            unresolved * is_group_start[:-1]
        )
        unresolved = unresolved[~(is_group_start[:-1] & is_group_start[1:])]
        tied_suffixes = suffix_array[unresolved]
        keys = (
            rank[tied_suffixes].astype(np.int64) * size
            + rank[tied_suffixes + (1 << len(rank_history))]
        )
        rank_history.append(rank.copy())
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys = tied_suffixes[sort_order], keys[sort_order]

    lcp = np.zeros(max(size - 1, 0), np.int64)
    matching_pairs = np.flatnonzero(
        symbols[suffix_array[:-1]] == symbols[suffix_array[1:]]
    )
    left = suffix_array[matching_pairs]
    right = suffix_array[matching_pairs + 1]
    for bit, ranks in reversed(list(enumerate(rank_history))):
        step = (ranks[left] == ranks[right]) * (1 << bit)
        left, right = left + step, right + step
    lcp[matching_pairs] = left - suffix_array[matching_pairs]
    return suffix_array, lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each occurrence of a repeated substring that is not contained in a longer repeat.

    The larger of a suffix's two adjacent LCP values gives the longest repeat starting there, which is right-maximal.
    It is also left-maximal unless the repeat starting one position earlier is longer.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    padded_lcp = np.concatenate(([0], lcp, [0]))
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(padded_lcp[:-1], padded_lcp[1:])
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]
