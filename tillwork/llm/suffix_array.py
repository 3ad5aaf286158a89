"""Suffix array and permuted LCP (longest common prefix) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). The LCP computation follows Kärkkäinen,
Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from tillwork.llm.arrays import sliding_uint64_view, lengths_to_offsets, concat_ranges

_PENDING = -1

# Below this many ready slots, vectorization is not worth its fixed overhead.
_SHORT_BLOCK = 48


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    np.add(data, 1, out=symbols[:-1], dtype=np.int32)
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same byte, the length is that of the previous position
    minus one. Only the remaining (irreducible) positions require a text comparison.
    """
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[suffix_array[1:]] = suffix_array[:-1]
    preceding_byte = np.concatenate(([-1], data), dtype=np.int16)
    irreducible = np.flatnonzero(preceding_byte[:-1] != preceding_byte[previous])
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique zero sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(symbols, is_s_type)

    partial_order = sorter.induce(
        lms_positions[_stable_argsort(symbols[lms_positions])]
    )
    sorted_lms = partial_order[is_lms[partial_order]]
    ranks = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return sorter.induce(sorted_lms)


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). The last suffix is S-type."""
    deltas = np.diff(symbols, append=np.int32(1))
    run_ends = np.flatnonzero(deltas)
    return np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Rank the LMS (leftmost S-type) substrings, given their sorted order in ``sorted_lms``."""
    lms_indices = np.empty(len(symbols), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1

    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    is_new_rank = np.ones(len(sorted_lms), bool)
    if len(same_length):
        widths = lengths[same_length]
        left = concat_ranges(sorted_lms[same_length], widths)
        right = left + np.repeat(
            sorted_lms[same_length + 1] - sorted_lms[same_length], widths
        )
        unequal = symbols[left] != symbols[right]
        is_new_rank[same_length + 1] = np.logical_or.reduceat(
            unequal, lengths_to_offsets(widths)[:-1]
        )
    ranks = np.empty(len(sorted_lms), np.int32)
    ranks[lms_indices] = np.cumsum(is_new_rank) - 1
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        self._symbols = symbols
        bucket_sizes = np.bincount(symbols)
        s_type_counts = np.bincount(symbols[is_s_type], minlength=len(bucket_sizes))
        self._bounds = lengths_to_offsets(bucket_sizes)
        type_counts = np.column_stack(
            (bucket_sizes - s_type_counts, s_type_counts)
        ).ravel()
        self._small_slots = np.repeat(
            np.tile([False, True], len(bucket_sizes)), type_counts
        )
        self._large_before = np.concatenate(
            ([-1], np.where(is_s_type, -1, symbols)), dtype=np.int32
        )
        self._small_before = np.concatenate(
            ([-1], np.where(is_s_type, symbols, -1)), dtype=np.int32
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Place sorted LMS suffixes at bucket tails, then induce L-type and S-type suffixes."""
        size = len(self._symbols)
        buckets = self._symbols[sorted_lms]
        lms_ends = np.cumsum(np.bincount(buckets, minlength=len(self._bounds) - 1))
        # Slots that the forward pass never fills hold suffix 0, which has no preceding suffix.
        order = np.where(self._small_slots, np.int32(0), np.int32(_PENDING))
        order[(self._bounds[1:] - lms_ends)[buckets] + np.arange(len(sorted_lms))] = (
            sorted_lms
        )
        _induce_pass(order, self._bounds[:-1].copy(), self._large_before)

        order = np.where(self._small_slots, np.int32(_PENDING), order)[::-1].copy()
        order[-1] = size - 1
        _induce_pass(order, size - self._bounds[1:], self._small_before)
        return order[::-1]


def _induce_pass(
    order: np.ndarray, heads: np.ndarray, preceding_bucket: np.ndarray
) -> None:
    """Scan ``order`` and append each entry's preceding suffix to its bucket, if it has one.

    All slots before the first pending one are final, so they are processed as one block.
    """
    slots = memoryview(order)
    next_free = memoryview(heads)
    buckets = memoryview(preceding_bucket)
    position, window_size = 0, 1024
    while position < len(order):
        window = order[position : position + window_size]
        min_index = int(window.argmin())
        block_size = min_index if window[min_index] == _PENDING else len(window)
        if block_size < _SHORT_BLOCK:
            block_size = 2 * _SHORT_BLOCK
            for suffix in slots[position : position + block_size]:
                if (bucket := buckets[suffix]) >= 0:
                    slots[next_free[bucket]] = suffix - 1
                    next_free[bucket] += 1
        else:
            targets = preceding_bucket.take(window[:block_size])
            active = (targets >= 0).nonzero()[0]
            if len(active):
                _append_to_buckets(
                    order, heads, targets.take(active), window.take(active) - 1
                )
        position += block_size
        window_size = min(4 * block_size + 256, 1 << 16)


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append suffixes to their buckets, preserving their order within each bucket."""
    by_bucket = _stable_argsort(buckets)
    buckets = buckets.take(by_bucket).astype(np.intp)
    slots = (
        heads.take(buckets) + np.arange(len(buckets)) - buckets.searchsorted(buckets)
    )
    order[slots] = suffixes.take(by_bucket)
    np.add.at(heads, buckets, 1)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    packed_keys = (values.astype(np.int64) << 32) | np.arange(len(values))
    packed_keys.sort()
    return packed_keys & 0xFFFFFFFF


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing blocks that double from eight bytes."""
    words = np.ascontiguousarray(sliding_uint64_view(data))
    max_lengths = len(data) - np.maximum(left, right)
    lengths = max_lengths.copy()
    active_pairs = np.arange(len(left))
    bytes_compared = 0
    while len(active_pairs):
        offsets = np.arange(bytes_compared, 2 * bytes_compared + 8, 8)
        difference = words.take(left[active_pairs, None] + offsets, mode="clip")
        difference ^= words.take(right[active_pairs, None] + offsets, mode="clip")
        first_mismatch = (difference != 0).argmax(axis=1)
        diff_bits = difference[np.arange(len(first_mismatch)), first_mismatch]
        has_mismatch = diff_bits != 0
        equal_bytes = (
            offsets[first_mismatch]
            + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        )
        lengths[active_pairs[has_mismatch]] = equal_bytes[has_mismatch]
        bytes_compared = 2 * bytes_compared + 8
        active_pairs = active_pairs[
            ~has_mismatch & (max_lengths[active_pairs] > bytes_compared)
        ]
    return np.minimum(lengths, max_lengths)
