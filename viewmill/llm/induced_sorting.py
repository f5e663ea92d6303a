"""Suffix array and permuted longest common prefix (LCP) array construction for one shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, DCC 2009), and LCPs are derived from the irreducible
values (Kärkkäinen, Manzini and Puglisi, CPM 2009). A text is a symbol array ending in a unique 0 sentinel.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from viewmill.llm.batches import positions_within_runs

_EMPTY_SLOT = -1
# Below this many suffixes, a vectorized step costs more than a plain loop.
_SCALAR_SCAN_THRESHOLD = 48
_COMPARISON_BATCH_SIZE = 2**21


def classify_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes the type of its end."""
    run_ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    symbols = text[run_ends]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(run_ends, prepend=-1)
    )


def _induce_sort(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Fill the empty slots in one scan, placing each suffix's predecessor at the head of its bucket.

    ``predecessor_buckets`` is 0 where the predecessor is not of the type being induced. Everything up
    to the first empty slot is already in final order, so that range is processed as one batch.
    """
    pos, lookahead = 0, 1024
    while pos < len(slots):
        window = slots[pos : pos + lookahead]
        ready = window[: (window == _EMPTY_SLOT).argmax() or len(window)]
        if len(ready) < _SCALAR_SCAN_THRESHOLD:
            pos = _induce_sort_scalar(
                slots.data, heads.data, predecessor_buckets.data, pos
            )
            continue
        pos = pos + len(ready)
        lookahead = min(1024 + 2 * len(ready), 2**15)
        buckets = predecessor_buckets.take(ready)
        indices = buckets.nonzero()[0]
        sort_keys = buckets.take(indices).astype(np.int64) << 16 | indices
        sort_keys.sort()
        buckets = sort_keys >> 16
        order = np.arange(len(sort_keys))
        run_starts = order.copy()
        run_starts[1:] *= buckets[1:] != buckets[:-1]
        target_slots = heads.take(buckets) + order - np.maximum.accumulate(run_starts)
        slots[target_slots] = ready.take(sort_keys & 0xFFFF) - 1
        np.maximum.at(heads, buckets, target_slots + 1)


def _induce_sort_scalar(
    slots: memoryview, heads: memoryview, predecessor_buckets: memoryview, start: int
) -> int:
    end = min(start + _SCALAR_SCAN_THRESHOLD, len(slots))
    for pos in range(start, end):
        if bucket := predecessor_buckets[slots[pos]]:
            slots[heads[bucket]] = slots[pos] - 1
            heads[bucket] += 1
    return end


class _SuffixBuckets:
    """A text's suffixes bucketed by first symbol and type, with the two induced sorting passes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self.text = text
        sizes = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        self.larger_sizes = sizes[0::2]
        self.smaller_sizes = sizes[1::2]
        self.holds_larger = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        self.smaller_before = np.roll(text * is_s_type, 1)
        self.larger_before = np.roll(text * ~is_s_type, 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the leftmost S-type (LMS) positions, which must be in bucket order."""
        symbols = self.text.take(lms_positions)
        sizes = self.larger_sizes + np.bincount(
            symbols, minlength=len(self.larger_sizes)
        )
        lms_slots = np.cumsum(self.larger_sizes).take(symbols) + np.arange(
            len(lms_positions)
        )
        forward = np.full(sizes.sum(), _EMPTY_SLOT, np.int32)
        forward[lms_slots] = lms_positions
        _induce_sort(forward, np.cumsum(sizes) - sizes, self.larger_before)

        backward = np.full(len(self.text), _EMPTY_SLOT, np.int32)
        backward[np.flatnonzero(self.holds_larger[::-1])] = np.delete(
            forward, lms_slots
        )[::-1]
        backward[-1] = len(self.text) - 1
        _induce_sort(
            backward,
            len(self.text) - np.cumsum(self.larger_sizes + self.smaller_sizes),
            self.smaller_before,
        )
        return backward[::-1]


def _names(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the dense rank of each sorted substring. Equal substrings share a rank."""
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[same_length]
    offsets = np.repeat(starts[same_length], sizes) + positions_within_runs(sizes)
    differs = text.take(offsets) != text.take(
        offsets + np.repeat(starts[same_length + 1] - starts[same_length], sizes)
    )
    is_new = np.ones(len(starts), bool)
    is_new[same_length + 1] = (
        np.diff(np.cumsum(differs, dtype=np.int32)[np.cumsum(sizes) - 1], prepend=0) > 0
    )
    return np.cumsum(is_new, dtype=np.int32) - 1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = classify_s_type_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    buckets = _SuffixBuckets(text, is_s_type)

    # One round of induction sorts the LMS substrings, whatever their initial order within each bucket.
    lms_index = np.full(len(text), _EMPTY_SLOT, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    order = lms_index.take(
        buckets.induce(
            np.sort(text[lms_positions].astype(np.int64) << 32 | lms_positions)
            & 0xFFFFFFFF
        )
    )
    order = order.compress(order != _EMPTY_SLOT)
    ranks = _names(
        text,
        lms_positions[order],
        np.diff(lms_positions, append=lms_positions[-1])[order] + 1,
    )
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty_like(ranks)
        reduced[order] = ranks
        order = build_suffix_array(reduced)
    return buckets.induce(lms_positions[order])


def _compute_lcp_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing progressively wider windows."""
    padded = np.append(text, np.zeros(len(text) + 16, text.dtype))
    lengths = np.zeros(len(left), np.int64)
    active, stride = np.arange(len(left)), 16
    while len(active):
        windows = sliding_window_view(padded, stride)
        differs = windows[left] != windows[right]
        first_mismatch = differs.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~differs[:, 0]
        lengths[active] += np.where(all_equal, stride, first_mismatch)
        active = active[all_equal]
        left = left[all_equal] + stride
        right = right[all_equal] + stride
        stride = min(
            2 * stride, _COMPARISON_BATCH_SIZE // max(len(active), 1), len(text)
        )
    return lengths


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length of its suffix and the previous suffix in sorted order.

    If the same symbol precedes both suffixes, the LCP is one less than at the previous text position,
    so only the remaining (irreducible) positions are compared.
    """
    bwt = np.roll(text, 1).take(suffix_array)
    irreducible = np.flatnonzero(bwt[1:] != bwt[:-1])
    ends = np.zeros(len(text), np.int32)
    ends[-1] = len(text) - 1
    for ranks in np.array_split(
        irreducible, 1 + 32 * len(irreducible) // _COMPARISON_BATCH_SIZE
    ):
        starts = suffix_array[ranks + 1]
        ends[starts] = starts + _compute_lcp_lengths(text, starts, suffix_array[ranks])
    return np.maximum.accumulate(ends) - np.arange(len(text), dtype=np.int32)
