"""Suffix array construction within a single task, using two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than their successor) are sorted directly. Every other suffix
is one byte followed by a smaller suffix, so its position is induced by scanning buckets in order.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The terminator's first suffix is S-type, so every induction chain ends there.
TERMINATOR = b"\x00\x01"

_PAIR_BATCH_SIZE = 2048


def sort_suffixes(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the distinct positions in ``starts`` by the first ``depth`` bytes of their suffixes."""
    data = np.frombuffer(text + TERMINATOR + bytes(depth), np.uint8)
    is_requested = np.zeros(len(text) + 1, bool)
    is_requested[starts] = True
    is_s_type = _is_smaller_than_successor(data[: len(text) + 2])
    needs_sort = is_requested.copy()
    needs_sort[1:] = (
        _last_true_positions(is_requested)[1:] > _last_true_positions(is_s_type)[:-1]
    )

    s_suffixes = np.flatnonzero(needs_sort & is_s_type)
    prefixes = sliding_window_view(data, depth)[s_suffixes]
    s_suffixes = s_suffixes[
        np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    ]
    suffix_array = _induced_sort(data, s_suffixes, needs_sort & ~is_s_type)
    return suffix_array[is_requested[suffix_array]]


def adjacent_common_prefixes(
    text: bytes, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at ``depth``."""
    prefixes = sliding_window_view(np.frombuffer(text, np.uint8), depth)
    lcp = np.empty(max(len(suffix_array) - 1, 0), np.int32)
    for offset in range(0, len(lcp), _PAIR_BATCH_SIZE):
        batch = prefixes[suffix_array[offset : offset + _PAIR_BATCH_SIZE + 1]]
        differs = batch[1:] != batch[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[offset : offset + len(first_diff)] = np.where(
            differs[:, 0] | (first_diff > 0), first_diff, depth
        )
    return lcp


def _is_smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes by comparing the first pair of unequal adjacent bytes in each."""
    changes = np.flatnonzero(data[:-1] != data[1:])
    return np.repeat((data[:-1] < data[1:])[changes], np.diff(changes, prepend=-1))


def _last_true_positions(flags: np.ndarray) -> np.ndarray:
    """Return the 1-based index of the last set flag at or before each position, or 0 if none."""
    return np.maximum.accumulate(np.arange(1, len(flags) + 1, dtype=np.int32) * flags)


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, inducible: np.ndarray
) -> np.ndarray:
    """Merge the ``inducible`` suffixes into the sorted ``s_suffixes``, one bucket at a time.

    Buckets are keyed by first byte, and induced suffixes precede S-type ones within a bucket.
    Scanning a suffix queues its predecessor in the current or a later bucket, never an earlier one.
    """
    bounds = np.searchsorted(data[s_suffixes], np.arange(257))
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    sorted_chunks = [s_suffixes[:0]]

    def emit_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[inducible[suffixes - 1]] - 1
        first_bytes = data[predecessors]
        predecessors = predecessors[np.argsort(first_bytes, kind="stable")]
        counts = np.bincount(first_bytes)
        ends = counts.cumsum()
        for byte in np.flatnonzero(counts):
            pending[byte].append(predecessors[ends[byte] - counts[byte] : ends[byte]])

    for byte in range(256):
        while pending[byte]:
            batch, pending[byte] = np.concatenate(pending[byte]), []
            emit_and_induce(batch)
        if bounds[byte] < bounds[byte + 1]:
            emit_and_induce(s_suffixes[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(sorted_chunks)
