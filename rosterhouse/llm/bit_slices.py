"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A column of unsigned integers is stored as one bitmap per bit position, least significant first. The
last axis of a bitmap packs 64 rows into a word; any leading axes index additional columns.
"""

from itertools import zip_longest

import numpy as np

BitSlices = list[np.ndarray]


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def to_flags(bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_bit_slices(values: np.ndarray) -> BitSlices:
    num_bits = int(values.max(initial=1)).bit_length()
    return [to_bitmap((values >> bit & 1).astype(bool)) for bit in range(num_bits)]


def add(first: BitSlices, second: BitSlices, shift: int = 0) -> BitSlices:
    """Compute ``first + second * 2**shift`` with a ripple-carry adder."""
    zero = np.zeros_like(second[0])
    total = (first + [zero] * shift)[:shift]
    carry = zero
    for a, b in zip_longest(first[shift:], second, fillvalue=zero):
        half_sum = a ^ b
        total.append(half_sum ^ carry)
        carry = a & b | half_sum & carry
    return [*total, carry] if carry.any() else total


def top_k_mask(slices: BitSlices, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the ``k`` eligible rows with the largest values in each column.

    Slices are scanned from most to least significant. Candidates with a 1 bit are all selected if
    they fit within ``k``; otherwise candidates with a 0 bit are eliminated. Any candidates left at
    the end are tied at the cutoff and fill the remaining slots in row order.
    """
    selected = np.zeros_like(eligible)
    candidates = eligible
    for bit_slice in reversed(slices):
        tentative = selected | candidates & bit_slice
        fits = np.bitwise_count(tentative).sum(axis=-1, keepdims=True) <= k
        selected = np.where(fits, tentative, selected)
        candidates = candidates & np.where(fits, ~bit_slice, bit_slice)
    selected_mask = to_flags(selected)
    tie_mask = to_flags(candidates)
    remaining = k - selected_mask.sum(axis=-1, keepdims=True)
    return selected_mask | tie_mask & (
        tie_mask.cumsum(axis=-1, dtype=np.int32) <= remaining
    )


def read(slices: BitSlices, column: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return the values at the given indices as arbitrary-precision Python integers."""
    low = np.zeros(len(row), np.uint64)
    word = row // 64
    bit = (row % 64).astype(np.uint64)
    for bit_slice in reversed(slices[:64]):
        low = low << 1 | bit_slice[column, word] >> bit & 1
    high = read(slices[64:], column, row) if len(slices) > 64 else 0
    return high << 64 | low.astype(object)
