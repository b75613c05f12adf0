"""Shingling (hashed word n-grams), MinHash signatures and exact Jaccard similarity for texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rosterhouse.llm.tasks import splitmix64

_BIN_BITS = 7
NUM_MINHASHES = 1 << _BIN_BITS

_BINS = np.arange(NUM_MINHASHES, dtype=np.uint64)
_BIN_STARTS = _BINS << (64 - _BIN_BITS)
_MULTIPLIERS = splitmix64(_BINS) | 1
_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, where n is ``words``.

    Texts are lowercased and split on whitespace. A text with fewer than n words, including an
    empty one, yields a single shingle.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    dict_encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, dict_encoded.dictionary.to_pylist()), np.uint64
    )
    counts = pc.list_value_length(word_lists).to_numpy()
    # Zero-pad each text so that shingles never cross into the next and short texts fill one shingle.
    padding = np.arange(len(texts)) * (words - 1)
    hashes = np.zeros(len(dict_encoded) + len(texts) * (words - 1), np.uint64)
    hashes[np.arange(len(dict_encoded)) + np.repeat(padding, counts)] = vocab_hashes[
        dict_encoded.indices.to_numpy()
    ]
    shingles = hashes
    for offset in range(1, words):
        shingles = shingles[:-1] * _MULTIPLIERS[0] + hashes[offset:]
    shingles = splitmix64(shingles)
    starts = counts.cumsum() - counts + padding
    ends = starts + np.maximum(counts - words + 1, 1)
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    """Return a MinHash signature of ``NUM_MINHASHES`` values.

    Two sets share each value with probability equal to their Jaccard similarity. Each value is the
    minimum shingle in one bin of the hash range. An empty bin uses the minimum of all shingles
    under a bin-specific permutation, so that small sets also get independent values.
    """
    signature = shingles.take(shingles.searchsorted(_BIN_STARTS), mode="clip")
    is_empty_bin = signature >> (64 - _BIN_BITS) != _BINS
    signature[is_empty_bin] = (shingles * _MULTIPLIERS[is_empty_bin, None]).min(axis=1)
    return signature


def compute_jaccard_similarities(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities between ``sets[left]`` and ``sets[right]``.

    Intersection sizes are products of binary incidence matrices, with one column per shingle that
    occurs in at least two sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingle_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    row_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_ids]]
    col_indices = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]

    intersection = np.zeros((len(sizes[left]), len(sizes[right])))
    num_columns = int(is_shared.sum())
    chunk_width = _MAX_MATRIX_CELLS // len(sets)
    for offset in range(0, num_columns, chunk_width):
        in_chunk = col_indices // chunk_width == offset // chunk_width
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_columns - offset)), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - offset] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
