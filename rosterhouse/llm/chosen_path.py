"""Recursive bucket splitting for the chosen-path similarity join, within a single task.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A bucket is
keyed by a hash of the *path* of tokens that its sets share. It samples 1 / threshold sketch positions
on average and, for each, partitions its sets by the token at that position. Two sets that meet the
threshold are thus expected to share at least one child bucket, while less similar sets soon separate.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rosterhouse.llm.shingles import NUM_MINHASHES
from rosterhouse.llm.tasks import run_boundaries, splitmix64, spread

_PAIR_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class ChosenPath:
    """Finds each pair with similarity at least ``threshold`` with probability at least ``recall``.

    Buckets of up to ``small_bucket`` sets, and any at ``max_depth``, are searched by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.99
    small_bucket: int = 32
    max_depth: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")

    @cached_property
    def runs(self) -> int:
        """Number of runs needed to reach ``recall``, even if a pair must survive to ``max_depth``."""
        extra_prob, num_positions = math.modf(1 / self.threshold)
        survival_prob = 1.0
        for _ in range(self.max_depth):
            child_prob = self.threshold * survival_prob
            survival_prob = 1 - (1 - child_prob) ** num_positions * (
                1 - extra_prob * child_prob
            )
        runs = 1
        while (1 - survival_prob) ** runs > 0.99 * (1 - self.recall):
            runs += 1
        return runs

    @cached_property
    def least_agreement(self) -> int:
        """Minimum MinHash matches per candidate pair. Uses the last 1% of the false-negative budget."""
        miss_prob, p = 0.0, self.threshold
        for matches in range(NUM_MINHASHES):
            miss_prob += (
                math.comb(NUM_MINHASHES, matches)
                * p**matches
                * (1 - p) ** (NUM_MINHASHES - matches)
            )
            if miss_prob > 0.01 * (1 - self.recall):
                return matches
        return NUM_MINHASHES

    def roots(self, tokens: np.ndarray) -> np.ndarray:
        """Return the depth-1 buckets of each row of ``tokens`` across all runs."""
        run_seeds = splitmix64(
            np.arange(self.runs, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        run_indices, positions = self._sample(run_seeds)
        return _extend_paths(run_seeds[run_indices], positions, tokens[:, positions])

    def split(
        self, paths: np.ndarray, members: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split buckets one level, returning indices into ``members`` and their child paths."""
        indices, positions = self._sample(paths)
        return indices, _extend_paths(
            paths[indices], positions, sketches[members[indices], positions]
        )

    def is_dense(self, sketches: np.ndarray) -> bool:
        """Check if a bucket's average similarity is so high that splitting would only copy it."""
        shuffled = np.random.default_rng(self.seed).permutation(sketches)
        return bool(
            _count_sketch_matches(shuffled, np.roll(shuffled, 1, 0)).mean()
            >= self.least_agreement
        )

    def link(
        self,
        paths: np.ndarray,
        depths: np.ndarray,
        members: np.ndarray,
        sketches: np.ndarray,
    ) -> np.ndarray:
        """Finish the recursion on complete buckets; label each sketch with its component's lowest index."""
        min_matches = self.least_agreement
        edges = [np.empty((2, 0), int)]
        while len(paths):
            order = np.argsort(paths, kind="stable")
            paths = paths[order]
            depths = depths[order]
            members = members[order]
            bounds = run_boundaries(paths)
            sizes = np.diff(bounds)
            needs_split = np.repeat(sizes > self.small_bucket, sizes)

            small_rows = np.flatnonzero(~needs_split)
            pair_counts = np.repeat(bounds[1:], sizes)[small_rows] - small_rows - 1
            pairs = members[
                np.stack(
                    [
                        np.repeat(small_rows, pair_counts),
                        spread(small_rows + 1, pair_counts),
                    ]
                )
            ]
            for batch in np.array_split(
                pairs, pairs.shape[1] // _PAIR_BATCH_SIZE + 1, axis=1
            ):
                edges.append(
                    batch[:, _count_sketch_matches(*sketches[batch]) >= min_matches]
                )

            for bucket in np.flatnonzero(sizes > self.small_bucket):
                start, end = bounds[bucket : bucket + 2]
                bucket_sketches = sketches[members[start:end]]
                if depths[start] >= self.max_depth or self.is_dense(bucket_sketches):
                    edges.append(
                        members[
                            start + _find_spanning_edges(bucket_sketches, min_matches)
                        ]
                    )
                    needs_split[start:end] = False

            indices, paths = self.split(
                paths[needs_split], members[needs_split], sketches
            )
            depths = depths[needs_split][indices] + 1
            members = members[needs_split][indices]
        return label_connected_components(len(sketches), *np.concatenate(edges, axis=1))

    def _sample(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``paths`` and sampled sketch positions to split on."""
        hashes = splitmix64(paths)
        counts = (1 / self.threshold + (hashes >> 32) / 2**32).astype(int)
        path_idx = np.repeat(np.arange(len(paths)), counts)
        sample_idx = spread(np.zeros_like(counts), counts).astype(np.uint64)
        return (
            path_idx,
            (hashes[path_idx] + sample_idx * (hashes[path_idx] >> 16 | 1))
            % NUM_MINHASHES,
        )


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node below ``num_nodes`` with the smallest node id in its connected component."""
    labels = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        left, right = labels[left], labels[right]
    return labels


def _extend_paths(
    paths: np.ndarray, positions: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    return splitmix64(splitmix64(paths + positions + 1) ^ tokens)


def _count_sketch_matches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.bitwise_count((first == second).view(np.uint64)).sum(axis=-1)


def _find_spanning_edges(sketches: np.ndarray, min_matches: int) -> np.ndarray:
    """Return edges spanning all matching pairs, by brute-force BFS that skips connected pairs."""
    unvisited = np.arange(len(sketches))
    roots = np.arange(len(sketches))
    while len(unvisited):
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for row in component:
            if not len(unvisited):
                break
            is_match = (
                _count_sketch_matches(sketches[unvisited], sketches[row]) >= min_matches
            )
            component.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
        roots[component] = component[0]
    return np.stack([np.arange(len(sketches)), roots])
