"""A hierarchical index for Hamming search over 64-bit codes in Gray order (based on Tang et al., EDBT 2015).

Consecutive codes in Gray order share many bits, regardless of where a run starts or ends. Each node stores the
bits common to all its descendants that no ancestor already stores. A search accumulates Hamming distance as it
descends and prunes a subtree as soon as the maximum distance is exceeded.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, call_function, lit

ALL_BITS = np.uint64(2**64 - 1)

_FAN_OUT = 4
_STEP_SIZE = 1 << 15


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence. The sequence is cyclic, so a signed rank works too."""

    def xor_shift(rank: Column, shift: Column) -> Column:
        return rank.bitwiseXOR(call_function("shiftrightunsigned", rank, shift))

    return aggregate(lit([1, 2, 4, 8, 16, 32]), code, xor_shift)


def _group_siblings(values: np.ndarray) -> np.ndarray:
    """Reshape values into rows of siblings, padding the final row with the last value."""
    return np.pad(values, (0, -len(values) % _FAN_OUT), "edge").reshape(-1, _FAN_OUT)


class GrayIndex:
    """An index over one or more Gray-ordered leaves: full codes, or groups whose shared bits are given by ``masks``."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full(len(patterns), ALL_BITS) if masks is None else masks
        self._levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        while not self._levels or len(patterns) > 1:
            siblings = _group_siblings(patterns)
            sibling_masks = _group_siblings(masks)
            shared_masks = np.bitwise_and.reduce(
                sibling_masks & ~(siblings ^ siblings[:, :1]), axis=1
            )
            self._levels.append(
                (siblings, sibling_masks & ~shared_masks[:, None], len(patterns))
            )
            patterns, masks = siblings[:, 0], shared_masks
        self._root_pattern = patterns[0]
        self._root_mask = masks[0]

    def search(
        self, codes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the code and leaf indices of all pairs within ``max_distance``, in batches of bounded size."""
        root_distances = np.bitwise_count(
            (codes ^ self._root_pattern) & self._root_mask
        )
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(codes)),
                np.zeros(len(codes), np.intp),
                root_distances,
            )
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _STEP_SIZE:
                stack.append((level, *(column[_STEP_SIZE:] for column in frontier)))
            query_indices, parents, distances = (
                column[:_STEP_SIZE] for column in frontier
            )

            patterns, masks, n_nodes = self._levels[level]
            diff_bits = (
                codes[query_indices, None] ^ patterns.take(parents, axis=0)
            ) & masks.take(parents, axis=0)
            distances = (distances[:, None] + np.bitwise_count(diff_bits)).ravel()
            matches = np.flatnonzero(distances <= max_distance)
            nodes = parents[matches // _FAN_OUT] * _FAN_OUT + matches % _FAN_OUT
            matches = matches[nodes < n_nodes]
            nodes = nodes[nodes < n_nodes]
            if level == 0:
                yield query_indices[matches // _FAN_OUT], nodes
            elif len(nodes):
                stack.append(
                    (
                        level - 1,
                        query_indices[matches // _FAN_OUT],
                        nodes,
                        distances[matches],
                    )
                )
