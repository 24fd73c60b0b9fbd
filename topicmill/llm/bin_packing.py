"""Best-fit decreasing bin packing and lower bounds for one partition. Item lengths range from 1 to the capacity."""

import numpy as np

# The orders k of the staircase functions that ``select_dual_feasible_function`` evaluates.
_STAIRCASE_ORDERS = range(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits in and return the zero-based bin IDs."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity)]
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    n_bins = 0
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def select_dual_feasible_function(counts: np.ndarray) -> np.ndarray:
    """Return the dual-feasible function with the tightest bound, given item ``counts`` for lengths 0 to the capacity.

    A dual-feasible function maps lengths so that items that fit in a bin still fit, so the sum of the mapped
    lengths gives a lower bound on the bin count. The candidates come from Fekete and Schepers (2001): the identity
    and the staircase functions, each applied after rounding lengths below a threshold down to zero and lengths
    above ``capacity - threshold`` up to the capacity.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    functions = [sizes]
    for order in _STAIRCASE_ORDERS:
        steps, remainders = np.divmod(sizes * (order + 1), capacity)
        functions.append(np.where(remainders == 0, sizes * order, steps * capacity))

    prefix_sums = np.cumsum(
        [values / values[-1] * counts for values in functions], axis=1
    )
    n_large_items = counts.sum() - np.cumsum(counts)[capacity - thresholds]
    bounds = (
        n_large_items
        + prefix_sums[:, capacity - thresholds]
        - prefix_sums[:, thresholds - 1]
    )
    function_index, threshold_index = np.unravel_index(bounds.argmax(), bounds.shape)
    values = functions[function_index]
    threshold = thresholds[threshold_index]
    return np.select(
        [sizes < threshold, sizes > capacity - threshold], [0, values[-1]], values
    )


def lower_bound(lengths: np.ndarray, dual_feasible_function: np.ndarray) -> int:
    """Compute a lower bound on the number of bins needed, using a dual-feasible function."""
    return int(-(-dual_feasible_function[lengths].sum() // dual_feasible_function[-1]))


def repack(lengths: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Return the packing with the fewest bins: the original, a repack of its underfilled bins, or a full repack."""
    is_underfilled = np.bincount(bin_ids, lengths)[bin_ids] < capacity
    partial_repack = bin_ids.copy()
    partial_repack[is_underfilled] = (
        bin_ids.max() + 1 + best_fit_decreasing(lengths[is_underfilled], capacity)
    )
    partial_repack = np.unique(partial_repack, return_inverse=True)[1]
    return min(
        bin_ids, partial_repack, best_fit_decreasing(lengths, capacity), key=np.max
    )
