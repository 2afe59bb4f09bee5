"""Bin packing for items with few distinct sizes, as a linear programme over bin configurations.

Uses column generation as in Gilmore and Gomory, "A linear programming approach to the cutting-stock
problem" (1961): the simplex method gives a dual price for each size, and a knapsack subproblem
finds the configuration with the highest value at those prices.
"""

from collections.abc import Iterator

import numpy as np

_TOLERANCE = 1e-7
_PIVOTS_PER_SIZE = 40


def find_optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (rows of item counts per size) and their fractional bin counts.

    ``sizes`` must be distinct and ascending. The bins hold exactly ``demands`` items of each size.
    This holds after every pivot, so hitting the pivot limit (a guard against cycling) drops no items.
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    inverse = np.eye(len(sizes))

    # Update the inverse incrementally. Inverting a matrix can deadlock OpenBLAS in a process that
    # has forked, which happens when Spark starts.
    def pivot(leaving: int, entering: np.ndarray) -> None:
        direction = inverse @ entering
        pivot_row = inverse[leaving] / direction[leaving]
        inverse[:] -= np.outer(direction, pivot_row)
        basis[leaving], inverse[leaving] = entering, pivot_row

    for exhausted_index, configuration in _iter_greedy_configurations(
        sizes, demands, capacity
    ):
        pivot(exhausted_index, configuration)
    # Equal demands cause ties in the ratio test; perturb them to avoid degenerate pivots.
    noise = np.random.default_rng(0).uniform(1e-9, 2e-9, len(sizes))
    perturbed_demands = demands / demands.max() + noise @ basis
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if entering @ prices <= 1 + _TOLERANCE:
            break
        bin_counts, direction = inverse @ perturbed_demands, inverse @ entering
        (candidates,) = np.nonzero(direction > _TOLERANCE)
        pivot(
            candidates[np.argmin(bin_counts[candidates] / direction[candidates])],
            entering,
        )
    return basis, np.maximum(inverse @ demands, 0)


def _iter_greedy_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield first-fit-decreasing configurations, each with the index of the size it exhausts."""
    remaining_demand = dict(enumerate(demands.astype(float)))
    while remaining_demand:
        configuration, free_capacity = np.zeros(len(sizes), np.int64), capacity
        for i in reversed(remaining_demand):
            configuration[i], free_capacity = divmod(free_capacity, sizes[i])
        used_indices = np.flatnonzero(configuration)
        n_bins, exhausted_index = min(
            (remaining_demand[i] / configuration[i], i) for i in used_indices
        )
        for i in used_indices:
            remaining_demand[i] -= n_bins * configuration[i]
        del remaining_demand[exhausted_index]
        yield exhausted_index, configuration


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack to find the configuration with the highest total price."""
    max_previous_price = np.maximum.accumulate(np.append(0, prices[:-1]))
    (candidates,) = np.nonzero(prices > max_previous_price + _TOLERANCE / capacity)
    max_value = np.zeros(capacity + 1)
    for size, price in zip(sizes[candidates].tolist(), prices[candidates].tolist()):
        while size <= capacity:
            np.maximum(
                max_value[size:], max_value[:-size] + price, out=max_value[size:]
            )
            size, price = 2 * size, 2 * price

    configuration = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while len(candidates := candidates[sizes[candidates] <= free_capacity]):
        best = candidates[
            np.argmax(max_value[free_capacity - sizes[candidates]] + prices[candidates])
        ]
        configuration[best] += 1
        free_capacity -= sizes[best]
    return configuration
