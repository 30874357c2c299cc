"""Build a bin packing plan from a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
(Gilmore and Gomory, 1961) minimizes the fractional number of sequences that cover the histogram.
It is solved with multiplicative weights, following Garg and Könemann, using a knapsack pricing
subproblem, and the solution is then rounded. Runtime depends on the capacity, not the corpus size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of a length's pieces covered per step. One full use is allowed even if it is more.
_STEP_SIZE = 0.5

# Price decay rate: a fully covered length has had its price multiplied by exp(-_RATE).
_RATE = 0.5

# Initial prices scale with length to this power, because long pieces are harder to pack.
_START_POWER = 1.1

# Number of lengths in the knapsack DP table, selected by highest price per token.
_CORE_SIZE = 12

# Fractions to drop from the tail of the fractional solution when retrying the rounding.
_TAILS = (0, 0.01, 0.03, 0.1, 0.2, 0.3)


def best_configuration(
    prices: np.ndarray, available: np.ndarray, core_size: int = _CORE_SIZE
) -> Configuration:
    """Find a high-priced configuration that respects the ``available`` count of each length.

    A bounded knapsack DP over the top ``core_size`` lengths gives the best packing for every
    capacity. At most one piece from outside that core then completes the sequence. The result is
    exact when the core includes all lengths.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(available)
    if len(lengths) > core_size:
        lengths = lengths[
            np.argpartition(prices[lengths] / lengths, -core_size)[-core_size:]
        ]
    best, bundles = np.zeros(capacity + 1), []
    for length in lengths.tolist():
        remaining = min(int(available[length]), capacity // length)
        count = 1
        while remaining:
            count = min(count, remaining)
            size = count * length
            with_bundle = best[: capacity + 1 - size] + count * prices[length]
            bundles.append((length, count, with_bundle > best[size:]))
            np.maximum(best[size:], with_bundle, out=best[size:])
            remaining, count = remaining - count, 2 * count

    non_core_prices = np.where(available > 0, prices, 0)
    non_core_prices[lengths] = 0
    extra_length = int((best[::-1] + non_core_prices).argmax())
    selected = [extra_length] * bool(extra_length)
    free_space = capacity - extra_length
    for length, count, taken in reversed(bundles):
        if free_space >= count * length and taken[free_space - count * length]:
            selected += [length] * count
            free_space -= count * length
    return tuple(sorted(selected, reverse=True))


def fractional_cover(histogram: np.ndarray) -> dict[Configuration, float]:
    """Compute fractional configuration counts that cover every piece.

    Each length has a price. Every iteration increases the count of the highest-priced configuration
    found, then decays the prices of its lengths exponentially in the fraction of pieces covered.
    """
    capacity = len(histogram) - 1
    prices = (np.arange(capacity + 1) / capacity) ** _START_POWER
    uncovered = histogram.astype(float)
    available = histogram.copy()
    cover: dict[Configuration, float] = defaultdict(float)
    while available.any():
        configuration = best_configuration(prices, available)
        counts = Counter(configuration).items()
        step = min(
            min(uncovered[length], max(_STEP_SIZE * histogram[length], count)) / count
            for length, count in counts
        )
        cover[configuration] += step
        for length, count in counts:
            prices[length] *= math.exp(-_RATE * step * count / histogram[length])
            uncovered[length] -= step * count
            available[length] = max(math.ceil(uncovered[length] - 1e-3), 0)
    return cover


def best_fit_decreasing(
    plan: Counter[Configuration], histogram: np.ndarray
) -> Counter[Configuration]:
    """Add the histogram's pieces to a plan, longest first, each into the tightest-fitting sequence."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    group_counts = np.zeros(capacity + 1, np.int64)

    def add_group(configuration: Configuration, num_sequences: int) -> None:
        if num_sequences:
            by_free_space[capacity - sum(configuration)].append(
                (configuration, num_sequences)
            )
            group_counts[capacity - sum(configuration)] += 1

    for configuration, num_sequences in [*plan.items(), ((), int(histogram.sum()))]:
        add_group(configuration, num_sequences)
    for length in reversed(np.flatnonzero(histogram).tolist()):
        remaining = int(histogram[length])
        while remaining:
            free_space = length + int((group_counts[length:] > 0).argmax())
            configuration, num_sequences = by_free_space[free_space].pop()
            group_counts[free_space] -= 1
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            add_group(configuration, num_sequences - num_used)
            add_group(configuration + (length,) * per_sequence, num_used)
            remaining -= num_used * per_sequence

    updated_plan: Counter[Configuration] = Counter()
    for configuration, num_sequences in (
        group for groups in by_free_space.values() for group in groups
    ):
        updated_plan[tuple(sorted(configuration, reverse=True))] += num_sequences
    del updated_plan[()]
    return updated_plan


def _round_fractional_cover(
    cover: dict[Configuration, float], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round down, round up by largest remainder while pieces are available, then best-fit the rest."""
    plan: Counter[Configuration] = Counter()
    remaining = histogram.copy()

    def allocate(configuration: Configuration, requested: int) -> None:
        counts = Counter(configuration).items()
        num_sequences = min(
            requested, *(int(remaining[length]) // count for length, count in counts)
        )
        plan[configuration] += num_sequences
        for length, count in counts:
            remaining[length] -= num_sequences * count

    for configuration, usage in cover.items():
        allocate(configuration, math.floor(usage))
    for configuration in sorted(cover, key=lambda config: -(cover[config] % 1)):
        allocate(configuration, math.ceil(cover[configuration] % 1))
    return best_fit_decreasing(plan, remaining)


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration that packs exactly the histogram's pieces.

    ``histogram[n]`` is the number of pieces of length ``n``, up to the capacity. The LP solution is
    approximate, so if rounding does not reach the lower bound, it is retried using only the full
    configurations, leaving an increasing fraction of the solution's tail to best-fit decreasing.
    """
    capacity = len(histogram) - 1
    lower_bound = -(-int(histogram @ np.arange(capacity + 1)) // capacity)
    cover = fractional_cover(histogram)
    full_configs = [
        (config, usage) for config, usage in cover.items() if sum(config) == capacity
    ]
    cumulative_usage = np.cumsum([0, *(usage for _, usage in full_configs)])
    plans = [_round_fractional_cover(cover, histogram)]
    for tail in _TAILS:
        if plans[-1].total() == lower_bound:
            break
        cutoff = cumulative_usage.searchsorted((1 - tail) * cumulative_usage[-1])
        plans.append(_round_fractional_cover(dict(full_configs[:cutoff]), histogram))
    return min(plans, key=Counter.total)
