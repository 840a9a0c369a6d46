"""Bin packing on a histogram of lengths, using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The LP chooses how often to
use each one to cover every length with the fewest sequences (Gilmore and Gomory, 1961). Running
time depends only on the capacity, not on the number of items.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# (length, multiplicity) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]
ConfigurationCounts = Counter[Configuration]

_MAX_PRICING_ROUNDS = 40
_UPDATES_PER_PRICING = 60
# Learning rate: how fast a configuration's usage grows when its value exceeds its unit cost.
_RATE = 20.0
# Initial usage and pruning threshold, as fractions of a configuration's maximum possible usage.
_ENTRY_SHARE, _EXIT_SHARE = 1e-2, 1e-5
_GAP_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Solution:
    """Fractional ``uses`` per configuration, and a proven lower bound on the sequence count."""

    uses: dict[Configuration, float]
    lower_bound: int


def _to_configuration(lengths: list[int]) -> Configuration:
    return tuple(sorted(Counter(lengths).items(), reverse=True))


def _max_uses(configuration: Configuration, counts: np.ndarray) -> float:
    return min(counts[length] / multiplicity for length, multiplicity in configuration)


def _solve_pricing_problem(
    prices: np.ndarray, counts: np.ndarray
) -> tuple[list[Configuration], float]:
    """Return the best configuration containing each observed length, and the maximum value overall.

    One knapsack table holds the highest-value packing for every capacity, so it covers all lengths.
    """
    capacity = len(prices) - 1
    values, packings = np.zeros(capacity + 1), [[]]
    for room in range(1, capacity + 1):
        candidate_values = values[:room] + prices[room:0:-1]
        remainder = int(candidate_values.argmax())
        values[room] = candidate_values[remainder]
        packings.append(
            [room - remainder, *packings[remainder]]
            if counts[room - remainder]
            else packings[remainder]
        )
    lengths = np.flatnonzero(counts).tolist()
    return [_to_configuration([n, *packings[capacity - n]]) for n in lengths], values[
        capacity
    ]


def _update_weights(
    uses: dict[Configuration, float], prices: np.ndarray, counts: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Apply primal and dual multiplicative weight updates over the current configurations.

    A length's weight, ``exp(_RATE * price)``, is multiplied by a power of its demand-to-coverage
    ratio. A configuration's usage is multiplied by the weights of its lengths and divided by the
    weight of one sequence.
    """
    entries = [
        (i, *entry) for i, configuration in enumerate(uses) for entry in configuration
    ]
    config_ids, lengths, multiplicities = np.array(entries).T
    usage = np.array(list(uses.values()))
    step_sizes = np.arange(len(counts)) / (len(counts) - 1) / _RATE

    def compute_next_usage() -> np.ndarray:
        values = np.bincount(config_ids, multiplicities * prices[lengths])
        return usage * np.exp(_RATE * np.minimum(values - 1, 1))

    for _ in range(_UPDATES_PER_PRICING):
        coverage = np.bincount(
            lengths, multiplicities * compute_next_usage()[config_ids], len(counts)
        )
        log_demand_ratio = np.log((counts + 1e-9) / (coverage + 1e-9))
        prices = np.maximum(prices + step_sizes * log_demand_ratio, 0)
        usage = compute_next_usage()
    return dict(zip(uses, usage.tolist(), strict=True)), prices


def solve(counts: np.ndarray) -> Solution:
    """Solve the LP for ``counts[length]`` items of each length; the last index is the capacity.

    Uses column generation: multiplicative weights update the usage and dual prices for the current
    configurations, then knapsack pricing adds configurations whose value exceeds their cost.
    """
    if not counts.any():
        return Solution({}, 0)
    prices = (counts > 0) * np.arange(len(counts)) / (len(counts) - 1)
    uses = {
        key: float(count)
        for key, count in _pack_pieces(counts.tolist(), _fill_optimally).items()
    }
    lower_bound = prices @ counts
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates, max_value = _solve_pricing_problem(prices, counts)
        lower_bound = max(lower_bound, prices @ counts / max_value)
        for configuration in candidates:
            uses.setdefault(
                configuration, _ENTRY_SHARE * _max_uses(configuration, counts)
            )
        uses, prices = _update_weights(uses, prices, counts)
        uses = {
            key: usage
            for key, usage in uses.items()
            if usage > _EXIT_SHARE * _max_uses(key, counts)
        }
        if abs(sum(uses.values()) - lower_bound) <= _GAP_TOLERANCE * lower_bound:
            break
    return Solution(uses, math.ceil(lower_bound * (1 - 1e-12)))


def _fill_optimally(room: int, left: list[int]) -> list[int]:
    """Select the remaining items that best fill ``room`` (subset sum), preferring longer ones."""
    reachable, steps = 1, []
    for length in range(room, 0, -1):
        for _ in range(min(left[length], room // length)):
            steps.append((length, reachable))
            reachable = (reachable | reachable << length) & ((2 << room) - 1)
        if reachable >> room:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _fill_greedily(room: int, left: list[int]) -> list[int]:
    """Fill ``room`` by repeatedly selecting the longest remaining item that fits."""
    selected = []
    for length in range(room, 0, -1):
        multiplicity = min(left[length], room // length)
        selected += [length] * multiplicity
        room -= length * multiplicity
    return selected


def _pack_pieces(
    counts: list[int], fill: Callable[[int, list[int]], list[int]]
) -> ConfigurationCounts:
    """Pack all items, starting each sequence with the longest and completing it with ``fill``."""
    left, uses = list(counts), Counter()
    for longest in range(len(left) - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1
            configuration = _to_configuration(
                [longest, *fill(len(left) - 1 - longest, left)]
            )
            left[longest] += 1
            uses[configuration] += _take(configuration, left[longest], left)
    return uses


def _take(configuration: Configuration, requested: int, left: list[int]) -> int:
    allocated = min(
        requested,
        *[left[length] // multiplicity for length, multiplicity in configuration]
    )
    for length, multiplicity in configuration:
        left[length] -= allocated * multiplicity
    return allocated


def round_solution(solution: Solution, counts: np.ndarray) -> ConfigurationCounts:
    """Round a fractional solution to integer counts that pack every item exactly once.

    Usage is rounded down, and the few remaining items are packed into new sequences.
    """
    left, uses = counts.tolist(), Counter()
    for configuration, usage in sorted(
        solution.uses.items(), key=lambda item: -item[1]
    ):
        uses[configuration] = _take(configuration, math.floor(usage + 0.01), left)
    residual_packings = [
        _pack_pieces(left, fill) for fill in (_fill_greedily, _fill_optimally)
    ]
    return uses + min(residual_packings, key=Counter.total)
