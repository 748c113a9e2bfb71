"""Naive reference implementations of the operators that cannot be expressed in SQL."""

import re
from collections import defaultdict
from itertools import accumulate


def lightest_heaviest_slice(weights, n):
    """Minimize the maximum slice weight over at most ``n`` slices, using dynamic programming."""
    prefix_sums = [0, *accumulate(weights)]
    best = prefix_sums
    for _ in range(n - 1):
        best = [
            min(
                max(best[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return best[-1]


def heaviest_bucket(weights, n):
    buckets = defaultdict(int)
    for weight, cum_weight in zip(weights, accumulate(weights), strict=True):
        buckets[(100 * cum_weight - 1) * n // (100 * sum(weights))] += weight
    return max(buckets.values())


def recommend_slicing(weights, options):
    """Pick the smallest option whose maximum bucket weight is within 10% of the largest option's.

    Return that option, its number of non-empty slices, and its maximum bucket weight.
    """
    for n in sorted(options):
        max_weight = heaviest_bucket(weights, n)
        if 10 * max_weight <= 11 * heaviest_bucket(weights, max(options)):
            occupied = {
                (100 * cum_weight - 1) * n // (100 * sum(weights))
                for cum_weight in accumulate(weights)
            }
            return n, len(occupied), max_weight


def assign_slices_greedily(weights, capacity):
    """Fill slices in order up to ``capacity`` and return the 1-based slice number of each weight."""
    slices = []
    for weight in weights:
        if slices and sum(slices[-1]) + weight <= capacity:
            slices[-1].append(weight)
        else:
            slices.append([weight])
    return [
        slice_number
        for slice_number, members in enumerate(slices, start=1)
        for _ in members
    ]


class _AddResult(str):
    """Marker type for a value written by an ADD call."""


def replay_param_calls(store, calls):
    """Return the final store and the GET results. For the GETs, counters stop at 19 digits."""
    return _apply_calls(store, calls, _AddResult)[0], _apply_calls(store, calls, str)[1]


def _is_number(text):
    return isinstance(text, _AddResult) or re.fullmatch(" *[+-]?[0-9]{1,18} *", text)


def _apply_calls(store, calls, add_result_type):
    """Apply the deduplicated calls sequentially and return the final rows and the GET results."""
    rows = [list(row) for row in store]
    reads = []
    for call_id, _, kind, name, value in sorted(
        set(calls), key=lambda call: (call[1], call[0])
    ):
        matches = [
            row
            for row in rows
            if None not in (name, row[0]) and row[0].upper() == name.upper()
        ]
        non_null_matches = [row for row in matches if row[1] is not None]
        if kind == "GET":
            reads.append(
                (call_id, len(matches), matches[0][1] if len(matches) == 1 else None)
            )
        elif kind == "RESET":
            rows = [row for row in rows if row not in matches]
        elif kind in ("SET", "ADD") and name is not None and not matches:
            rows.append([name.upper(), value if kind == "SET" else "1", None])
        elif kind == "SET":
            for row in matches:
                row[1] = value
        elif kind == "ADD" and all(_is_number(row[1]) for row in non_null_matches):
            for row in non_null_matches:
                row[1] = add_result_type(int(row[1]) + 1)
    return rows, reads


def compute_node_depths(edges):
    """Return each node's topological depth, or None if it is in or downstream of a cycle."""
    remaining = {node for edge in edges for node in edge}
    depths = dict.fromkeys(remaining)
    for depth in range(len(remaining)):
        ready = remaining - {target for source, target in edges if source in remaining}
        depths.update(dict.fromkeys(ready, depth))
        remaining -= ready
    return depths


def find_nearest_seeds(edges, seeds):
    """Return the hop count and nearest seed for every reachable node."""
    nearest = {seed: (0, seed) for seed in seeds}
    for _ in edges:
        for source, target in edges:
            if source in nearest:
                candidate = (nearest[source][0] + 1, nearest[source][1])
                nearest[target] = min(nearest.get(target, candidate), candidate)
    return nearest
