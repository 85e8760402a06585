"""BagMinHash (Ertl, 2018): signatures whose components match with probability equal to weighted Jaccard similarity.

Weights are integers. Each level from 1 to an element's weight has a rate-1 Poisson process seeded only by the
element and the level. Each point is assigned to a random component, which keeps the earliest arrival. Two bags
match in a component if and only if the earliest point of their union comes from a level present in both.

Levels are not enumerated individually. A range of levels is treated as one process and is bisected only if its first
point is early enough to change the signature. Cost therefore scales with distinct elements, not with their weights.
"""

import numpy as np

from wickline.llm.arrays import expand_ranges, lengths_to_parent_indices, splitmix64

# When few processes remain, each draws several points per step, up to roughly this total.
POINTS_PER_STEP = 8192

# The level range (low, low + width] of a weighted element in a bag, with the arrival time of its first point.
_RANGE_DTYPE = np.dtype(
    [
        ("bag", "i8"),
        ("element", "u8"),
        ("weight", "u8"),
        ("low", "u8"),
        ("width", "u8"),
        ("time", "f8"),
    ]
)


def compute_bag_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    n_components: int,
) -> np.ndarray:
    """Compute an ``(n_bags, n_components)`` signature matrix from each bag's distinct elements and positive weights.

    Each component holds the hash of its earliest point. Empty bags get an all-zero signature.
    """
    min_times = np.full(n_bags * n_components, np.inf)
    signatures = np.zeros(n_bags * n_components, np.uint64)
    ranges = _build_upper_ranges(bag_ids, elements, weights)
    seeds = splitmix64(elements)
    times = _exponential_waiting_times(seeds)
    # Split ranges in approximate time order, starting with those that arrive before the signature is likely to be full.
    split_thresholds = (
        n_components
        * np.log(2 * n_components)
        / np.maximum(np.bincount(bag_ids, weights, n_bags), 1)
    )
    while len(bag_ids) or len(ranges):
        n_points = int(
            np.clip(POINTS_PER_STEP // max(len(bag_ids), 1), 1, n_components)
        )
        hashes = splitmix64(seeds + np.arange(n_points, dtype=np.uint64)[:, None])
        arrival_times = np.cumsum(
            np.vstack((times, _exponential_waiting_times(hashes))), axis=0
        )
        component_indices = (
            bag_ids * n_components
            + ((hashes.view(np.int64) & 0xFFFFFF) * n_components >> 24)
        ).ravel()
        np.minimum.at(min_times, component_indices, arrival_times[:-1].ravel())
        min_indices = np.flatnonzero(
            min_times[component_indices] == arrival_times[:-1].ravel()
        )
        signatures[component_indices[min_indices]] = hashes.ravel()[min_indices]

        # Prune points that arrive after the bag's latest component time, since they cannot change its signature.
        cutoff_times = min_times.reshape(n_bags, n_components).max(axis=1)
        active_indices = np.flatnonzero(arrival_times[-1] < cutoff_times[bag_ids])
        ranges = ranges[ranges["time"] < cutoff_times[ranges["bag"]]]
        leaf_ranges = ranges[ranges["width"] == 1]
        ranges = ranges[ranges["width"] > 1]
        should_split = ranges["time"] < split_thresholds[ranges["bag"]]
        ranges = np.concatenate(
            (ranges[~should_split], _split_ranges(ranges[should_split]))
        )
        split_thresholds *= 1 if should_split.any() or not len(ranges) else 2
        bag_ids = np.concatenate((bag_ids[active_indices], leaf_ranges["bag"]))
        seeds = np.concatenate(
            (seeds[active_indices] + np.uint64(n_points), _range_seeds(leaf_ranges))
        )
        times = np.concatenate((arrival_times[-1][active_indices], leaf_ranges["time"]))
    return signatures.reshape(n_bags, n_components)


def _build_upper_ranges(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build the level ranges (1, 2], (2, 4], (4, 8], ... needed to cover each weight greater than 1."""
    multi_level_indices = np.flatnonzero(weights > 1)
    range_counts = np.ceil(np.log2(weights[multi_level_indices])).astype(np.int64)
    element_indices = multi_level_indices[lengths_to_parent_indices(range_counts)]
    ranges = np.empty(len(element_indices), _RANGE_DTYPE)
    ranges["bag"], ranges["element"], ranges["weight"] = (
        bag_ids[element_indices],
        elements[element_indices],
        weights[element_indices],
    )
    ranges["low"] = ranges["width"] = 1 << expand_ranges(
        np.zeros_like(range_counts), range_counts
    )
    ranges["time"] = _exponential_waiting_times(_range_seeds(ranges)) / ranges["width"]
    return ranges


def _split_ranges(ranges: np.ndarray) -> np.ndarray:
    """Bisect each range. A hash bit picks the half that inherits the first point; the other draws a later one."""
    halves = np.repeat(ranges, 2)
    is_upper = np.arange(len(halves), dtype=np.uint64) & np.uint64(1)
    needs_new_point = (_range_seeds(halves) & np.uint64(1)) != is_upper
    halves["width"] //= np.uint64(2)
    halves["low"] += is_upper * halves["width"]
    halves["time"] += (
        needs_new_point
        * _exponential_waiting_times(_range_seeds(halves))
        / halves["width"]
    )
    return halves[halves["low"] < halves["weight"]]


def _range_seeds(ranges: np.ndarray) -> np.ndarray:
    return splitmix64(
        ranges["element"]
        ^ splitmix64((ranges["low"] << np.uint64(32)) | ranges["width"])
    )


def _exponential_waiting_times(hashes: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits of each hash to an exponentially distributed waiting time with mean 1."""
    return -np.log(((hashes >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40))
