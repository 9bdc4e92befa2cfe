"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

Window = tuple[int, tuple[int, ...]]


def partition_into_windows(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Balance items across at most ``n_windows`` windows, returned as (load, item indices).

    Each item starts as its own partial partition. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing the heaviest windows of one with the
    lightest of the other, until one remains. A partition is a min-heap of its non-empty windows.
    """
    partitions = [
        (-size, idx, size, [(size, (idx,))]) for idx, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, windows = heappop(partitions)
        _, _, other_max_load, other_windows = heappop(partitions)
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows
        # The heaviest windows on each side pair with empty ones on the other, so need no merge.
        to_merge = [
            heappop(windows)
            for _ in range(len(windows) + len(other_windows) - n_windows)
        ]
        max_load = max(max_load, other_max_load)
        for load, items in reversed(to_merge):
            other_load, other_items = heappop(other_windows)
            heappush(windows, (load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        for window in other_windows:
            heappush(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, windows))
    return partitions[0][3] if partitions else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Pack items into windows of at most ``capacity`` and return each window's item indices.

    Starts from the minimum window count for the total size. While any window exceeds capacity,
    adds enough windows to hold the overflow and partitions again.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("an item is larger than a window")
    n_windows, overflow = 0, sum(sizes)
    windows = []
    while overflow:
        n_windows += -(-overflow // capacity)
        windows = partition_into_windows(sizes, n_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
    return sorted(items for _, items in windows)
