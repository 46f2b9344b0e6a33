"""Maximal repeats among strings that share a core.

Every row has the bytes to the right of its core, and those to the left read
backwards.  A sorted array of the right sides, with the length of the prefix
that neighbours share, holds one interval for each group of rows with a common
continuation; these intervals form a tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def padded(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings of a binary column as rows of bytes, filled up with zeros, and their lengths."""
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.concatenate([np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8), np.zeros(1, np.uint8)])
    place = at[:-1, None] + np.arange(-(-width // 8) * 8)
    return np.where(place < at[1:, None], data[np.minimum(place, len(data) - 1)], 0).astype(np.uint8), np.diff(at)


def suffix_array(group: np.ndarray, side: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings within their groups, and the prefix each shares with the one before (-1: another group)."""
    words = np.ascontiguousarray(side).view(">u8").astype(np.uint64)
    order = np.lexsort((size, *words.T[::-1], group))
    here, last = order[1:], order[:-1]
    differ = side[here] != side[last]
    common = np.where(differ.any(1), differ.argmax(1), side.shape[1])
    common = np.minimum(common, np.minimum(size[here], size[last]))
    common[group[here] != group[last]] = -1
    return order, np.concatenate([[-1], common])


def prefix_intervals(common: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Scan shared prefixes with a stack; yields first row, end and depth of every interval, inner ones first."""
    open_: list[tuple[int, int]] = []
    for at, depth in enumerate([*common[1:], -1], 1):
        first = at - 1
        while open_ and open_[-1][1] > depth:
            first, inner = open_.pop()
            yield first, at, inner
        if depth >= 0 and (not open_ or open_[-1][1] < depth):
            open_.append((first, depth))


def maximal_repeats(group: np.ndarray, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], need: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Groups of all rows that share a string with ``need`` bytes or more around the core.

    Yields the rows and the bytes they share to the left and to the right.
    No group can be extended: among its rows, the next bytes differ on both sides.
    """
    order, common = suffix_array(group, *right)
    order_left, common_left = suffix_array(group, *left)
    rank, rank_left = np.empty_like(order), np.empty_like(order)
    rank[order] = rank_left[order_left] = np.arange(len(order))
    for first, end, after in prefix_intervals(common.tolist()):
        # The rows of the interval, in the order of their left sides, and how far neighbours agree there.
        place = np.sort(rank_left[order[first:end]])
        between = np.minimum.reduceat(common_left[: place[-1] + 1], place[:-1] + 1)
        if between.max() + after < need:
            continue
        for low, high, before in prefix_intervals([-1, *between.tolist()]):
            if before + after < need:
                continue
            rows = order_left[place[low:high]]
            if high - low < end - first:
                inner = rank[rows]
                if common[inner.min() + 1 : inner.max() + 1].min() > after:
                    continue  # these rows agree further to the right: an inner interval has them
            yield rows, before, after


def repeated_reach(group: np.ndarray, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], need: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that repeat an earlier row of their group, and how far to the left and right.

    A row's repeated strings all hold its core, so they cover one run of bytes.
    """
    none = np.zeros(0, np.int64)
    # Only rows that share enough with their nearest on both sides can be in a repeat.
    shared = np.zeros(len(group), np.int64)
    for side in (left, right):
        order, common = suffix_array(group, *side)
        shared[order] += np.maximum(common, np.append(common[1:], -1))
    some = np.flatnonzero(shared >= need)
    if not len(some):
        return none, none, none
    before, after = np.full(len(some), -1), np.full(len(some), -1)
    for rows, l, r in maximal_repeats(group[some], (left[0][some], left[1][some]), (right[0][some], right[1][some]), need):
        rest = rows[rows != rows.min()]
        before[rest] = np.maximum(before[rest], l)
        after[rest] = np.maximum(after[rest], r)
    again = before >= 0
    return some[again], before[again], after[again]
