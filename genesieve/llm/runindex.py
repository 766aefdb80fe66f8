"""A run-length compressed Burrows-Wheeler index over many short strings of repetitive text."""

from __future__ import annotations

import numpy as np


def _ranks(key: np.ndarray) -> tuple[np.ndarray, int]:
    order = np.argsort(key)
    ordered = key[order]
    new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    rank = np.empty(len(key), np.int64)
    rank[order] = new
    return rank, int(new[-1]) + 1


def _joined(rank: np.ndarray, left: np.ndarray, offsets: list[int], base: int) -> np.ndarray:
    """The ranks at some offsets from each position as one number; 0 stands for places behind the string's end, which
    has ``left`` more characters."""
    key = np.zeros(len(rank), np.int64)
    for offset in offsets:
        key *= base
        key[: max(0, len(rank) - offset)] += (rank[offset:] + 1) * (left[: max(0, len(rank) - offset)] > offset)
    return key


class RunIndex:
    """Tells, for each stretch of ``length`` characters, the smallest owner of a string that holds it.

    All suffixes of all strings are sorted, each string ending with a mark of its own. Rows with the same character
    before them form a run. Stepping from a suffix to the one a character longer keeps neighbours in a run together,
    so one row number per run is enough to step from any row. Rows that begin with the same ``length`` characters are
    neighbours too; one sample per group holds its smallest owner. The suffix order itself isn't kept."""

    def __init__(self, strings: list[bytes], owners: np.ndarray, length: int):
        self.length, self.sizes = length, np.array([len(s) for s in strings])
        ends = np.cumsum(self.sizes + 1) - 1
        data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        place = np.arange(len(data))
        left = np.repeat(ends, self.sizes + 1) - place
        # the characters in use are numbered, so that one number holds many of them
        used = np.bincount(data, minlength=256) > 0
        rank, base, span = (np.cumsum(used) - 1)[data], int(used.sum()) + 1, 1
        fold, prefix = max(2, int(62 / np.log2(base))), None
        while True:
            if prefix is None and fold * span >= length:  # equal in the first ``length`` characters
                prefix = _joined(rank, left, [min(i * span, length - span) for i in range(-(-length // span))], base)
            rank, distinct = _ranks(_joined(rank, left, [i * span for i in range(fold)], base))
            span, base = span * fold, distinct + 1
            if span >= self.sizes.max(initial=0) and prefix is not None:
                break
            fold = max(2, int(62 / np.log2(base)))
        # equal ends of strings follow each other like the strings
        suffix = np.sort(rank << 32 | place) & 0xFFFFFFFF
        rank[suffix] = place
        before = np.where(left[suffix - 1] > 0, data[suffix - 1].astype(np.int64), -1 - suffix)  # each end mark differs
        begins = np.concatenate([[True], before[1:] != before[:-1]])
        self.run, self.run_at = np.flatnonzero(begins), np.cumsum(begins) - 1
        self.step = rank[suffix[self.run] - 1]
        group = prefix[suffix]
        begins = np.concatenate([[True], group[1:] != group[:-1]])
        self.group_at = np.cumsum(begins) - 1
        self.smallest = np.minimum.reduceat(np.repeat(owners, self.sizes + 1)[suffix], np.flatnonzero(begins))

    def smallest_owners(self) -> list[np.ndarray]:
        """For each string, the smallest owner of each of its stretches, by position. All strings are streamed side by
        side from their last character to their first."""
        count = np.maximum(self.sizes - self.length + 1, 0)
        first = np.cumsum(count) - count
        found = np.zeros(int(count.sum()), np.int64)
        string = np.arange(len(self.sizes))
        row = string.copy()  # the end marks sort first
        for matched in range(1, int(self.sizes.max(initial=0)) + 1):
            going = self.sizes[string] >= matched
            string, row = string[going], row[going]
            run = self.run_at[row]
            row = self.step[run] + row - self.run[run]
            if matched >= self.length:
                place = first[string] + self.sizes[string] - matched
                found[place] = self.smallest[self.group_at[row]]
        return np.split(found, first[1:])
