"""An FM-index over a vocabulary, searched for all patterns at once."""

from __future__ import annotations

import numpy as np

# Patterns searched together: bounds the intervals held at one time.
PATTERNS_AT_ONCE = 4096


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array: codes are packed into one number as far as they go, then ranks are doubled."""
    n, bits = len(text), int(text.max()).bit_length() or 1
    width = 62 // bits
    padded, key = np.append(text, np.zeros(width, np.int64)), np.zeros(n, np.int64)
    for i in range(width):
        key = key << bits | padded[i : n + i]
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(np.diff(key[order]) != 0)
        if rank[order[-1]] == n - 1:
            return order
        following = np.append(rank[width:], np.full(min(width, n), -1))[:n] + 1
        key, width = rank * (n + 1) + following, width * 2


class SuffixIndex:
    """Ranks of all suffixes of the words, each word with the delimiter 0 on both sides.

    A pattern stands for the interval of the suffixes that begin with it, and
    is extended to the left one code at a time. Words are given by their codes
    (from 1) end to end, and their bounds. They must be distinct.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        self.words = len(bounds) - 1
        text = np.append(np.insert(codes.astype(np.int64), bounds[:-1], 0), 0)
        self.delimiters = np.flatnonzero(text == 0)
        self.order = suffix_order(text)
        self.size = len(text) + 1
        # The code before each suffix, with the suffix's rank: where (code, rank) would stand is where the code leads.
        self.steps = np.sort(text[self.order - 1] * self.size + np.arange(len(text)))
        self.codes = np.flatnonzero(np.bincount(codes))

    def extend(self, who: np.ndarray, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, ...]:
        """Put a code before each interval's pattern; intervals without any suffix go. Returns who, low, high, code."""
        low, high = (np.searchsorted(self.steps, code * self.size + side) for side in (low, high))
        kept = low < high
        return who[kept], low[kept], high[kept], code[kept]

    def one_error(self, patterns: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Words that end with a pattern's last ``exact`` codes and differ before them by one code replaced or put in.

        ``patterns`` has a row for each pattern, all of one length. Returns
        the rows and the numbers of the words found for them.
        """
        found = [np.zeros((2, 0), np.int64)]
        for at in range(0, len(patterns), PATTERNS_AT_ONCE):
            rows, words = self._one_error(patterns[at : at + PATTERNS_AT_ONCE].astype(np.int64), exact)
            found.append(np.unique(np.stack([rows + at, words]), axis=1))
        return tuple(np.concatenate(found, 1))

    def _one_error(self, patterns: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        n, length = patterns.shape
        who, low, high = np.arange(n), np.zeros(n, np.int64), np.full(n, self.words + 1)
        for j in range(length - 1, length - 1 - exact, -1):
            who, low, high, _ = self.extend(who, low, high, patterns[who, j])
        late = [np.zeros(0, np.int64)] * 3  # with the error behind them
        for j in range(length - exact - 1, -2, -1):
            each = np.repeat(np.arange(len(who)), len(self.codes))
            *ahead, code = self.extend(who[each], low[each], high[each], np.tile(self.codes, len(who)))
            late = [np.append(a, b) for a, b in zip(late, ahead, strict=True)]  # one code put in
            if j < 0:
                break
            *late, _ = self.extend(*late, patterns[late[0], j])
            same = code == patterns[ahead[0], j]
            late = [np.append(a, b[~same]) for a, b in zip(late, ahead, strict=True)]  # one code replaced
            who, low, high = (a[same] for a in ahead)
        who, low, _, _ = self.extend(*late, np.zeros(len(late[0]), np.int64))
        return who, np.searchsorted(self.delimiters, self.order[low])
