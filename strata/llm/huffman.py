"""Canonical length-limited Huffman codes over arrays of ids."""

from __future__ import annotations

import numpy as np

#: The longest code; a decoding table has 2 to this power entries.
MAX_LENGTH = 18
#: Ids between two bit offsets from which decoding can start.
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """The code length of each id that minimises the total size (package-merge); 0 for absent ids."""
    present = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    n = len(present)
    if n < 2:
        lengths[present] = 1
        return lengths
    if n > 2**limit:
        raise ValueError(f"{n} ids don't fit codes of {limit} bits")
    order = present[np.argsort(counts[present], kind="stable")]
    leaves, packages, levels = counts[order].astype(float), np.zeros(0), []
    for _ in range(limit):
        items = np.concatenate([leaves, packages])
        ranked = np.argsort(items, kind="stable")
        levels.append(ranked < n)
        paired = items[ranked][: len(items) // 2 * 2]
        packages = paired[::2] + paired[1::2]
    chosen = 2 * n - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:chosen].sum())
        lengths[order[:taken]] += 1
        chosen = 2 * (chosen - taken)
    return lengths


def canonical_order(lengths: np.ndarray) -> np.ndarray:
    """Ids that have a code, by code length, then id."""
    order = np.lexsort([np.arange(len(lengths)), lengths])
    return order[lengths[order] > 0]


class Codebook:
    """Codes follow from the lengths alone: consecutive numbers in canonical order."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        order = canonical_order(self.lengths)
        space = 1 << (MAX_LENGTH - self.lengths[order])
        start = np.cumsum(space) - space
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = start >> (MAX_LENGTH - self.lengths[order])
        self.symbol = np.zeros(1 << MAX_LENGTH, np.int64)
        self.symbol[: int(space.sum())] = np.repeat(order, space)

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all texts, the first byte of each, and each id's bit offset in its text.

        ``bounds`` cuts ``ids`` into texts; each starts at a whole byte.
        """
        lengths = self.lengths[ids]
        bits = np.concatenate([[0], np.cumsum(lengths)])
        sizes = -(-(bits[bounds[1:]] - bits[bounds[:-1]]) // 8)
        first = np.concatenate([[0], np.cumsum(sizes)])
        counts = np.diff(bounds)
        within = bits[:-1] - np.repeat(bits[bounds[:-1]], counts)
        at = within + 8 * np.repeat(first[:-1], counts)
        window = self.codes[ids] << (32 - (at & 7) - lengths)
        out = np.zeros(int(first[-1]) + 4)
        for k in range(4):
            out += np.bincount((at >> 3) + k, (window >> (24 - 8 * k)) & 0xFF, len(out))
        return out[:-4].astype(np.uint8), first, within

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of runs that start at the bit offsets ``starts``, one after another.

        No run is longer than ``CHECKPOINT``; all runs advance together.
        """
        padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        steps = int(counts.max()) if len(counts) else 0
        out = np.zeros((len(starts), steps), np.int64)
        at, last = starts.astype(np.int64), 8 * len(data)
        for step in range(steps):
            code = (window[at >> 3] >> (32 - MAX_LENGTH - (at & 7))) & ((1 << MAX_LENGTH) - 1)
            out[:, step] = self.symbol[code]
            at = np.minimum(at + self.lengths[out[:, step]], last)
        return out[np.arange(steps) < counts[:, None]]
