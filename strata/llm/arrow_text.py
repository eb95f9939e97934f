"""Vectorised access to the words and bytes of Arrow string columns.

A text is handled as its UTF-8 bytes.  All functions work on whole batches
and keep memory in proportion to one slice of a batch (``slices``), so a
batch of long texts is never expanded at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
LONG_WORD = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Letters and digits of any script; ASCII punctuation and controls separate.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, or binary values, and the bounds of each; NULL is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts of about ``size`` bytes each."""
    _, bounds = utf8(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end byte of each word, and each text's first word.

    A word is a maximal run of bytes for which ``inside`` is true within one
    text.  The third result has one more entry than there are texts.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    hit = inside[data]
    opens, closes = hit.copy(), hit.copy()
    opens[1:] &= ~hit[:-1]
    closes[:-1] &= ~hit[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    opens[filled] = hit[filled]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    closes[last] = hit[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same in every process.

    All spans advance together, one byte a step; the rest of the few spans
    over ``LONG_WORD`` bytes is digested span by span.
    """
    out = mix((ends - starts).astype(np.uint64) * _ODD)
    left = np.argsort(starts - ends, kind="stable")  # longest first: the spans still open are a prefix
    lengths = (ends - starts)[left]
    for i in left[: np.searchsorted(-lengths, -LONG_WORD, "left")]:
        rest = hashlib.blake2b(data[starts[i] + LONG_WORD : ends[i]].tobytes(), digest_size=8)
        out[i] ^= np.uint64(int.from_bytes(rest.digest(), "little"))
    for step in range(min(LONG_WORD, int(lengths[0]) if len(lengths) else 0)):
        left = left[: np.searchsorted(-lengths[: len(left)], -step, "left")]
        out[left] = (out[left] ^ data[starts[left] + step]) * _MIX_1 + _ODD
    return mix(out)


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words within each text.

    A text with fewer words, but not none, has one window of all its words.
    Returns the hashes and each text's first window.
    """
    counts = np.diff(first)
    windows = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    at = np.concatenate([[0], np.cumsum(windows)])
    text = np.repeat(np.arange(len(counts)), windows)
    begin = first[text] + np.arange(at[-1]) - at[text]
    out = np.zeros(at[-1], np.uint64)
    for k in range(width):
        there = begin + k < first[text + 1]
        word = hashes[np.minimum(begin + k, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = np.where(there, mix(out * _ODD + word), out)
    return out, at


def fold_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column whose rows are ``values`` cut at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
