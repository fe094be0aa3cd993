"""Words of Arrow text columns as 64-bit hashes, computed on whole byte buffers.

A word's hash is a polynomial over its bytes, read off running sums, so no
Python object is made for a word. Texts are handled in groups of about
``GROUP_BYTES`` and long texts in stretches of that size cut between words, so
memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

# Byte to lower-case byte, A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes between words: white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


class Words(NamedTuple):
    """The words of some consecutive rows; words of row i are ``first[i]:first[i + 1]``."""

    rows: range
    data: np.ndarray  # the rows' lower-cased bytes
    first: np.ndarray
    start: np.ndarray  # byte offsets in ``data``
    end: np.ndarray
    hash: np.ndarray
    stems: np.ndarray  # for each stem length, hash of the word's first so many bytes

    def last(self) -> np.ndarray:
        """For each word, the number of the first word after its row."""
        return np.repeat(self.first[1:], np.diff(self.first))

    def text(self, a: int, b: int) -> bytes:
        """Words a to b, joined by one space."""
        return b" ".join([self.data[s:e].tobytes() for s, e in zip(self.start[a:b], self.end[a:b])])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def grams(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive word hashes (rows are not kept apart)."""
    out = h[:max(len(h) - n + 1, 0)].copy()
    for j in range(1, n):
        out = out * np.uint64(FACTOR) + h[j:len(h) - n + 1 + j]
    return mixed(out)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the rows and their bytes; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    return offsets, np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        for i, base in enumerate((FACTOR, INVERSE)):
            steps = np.full(max(n + 1, GROUP_BYTES + 4096), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def _stretch(data, inside, bounds, stem_bytes):
    """Starts, ends, hashes and stem hashes of the words in one stretch; ``bounds`` are row borders in it."""
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    before[bounds], after[bounds - 1] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = _powers_to(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    back = inverse[start]
    whole = mixed((total[end] - total[start]) * back)
    stems = [mixed((total[np.minimum(start + n, end)] - total[start]) * back) for n in stem_bytes]
    return start, end, whole, np.array(stems, np.uint64).reshape(len(stem_bytes), len(start))


def words(texts: pa.Array, separator: np.ndarray, stem_bytes: tuple[int, ...] = ()) -> Iterator[Words]:
    """The lower-cased words of all rows, group by group in row order."""
    offsets, body = buffers(texts)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + GROUP_BYTES, "right")) - 1)
        data = LOWER[body[offsets[a]:offsets[b]]]
        inside, bounds = ~separator[data], offsets[a:b + 1] - offsets[a]
        parts, lo = [], 0
        while lo < len(data):
            hi = lo + GROUP_BYTES
            while hi < len(data) and inside[hi]:
                step = np.flatnonzero(~inside[hi:hi + 4096])
                hi += int(step[0]) if len(step) else 4096
            hi = min(hi, len(data))
            own = bounds[(bounds > lo) & (bounds < hi)] - lo
            s, e, whole, stems = _stretch(data[lo:hi], inside[lo:hi], own, stem_bytes)
            parts.append((s + lo, e + lo, whole, stems))
            lo = hi
        none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((len(stem_bytes), 0), np.uint64)
        start, end, whole, stems = parts[0] if len(parts) == 1 else (np.concatenate(x, axis=-1) for x in zip(none, *parts))
        yield Words(range(a, b), data, np.searchsorted(start, bounds), start, end, whole, stems)
        a = b
