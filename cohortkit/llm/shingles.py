"""Word shingles of one text as 64-bit hashes, computed with numpy inside tasks.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; ASCII capitals count as small letters.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = [9, 10, 11, 12, 13, 32]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values (multiply and xor-shift)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[_WHITE] = 0
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Tables:
    """Powers of the hash base, grown to the longest text seen by this process."""

    codes = _byte_codes()
    up = _powers(_BASE, 1 << 12)
    down = _powers(_INVERSE, 1 << 12)

    @classmethod
    def cover(cls, n: int) -> None:
        if n > len(cls.up):
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    raw = np.frombuffer(text, np.uint8)
    values = _Tables.codes[raw]
    solid = np.zeros(len(raw) + 1, bool)
    solid[1:] = values != 0
    starts = np.flatnonzero(solid[1:] & ~solid[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64)
    _Tables.cover(len(raw))
    values *= _Tables.up[: len(raw)]
    return mix(np.add.reduceat(values, starts) * _Tables.down[starts])


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word windows; a shorter text is one window."""
    words = word_hashes(text)
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        total = mix(total * np.uint64(_BASE) + words[k : len(words) - span + 1 + k])
    return np.unique(total)
