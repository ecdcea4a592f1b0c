"""Rolling hashes over bytes, as whole-array operations.

The hash of ``data[a:b]`` is the sum of ``value(byte) * base ** position`` modulo
2 ** 64, moved back to position 0. Prefix sums give it for any ``a`` and ``b``;
equal strings have equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; different inputs stay different."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


#: A 64-bit value for each byte.
VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** k`` and ``base ** -k`` modulo 2 ** 64 for k up to at least ``n``."""
    if base not in _powers or len(_powers[base][0]) <= n:
        size = max(n + 1, 1 << 16)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers[base] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[base]


class Rolling:
    """Hashes of substrings of one byte array."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        self.up, self.down = powers(base, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * self.up[:len(data)], out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each substring of ``width`` bytes, by its start."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.down[:n] if n > 0 else np.empty(0, np.uint64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of ``data[starts:ends]``, spread together with the lengths."""
        h = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mix(h + (ends - starts).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by the first one's place."""
    n = len(values)
    if n < width:
        return np.empty(0, values.dtype)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    grid = padded.reshape(blocks, width)
    left = np.minimum.accumulate(grid, axis=1).ravel()
    right = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])
