"""Sets of hashed word shingles, and their MinHash bands and odd sketches, with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

BANDS, ROWS = 32, 5
ODD_BITS = 512
_M = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SEEDS = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * _M)
_FACTORS, _SHIFTS = _SEEDS[: BANDS * ROWS, None] | np.uint64(1), _SEEDS[BANDS * ROWS:, None]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words, A-Z in lower case.

    A text with fewer words gives its whole sequence as one; without words the set is empty.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    words = min(words, len(parts))
    out = h[: len(h) - words + 1]
    for k in range(1, words):
        out = mixed(out + _M) + h[k: len(h) - words + 1 + k]
    return np.unique(mixed(out))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value under each of BANDS * ROWS hash functions (a set that is not empty)."""
    parts = [(shingles[i:i + 2048] * _FACTORS + _SHIFTS).min(axis=1) for i in range(0, len(shingles), 2048)]
    return np.min(parts, axis=0)


def bands(mins: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ROWS minima."""
    rows = mins.reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64) * _M
    for k in range(ROWS):
        out = mixed(out + _M) + rows[:, k]
    return mixed(out).view(np.int64)


def odd_sketch(mins: np.ndarray) -> np.ndarray:
    """Parity of how many minima fall on each of ODD_BITS bits, as 64-bit words."""
    bit = mixed(mins + np.arange(len(mins), dtype=np.uint64) * _M) % np.uint64(ODD_BITS)
    parity = np.bincount(bit.astype(np.int64), minlength=ODD_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def odd_limit(similarity: float) -> int:
    """Differing bits to expect between odd sketches of two sets as similar as given."""
    changed = 2 * BANDS * ROWS * (1 - similarity)
    return int(ODD_BITS / 2 * (1 - (1 - 2 / ODD_BITS) ** changed))
