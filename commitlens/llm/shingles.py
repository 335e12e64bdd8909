"""Sets of word n-grams as sorted 64-bit hashes, computed for a whole batch of texts at once.

Words are runs of anything but space and the control characters tab to carriage return; A-Z counts
as a-z. Hashes are polynomial sums modulo 2**64 with a final mix, so they depend on the words alone
and are the same in every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Words of a shingle unless the caller names another number.
SHINGLE_WORDS = 4

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SEPARATORS = [0x20, *range(0x09, 0x0E)]


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_IS_WORD = ~np.isin(np.arange(256), _SEPARATORS)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    if n:
        powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in a byte string."""
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; fewer than `shingle_words` words make one shingle, none make none."""
    _, words = word_hashes(np.frombuffer(text, dtype=np.uint8))
    if not len(words):
        return words
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = total * _BASE + words[i : i + count]
    return np.unique(mix(total))


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The shingle set of every text; a null text has an empty one."""
    return [shingle_set(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
