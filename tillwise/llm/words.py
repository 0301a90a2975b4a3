"""Word and shingle hashing on UTF-8 bytes, shared by the text operators."""

from __future__ import annotations

import numpy as np

# A-Z become a-z, every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# One random odd 64-bit value per byte, fixed so that hashes agree everywhere.
_BYTE_VALUES = np.random.default_rng(20240229).integers(
    1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no value is merged)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


# Bytes hashed at once; longer texts are cut between words.
_BLOCK = 1 << 18
_UP = _powers(int(_MULTIPLIER), _BLOCK)
_DOWN = _powers(pow(int(_MULTIPLIER), -1, 1 << 64), _BLOCK)


def _block_hashes(raw: bytes) -> np.ndarray:
    """Hash of each word: its byte values times rising powers, from differences of running sums."""
    codes = np.frombuffer(raw, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    if len(codes) <= _BLOCK:
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * _UP[:len(codes)], out=sums[1:])
        return mix((sums[end] - sums[start]) * _DOWN[start])
    # a single word longer than a block
    return mix(np.array([(_BYTE_VALUES[codes[a:b]] * _powers(int(_MULTIPLIER), b - a)).sum(
        dtype=np.uint64) for a, b in zip(start, end)], dtype=np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each white-space separated word, A-Z taken as a-z."""
    raw = text.encode("utf-8", "replace").translate(LOWER)
    if len(raw) <= _BLOCK:
        return _block_hashes(raw)
    parts, at = [], 0
    while at < len(raw):
        cut = len(raw)
        if cut - at > _BLOCK:
            cut = max(raw.rfind(c, at, at + _BLOCK) for c in b" \t\n\v\f\r") + 1
            if cut <= at:
                ends = [k for c in b" \t\n\v\f\r" if (k := raw.find(c, at)) >= 0]
                cut = min(ends) + 1 if ends else len(raw)
        parts.append(_block_hashes(raw[at:cut]))
        at = cut
    return np.concatenate(parts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` words in a row; fewer words count as one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total = total * _MULTIPLIER + words[i:i + n]
        total ^= total >> np.uint64(29)
    found = np.sort(mix(total))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
