"""Hashes of words and word runs, computed with numpy over a text's UTF-8 bytes.

A word is a run of bytes other than ASCII white space.  Texts of any length
are hashed whole; long ones are cut at white space into slices so that the
working arrays stay small.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SLICE = 1 << 20
_powers = {int(b): np.ones(1, dtype=np.uint64) for b in (_BASE, _INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a finaliser of multiply and shift steps)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers[int(base)]
    if len(known) < n:
        steps = np.full(max(n, _SLICE), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


def _hash_slice(data: np.ndarray) -> np.ndarray:
    space = SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # A byte's place in its word decides its factor: powers by place in the slice, divided by the start's.
    terms = np.where(space, np.uint64(0), data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data))
    return mix(np.add.reduceat(terms, starts) * _power(_INVERSE, len(data))[starts])


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """One 64-bit hash per word, in order; equal words have equal hashes."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text
    data = np.frombuffer(raw, dtype=np.uint8)
    parts, at = [], 0
    while len(data) - at > _SLICE:
        end = at + _SLICE
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        parts.append(_hash_slice(data[at:end]))
        at = end
    parts.append(_hash_slice(data[at:]))
    return np.concatenate(parts)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words; a shorter text is one run of all its words."""
    if not len(words):
        return words
    length = min(length, len(words))
    n = len(words) - length + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = mix(total + words[k:k + n])
    return total
