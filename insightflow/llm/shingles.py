"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Upper-case ASCII letters count as lower-case ones; space and the controls from tab to carriage return part words.
_LETTER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64) + np.uint64(1)
_IN_WORD = np.array([not (c == 32 or 9 <= c <= 13) for c in range(256)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > CHUNK:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def shingle_sets(texts: Iterable[str | None], length: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles of ``length`` words.

    A text with fewer words has its whole word sequence as its only shingle; one without words none.
    """
    up, down = powers(_BASE, CHUNK + 2), powers(_BASE_INVERSE, CHUNK + 2)
    for chunk in _chunks(texts):
        data = np.frombuffer(b" ".join(chunk) + b" ", np.uint8)
        if len(data) >= len(up):
            up, down = powers(_BASE, len(data) + 1), powers(_BASE_INVERSE, len(data) + 1)
        inside = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        starts, ends = edges[::2], edges[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * up[: len(data)])])
        words = _mix((total[ends] - total[starts]) * down[starts])
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in chunk]))
        runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
        for i in range(length):
            runs = runs * np.uint64(_BASE) + words[i : i + len(runs)]
        runs = _mix(runs)
        for low, high in zip(bounds, bounds[1:]):
            if high - low >= length:
                yield np.unique(runs[low : high - length + 1])
            else:
                whole = np.uint64(high - low)
                with np.errstate(over="ignore"):
                    for word in words[low:high]:
                        whole = whole * np.uint64(_BASE) + word
                yield _mix(np.array([whole] if high > low else [], np.uint64))
