"""Hashed word and character n-gram features of many texts at once, computed over their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

#: Bytes of text whose features are computed at once.
PORTION = 1 << 20
#: What follows each text, so that no n-gram of up to three bytes holds characters of two texts.
_END = b"\0\0"
_SPACE = np.zeros(256, bool)
_SPACE[[0, 32, 9, 10, 11, 12, 13]] = True
_POWERS = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)


def _spread(h: np.ndarray, bits: int) -> np.ndarray:
    """The top ``bits`` bits of a multiplicative hash."""
    return (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def ngrams(data: np.ndarray, bits: int, size: int = 3) -> np.ndarray:
    """A bucket for every byte at which an n-gram of ``size`` bytes ends; shorter at the start."""
    codes = data.astype(np.uint32)
    h = codes.copy()
    for back in range(1, size):
        h[back:] += codes[:-back] << np.uint32(8 * back) if back < 4 else codes[:-back] * _POWERS[back]
    return _spread(h, bits)


def words(data: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and the place of its first byte.

    A word that repeats the one before it goes to bucket 0, whatever it is, and no other does.
    """
    space = _SPACE[data]
    inside = ~space
    starts = np.flatnonzero(inside & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint32), starts
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if place is None:
        first = np.zeros(len(data), np.int64)
        first[starts] = np.diff(np.concatenate([[0], starts]))
        place = np.arange(len(data)) - np.cumsum(first)
    weighted = (data.astype(np.uint32) + np.uint32(1)) * _POWERS[place & 63] * inside
    h = np.add.reduceat(weighted, starts, dtype=np.uint32)
    buckets = np.maximum(_spread(h, bits), 1)
    repeats = np.concatenate([h[1:] == h[:-1], [False]])
    repeats[np.searchsorted(starts, np.flatnonzero(data == 0)) - 1] = False  # the first word of the next text
    buckets[1:][repeats[:-1]] = 0
    return buckets, starts


def portions(texts: list[str | None]):
    """Row ranges and their texts' bytes, each text followed by two zero bytes: ``(start, end, data, offsets)``.

    A portion is about PORTION bytes, or one longer text.
    """
    start, size, parts = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass") + _END
        if parts and size + len(raw) > PORTION:
            yield _portion(start, parts)
            start, size, parts = i, 0, []
        parts.append(raw)
        size += len(raw)
    if parts:
        yield _portion(start, parts)


def _portion(start: int, parts: list[bytes]):
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return start, start + len(parts), np.frombuffer(b"".join(parts), np.uint8), offsets
