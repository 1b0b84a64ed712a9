"""Byte-window arithmetic behind repeated-passage removal: rolling hashes and runs of windows.

Every function works on one text at a time with numpy and knows nothing of
Spark. A *window* is a string of ``length`` bytes. The windows of a text are cut
into *runs*: consecutive windows that share the same smallest ``length // 2``-byte
gram. That gram depends on the window's bytes alone, so equal windows always
carry the same gram at the same offset, wherever they lie.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_POSITION = np.uint64(0xFFFFFFFF)

#: Windows hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 19


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, CHUNK + 4096)
_DOWN = _powers(_UNBASE, CHUNK + 4096)


def _prefix(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the byte polynomial: ``out[j] - out[i]`` covers ``data[i:j]``."""
    out = np.empty(len(data) + 1, dtype=np.uint64)
    out[0] = 0
    np.cumsum(_BYTE_CODES[data] * _UP[: len(data)], out=out[1:])
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= _MIX
    return x ^ (x >> np.uint64(29))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


def window_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(gram, content, first, last)`` of every run of windows in ``data``.

    ``gram`` hashes the gram that the run's windows share; ``content`` hashes all
    bytes under the run together with the gram's place in it, so two runs with
    the same ``content`` hold the same windows. ``first`` and ``last`` are the
    starts of the run's first and last window. A text shorter than ``length``
    has no runs.
    """
    size = length // 2
    parts = []
    whole = np.frombuffer(data, dtype=np.uint8)
    for at in range(0, len(whole) - length + 1, CHUNK):
        part = whole[at : at + CHUNK + length - 1]
        sums = _prefix(part)
        grams = _mixed((sums[size:] - sums[:-size]) * _DOWN[: len(part) - size + 1])
        # Hash above, position below: the minimum is the leftmost smallest gram.
        ranked = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        place = (_sliding_min(ranked, length - size + 1) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:] - 1, len(place) - 1]
        place = place[first]
        content = (sums[last + length] - sums[first]) * _DOWN[first]
        shape = ((place - first) * length + (last - first)).astype(np.uint64)
        parts.append((grams[place], _mixed(content ^ _mixed(shape + np.uint64(1))), first + at, last + at))
    if not parts:
        none = np.empty(0, dtype=np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def window_hashes(data: bytes, first: int, last: int, length: int) -> np.ndarray:
    """Hashes of the windows starting at ``first`` to ``last``, both included."""
    out = []
    for at in range(first, last + 1, CHUNK):
        to = min(last, at + CHUNK - 1)
        sums = _prefix(np.frombuffer(data, dtype=np.uint8, count=to - at + length, offset=at))
        out.append(_mixed((sums[length:] - sums[:-length]) * _DOWN[: to - at + 1]))
    return np.concatenate(out)
