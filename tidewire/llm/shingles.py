"""Hashes of words and of word shingles, computed on whole byte blocks.

Words are runs of bytes outside 0x20 and 0x09-0x0D, with A-Z lower-cased.  A
document's shingles are its windows of ``width`` words; a document with fewer
words has one shingle, the whole sequence; one without words has none.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
_SEGMENT = 1 << 20
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
        return x ^ (x >> _U(31))


def _stream(n: int, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=_U) + _U(seed)) * _U(0x9E3779B97F4A7C15))


_BASE = 0x5851F42D4C957F2F
_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII byte that is no letter.
NO_LETTER = np.arange(256) < 128
NO_LETTER[[*range(65, 91), *range(97, 123)]] = False
_CODE = _stream(256, 17)
_CODE[65:91] = _CODE[97:123]
_PLACE = _stream(64, 1_000) | _U(1)


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, _U)
    steps[:1] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(steps)


_UP, _DOWN = powers(_BASE, _SEGMENT + 1), powers(_INVERSE, _SEGMENT + 1)


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts written without spaces begin: kana and Han
    (U+3000 to U+9FFF) and Thai, Lao (U+0E00 to U+0EFF)."""
    thai = np.zeros(len(data), bool)
    thai[:-1] = (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    return np.flatnonzero(thai | (data >= 0xE3) & (data <= 0xE9))


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE,
               unspaced: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each document's first
    word (one more entry than documents).  ``between`` marks the bytes that
    separate words.  With ``unspaced``, each character of a script written
    without spaces is a word."""
    inside = ~between[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[:-1] = inside
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    if unspaced:
        alone = _unspaced(data)
        cuts[alone] = cuts[alone + 3] = True
    begin = opens & (~closes | cuts)
    end = closes & (~opens | cuts)
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE,
                longest: int | None = None, unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the index of each document's first word.
    With ``longest``, words count as equal if that many first bytes are."""
    starts, ends, first = word_spans(data, offsets, between, unspaced)
    if longest:
        ends = np.minimum(ends, starts + longest)
    hashes = np.empty(len(starts), _U)
    at = 0
    with np.errstate(over="ignore"):
        while at < len(starts):
            low = starts[at]
            to = max(int(np.searchsorted(ends, low + _SEGMENT, side="right")), at + 1)
            size = int(ends[to - 1] - low)
            up, down = (_UP, _DOWN) if size <= _SEGMENT else (powers(_BASE, size), powers(_INVERSE, size))
            total = np.zeros(size + 1, _U)
            np.cumsum(_CODE[data[low:low + size]] * up[:size], out=total[1:])
            s, e = starts[at:to] - low, ends[at:to] - low
            hashes[at:to] = mix((total[e] - total[s]) * down[s] + (e - s).astype(_U))
            at = to
    return hashes, first


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """A hash per shingle in text order, and the index of each document's
    first shingle (one more entry than documents)."""
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.zeros(len(first), np.int64)
    np.cumsum(sizes, out=starts[1:])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], sizes)
    short = np.repeat(np.where(counts < width, counts, width), sizes)
    padded = np.concatenate([words, np.zeros(width, _U)])
    total = short.astype(_U)
    with np.errstate(over="ignore"):
        for k in range(width):
            total += np.where(k < short, padded[at + k], _U(0)) * _PLACE[k]
    return mix(total), starts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH, unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes in ascending order, and the
    index of each document's first one (one more entry than documents)."""
    values, starts = shingle_hashes(*word_hashes(data, offsets, unspaced=unspaced), width)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    kept = np.zeros(len(values) + 1, np.int64)
    np.cumsum(new, out=kept[1:])
    return values[new], kept[starts]


def signatures(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """MinHash coordinates, one row per document.  The lowest six bits name the
    coordinate, so a value alone says which coordinate it belongs to.  Only
    for documents that have shingles."""
    scale, shift = _stream(size, 5_000) | _U(1), _stream(size, 9_000)
    rows = np.empty((len(starts) - 1, size), _U)
    with np.errstate(over="ignore"):
        for k in range(size if len(rows) else 0):
            rows[:, k] = np.minimum.reduceat(values * scale[k] + shift[k], starts[:-1]) & ~_U(63) | _U(k)
    return rows
