"""Merging front-coded runs of sorted byte strings."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Run(NamedTuple):
    """Strings in ascending order.  String ``i`` starts with the first
    ``shared[i]`` bytes of the one before it; the rest of it is the next
    ``sizes[i]`` bytes of ``tails``."""

    shared: bytes
    sizes: bytes
    tails: bytes


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix, of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    differs = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (differs.bit_length() + 7) // 8


def _strings(run: Run) -> Iterator[tuple[int, bytes]]:
    text, at = b"", 0
    for shared, size in zip(run.shared, run.sizes):
        text = text[:shared] + run.tails[at:at + size]
        at += size
        yield shared, text


def merge(runs: list[Run]) -> Iterator[tuple[int, int, bytes]]:
    """All strings in ascending order, as ``(shared, run, string)``: the length
    of the prefix shared with the string before, and the run it comes from.

    A loser tree holds each run's next string with the length of the prefix that
    it shares with the last string given out.  Of two strings the one that shares
    more comes first; only if both share the same length are bytes compared, and
    only those behind it.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    streams = [_strings(run) for run in runs]
    # A player is (shared, run, string); an exhausted run shares -1 and always loses.
    spent = (-1, -1, b"")

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        both = common_prefix(a[2], b[2], a[0])
        if a[2][both:both + 1] <= b[2][both:both + 1]:
            return a, (both, b[1], b[2])
        return b, (both, a[1], a[2])

    def next_of(run: int) -> tuple:
        following = next(streams[run], None)
        return spent if following is None else (following[0], run, following[1])

    losers = [spent] * width
    level = [next_of(k) if k < len(runs) else spent for k in range(width)]
    while len(level) > 1:
        half = len(level) // 2
        for k in range(half):
            level[k], losers[half + k] = play(level[2 * k], level[2 * k + 1])
        del level[half:]
    winner = level[0]
    while winner[0] >= 0:
        yield winner
        node = (winner[1] + width) // 2
        winner = next_of(winner[1])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
