"""Sorted runs of suffixes: front-coding, and merging with a loser tree that remembers common prefixes."""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, whose first ``known`` bytes are the same."""
    size = min(len(a), len(b)) - known
    if size <= 0:
        return known
    differ = int.from_bytes(a[known:known + size]) ^ int.from_bytes(b[known:known + size])
    return known + size - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """For sorted suffixes: the bytes each shares with the one before, all that follow, and how many of those are its own."""
    shared = [common_prefix(a, b) for a, b in zip([b"", *suffixes], suffixes, strict=False)]
    tails = [s[n:] for s, n in zip(suffixes, shared, strict=True)]
    return shared, b"".join(tails), [len(t) for t in tails]


def decoded(shared: list[int], tails: bytes, sizes: list[int]) -> Iterator[tuple[int, bytes]]:
    """(shared, suffix) for each suffix of a front-coded run."""
    last, at = b"", 0
    for known, size in zip(shared, sizes, strict=True):
        last = last[:known] + tails[at:at + size]
        at += size
        yield known, last


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """(prefix shared with the suffix before, run, suffix) in order, over all sorted runs.

    Every suffix in the tree knows its common prefix with the last one
    given out. Of two, the one that shares more comes first, without a look
    at the bytes; only if both share the same do they meet, and then behind
    what they share.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[bytes | None] = [None] * width
    shared = [0] * width
    losers = [0] * width

    def advance(run: int) -> None:
        shared[run], heads[run] = next(runs[run], (0, None)) if run < len(runs) else (0, None)

    def winner(a: int, b: int) -> tuple[int, int]:
        x, y = heads[a], heads[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        known = shared[a]
        if known != shared[b]:
            return (a, b) if known > shared[b] else (b, a)
        both = common_prefix(x, y, known)
        first, second = (a, b) if x[both:both + 1] <= y[both:both + 1] else (b, a)
        shared[second] = both
        return first, second

    for run in range(width):
        advance(run)
    playing = list(range(width))
    at = width // 2
    while len(playing) > 1:
        games = [winner(a, b) for a, b in zip(playing[::2], playing[1::2], strict=True)]
        losers[at:at + len(games)] = [loser for _, loser in games]
        playing = [best for best, _ in games]
        at //= 2
    best = playing[0]
    while heads[best] is not None:
        yield shared[best], best, heads[best]
        advance(best)
        node = (best + width) // 2
        while node:
            best, losers[node] = winner(best, losers[node])
            node //= 2
