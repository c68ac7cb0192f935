"""Weighted MinHash signatures of texts by throwing darts."""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np

SHINGLE_WORDS = 5
COORDINATES = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits for each 64-bit value."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        return value


@functools.lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingles(texts: list[str | None], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` lower-cased words, and the number of them in each text.

    A shorter text that has words is one run.
    """
    known = _word_hashes()
    if len(known) > 1_000_000:
        known.clear()
    split = [(text or "").lower().split() for text in texts]
    split = [w if not w or len(w) >= words else w + [""] * (words - len(w)) for w in split]
    sizes = np.array([len(w) for w in split], np.int64)
    hashes = np.fromiter((known[w] for ws in split for w in ws), np.uint64, int(sizes.sum()))
    counts = np.maximum(sizes - words + 1, 0)
    starts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    total = np.zeros(len(starts), np.uint64)
    for i in range(words):
        total = mixed(total + hashes[starts + i] + _STEP)
    return total, counts


def _numbered(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How many equal values of the same owner come before each."""
    order = np.lexsort((values, owner))
    same = (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    at = np.arange(len(values))
    first = np.maximum.accumulate(np.where(np.concatenate([[False], same]), 0, at)) if len(values) else at
    numbers = np.empty(len(values), np.int64)
    numbers[order] = at - first
    return numbers


def unit_cells(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's cells, one for every occurrence of a shingle, and the number of them in each text.

    Two texts share as many cells as the smaller counts of their common shingles add up to.
    """
    values, weights = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), weights)
    return mixed(values + _numbered(values, owner).astype(np.uint64) * _STEP), weights


def signatures(texts: list[str | None], coordinates: int = COORDINATES) -> tuple[np.ndarray, np.ndarray]:
    """A signature for each text, and its weight: the number of its shingles.

    A shingle that occurs w times is a region of width w, made of unit
    cells. Darts hit a cell at random heights, the same in every text that
    has the cell, and each dart belongs to a random coordinate, which keeps
    its lowest dart. Two texts then agree in a coordinate with a chance
    equal to their weighted Jaccard similarity. Only darts below a height
    are thrown, so that a text gets about ``coordinates`` * (log + 2) of them
    whatever its length; where a coordinate stays empty the height doubles.
    Texts without words get zeros.
    """
    cells, weights = unit_cells(texts)
    owner = np.repeat(np.arange(len(texts)), weights)
    lowest = np.full(len(texts) * coordinates, np.inf)
    result = np.zeros(len(texts) * coordinates, np.uint64)
    height = coordinates * (math.log(coordinates) + 2) / np.maximum(weights, 1)
    todo = weights > 0
    while todo.any():
        live = todo[owner]
        cell, of = cells[live], owner[live]
        top, at, number = height[of], np.zeros(len(cell)), 0
        while len(cell):
            number += 1
            dart = mixed(cell + np.uint64(number * int(_STEP) & (1 << 64) - 1))
            at = at - np.log((dart >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
            below = at <= top
            cell, of, top, at, dart = cell[below], of[below], top[below], at[below], mixed(dart[below])
            place = of * coordinates + (dart % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(lowest, place, at)
            won = lowest[place] == at
            result[place[won]] = dart[won]
        todo = todo & np.isinf(lowest.reshape(-1, coordinates)).any(axis=1)
        height = np.where(todo, height * 2, height)
    return result.reshape(-1, coordinates), weights


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts, each given by its distinct shingles and their counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(a[1].sum() + b[1].sum() - shared, 1))
