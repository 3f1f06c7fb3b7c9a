"""Fixed-length byte strings of texts, gathered in runs that different texts cut alike."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from comanda.llm.shingles import mix, powers


class Runs(NamedTuple):
    """Runs of consecutive strings: what chose them, the hash of all their bytes, the first start and how many."""

    gram: np.ndarray
    whole: np.ndarray
    start: np.ndarray
    n: np.ndarray


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of ``data`` follows."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][:len(data)], out=total[1:])
    return total


def hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches from start to end."""
    return mix((total[end] - total[start]) * powers(len(total))[1][start] + (end - start).astype(np.uint64))


def runs(total: np.ndarray, length: int, gram: int) -> Runs:
    """All strings of ``length`` bytes in runs that share the gram of ``gram`` bytes with the smallest hash.

    A string's gram depends on the string alone, so equal strings anywhere have
    equal grams, at the same place. Strings of one run hold it at different
    places, so they are all different, also in periodic text. A text shorter
    than ``length`` has no runs.
    """
    n = len(total) - length
    if n <= 0:
        return Runs(*(np.zeros(0, np.int64) for _ in range(4)))
    at = np.arange(len(total) - gram)
    own = low = hashes(total, at, at + gram)
    width, reach = 1, length - gram + 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[reach - width:reach - width + n])
    start = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (own[:n - 1] == low[:-1])]))
    many = np.diff(np.append(start, n))
    return Runs(low[start].view(np.int64), hashes(total, start, start + many - 1 + length).view(np.int64), start, many)
