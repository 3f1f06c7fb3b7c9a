"""Stretches of a text that repeat with a period of some words, and texts without the repetitions.

Two equal words, one period apart, belong to a run if the words around them agree
for long enough. A stretch of two periods holds two neighbouring multiples of its
period, so only those places are looked at for each period: n/1 + n/2 + n/3 ...
places for n words. How far two places agree is answered without reading on:

* only places whose remainder is in a difference cover are sorted by the words that
  follow them, a fifth of all places;
* two places reach such places after at most 30 steps, whose words are compared;
* from there, the smallest value between both in the list of common lengths is the
  answer, and a table of minima for each power of two has it in two reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from comanda.llm.shingles import IS_SPACE, SLICE_BYTES, mix, slices, text_bytes
from comanda.llm.tokens import output_schema
from comanda.llm.windows import hashes, prefix_hashes

#: Every distance modulo SPAN is the difference of two of these remainders.
SPAN, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
PLACE = np.full(SPAN, -1)
PLACE[COVER] = np.arange(len(COVER))
#: Steps after which places with two given remainders are both in the cover.
STEPS = np.array([[min((d - a) % SPAN for d in COVER if (d - a + b) % SPAN in COVER) for b in range(SPAN)]
                  for a in range(SPAN)])

#: Pairs of places compared at a time.
PAIRS = 1 << 20

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>"


class CommonLengths:
    """How many words agree from two places on. The last word must occur only once."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Agreeing words from a and b on, up to a limit for each."""
        length, open_ = np.zeros(len(a), np.int64), np.flatnonzero(limit > 0)
        while len(open_):
            at = length[open_]
            open_ = open_[self.words[a[open_] + at] == self.words[b[open_] + at]]
            length[open_] += 1
            open_ = open_[length[open_] < limit[open_]]
        return length

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranks of the places in the cover, and minima of the blocks that neighbours share, level after level."""
        n = len(self.words)
        places = np.arange(n)
        places = places[PLACE[places % SPAN] >= 0]
        padded = np.concatenate([self.words, np.zeros(SPAN, np.uint64)])
        block = np.zeros(len(places), np.uint64)
        for i in range(SPAN):
            block = mix(block + padded[places + i])
        ranks = [np.unique(block, return_inverse=True)[1]]
        while ranks[-1].max() + 1 < len(places):
            later = np.full(len(places), -1)
            step = len(COVER) << (len(ranks) - 1)
            later[:-step] = ranks[-1][step:]
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + later + 1, return_inverse=True)[1])
        order = np.empty(len(places), np.int64)
        order[ranks[-1]] = np.arange(len(places))
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for level in reversed(range(len(ranks) - 1)):
            same = ranks[level][a] == ranks[level][b]
            for x, step in ((shared, 1), (a, len(COVER)), (b, len(COVER))):
                x[same] += step << level
        minima = [shared]
        while (width := 1 << (len(minima) - 1)) * 2 <= len(shared):
            minima.append(np.minimum(minima[-1][:-width], minima[-1][width:]))
        return ranks[-1], np.concatenate(minima), np.cumsum([0, *map(len, minima)])

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Agreeing words from each a and b on; a and b are never the same place."""
        steps = STEPS[a % SPAN, b % SPAN]
        length = self._compare(a, b, steps)
        met = np.flatnonzero(length == steps)
        met = met[self.words[a[met] + length[met]] == self.words[b[met] + length[met]]]
        if len(met):
            ranks, minima, level_starts = self._sorted
            x, y = a[met] + steps[met], b[met] + steps[met]
            x, y = (ranks[p // SPAN * len(COVER) + PLACE[p % SPAN]] for p in (x, y))
            low, gap = np.minimum(x, y), np.abs(x - y)
            level = np.frexp(gap.astype(float))[1] - 1
            start = level_starts[level]
            length[met] += SPAN * np.minimum(minima[start + low], minima[start + low + gap - (1 << level)])
            length[met] += self._compare(a[met] + length[met], b[met] + length[met], np.full(len(met), SPAN))
        return length


def _equal_pairs(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places k * p with the same word at (k + 1) * p, and their p, for all periods p up to ``longest``."""
    n = len(words)
    root = min(longest, int(n ** 0.5))
    for p in range(1, root + 1):
        at = np.flatnonzero(words[:-p:p][:(n - 1) // p] == words[p::p]) * p
        yield at, np.full(len(at), p)
    for k in range(n // (root + 1)):  # few multiples of a long period fit, so all long periods go together
        last = min(longest, (n - 1) // (k + 1))
        if last > root:
            p = np.arange(root + 1, last + 1)
            p = p[words[k * p] == words[(k + 1) * p]]
            yield k * p, p


def find_runs(words: np.ndarray, longest: int, least: int) -> np.ndarray:
    """Rows of (start, end, period) of all runs, by start and then period.

    ``words`` are 64-bit values that stand for words; those that occur once, such
    as the last one, end every run. No period is longer than ``longest``.
    """
    n = len(words)
    after, before = CommonLengths(words), CommonLengths(np.concatenate([words[-2::-1], ~words[-1:]]))
    found, waiting = np.zeros((0, 3), np.int64), []

    def changes(rows: np.ndarray) -> np.ndarray:
        return np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[:len(rows)]

    def measured() -> np.ndarray:
        at, p = (np.concatenate(x) for x in zip(*waiting, strict=True))
        end = at + p + after.of(at, at + p)
        start = at - before.of(n - 1 - at, n - 1 - at - p) if n > 1 else at
        keep = end - start >= np.maximum(least, 2 * p)
        runs = np.stack([start, end, p], axis=1)[keep]
        runs = np.concatenate([found, runs[changes(runs)]])
        # The same stretch also repeats with multiples of its period.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        return runs[changes(runs[:, :2])]

    size = 0
    for pair in _equal_pairs(words, longest):
        waiting.append(pair)
        size += len(pair[0])
        if size > PAIRS:
            found, waiting, size = measured(), [], 0
    if size:
        found = measured()
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and ends of all words; no word spans two texts."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    return (np.flatnonzero(~space[1:] & (space[:-1] | edge)), np.flatnonzero(~space[:-1] & (space[1:] | edge)))


def _word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, case kept, computed for about SLICE_BYTES at a time."""
    values, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, side="right")))
        base = starts[first]
        values[first:last] = hashes(prefix_hashes(data[base:ends[last - 1]]), starts[first:last] - base, ends[first:last] - base)
        first = last
    return values


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray, rows: int) -> pa.Array:
    """For each row, its words joined by single spaces; ``texts`` has the row of each word."""
    size = ends - starts + 1
    total = np.cumsum(size)
    source = np.repeat(starts - (total - size), size) + np.arange(total[-1] if len(total) else 0)
    last = np.ones(len(starts), bool)
    last[:-1] = texts[1:] != texts[:-1]
    letters = np.append(data, np.uint8(32))[source]
    letters[total - 1] = 32
    kept = np.ones(len(letters), bool)
    kept[total[last] - 1] = False
    offsets = np.append(0, np.cumsum(size - last))[np.searchsorted(texts, np.arange(rows + 1))]
    return pa.Array.from_buffers(pa.string(), rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters[kept])])


def _runs_of_texts(data: np.ndarray, offsets: np.ndarray, least: int) -> list[pa.Array]:
    """The columns runs and collapsed for some texts, given as bytes and offsets."""
    rows = len(offsets) - 1
    starts, ends = _word_places(data, offsets)
    first = np.searchsorted(starts, offsets)
    many = np.diff(first)
    text = np.repeat(np.arange(rows), many)
    # A value of its own follows each text, so no run spans two.
    place = np.arange(len(starts)) + text
    words = mix(~np.arange(len(starts) + rows, dtype=np.uint64))
    words[place] = _word_values(data, starts, ends)
    runs = find_runs(words, int(many.max(initial=0)) // 2, least)
    begin = first[:-1] + np.arange(rows)
    owner = np.searchsorted(begin, runs[:, 0], side="right") - 1

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    keep = np.cumsum(change)[place] == 0
    spans = pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0] - begin[owner], runs[:, 1] - runs[:, 0], runs[:, 2])],
                                       ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), spans)
    return [listed, _collapsed(data, starts[keep], ends[keep], text[keep], rows)]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The other columns but text, runs and collapsed: where each text repeats itself, and the text without that.

    Words are what stands between spaces, tabs and line ends. A run is a stretch of
    at least ``least`` words, and of two periods or more, in which words one period
    apart are equal, and which no neighbour continues. Its period is the smallest one
    it has. Runs have a start (counted in words), length and period, are listed by
    start and then period, and may overlap. The collapsed text keeps the first period
    of each run, and all words outside runs, joined by single spaces.

    Each text is searched as a whole, and short ones together; memory grows with the longest
    text. A null or empty text has no runs and an empty collapsed text. Columns
    called runs or collapsed are replaced. Repeated rows stay. Empty input gives no rows.
    """
    others = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                at = offsets[a:b + 1]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in others), *_runs_of_texts(data[at[0]:at[-1]], at - at[0], least)],
                    [*others, "runs", "collapsed"])

    return docs.select(*others, "text").mapInArrow(search, output_schema(docs, others, RUNS, "collapsed string"))


def run_report(docs: DataFrame, least: int = 12) -> DataFrame:
    """For each document, its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Columns: doc_id, n_runs, start, length, period and exponent_milli of the longest
    run (the first of equals; null without runs), runs_sha256 and collapsed_sha256.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    period = -F.col("longest.short")
    return collapse_runs(docs.select("doc_id", "text"), least).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"), period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
