"""Long byte strings that occur more than once, in any texts, and their removal.

Suffixes that start a run of strings are kept in sorted arrays. An index is a
family of such arrays: a new batch of texts gets an array of its own, and two
arrays of the same number of batches are merged, so there are only as many as
the logarithm of the batches. Arrays are scanned together for suffixes that
share the start of a run; these are the only places where a long match can be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from comanda.llm.shingles import text_bytes
from comanda.llm.tokens import output_schema
from comanda.llm.windows import hashes, prefix_hashes, runs
from comanda.session import run_dir
from comanda.sources.store import write_and_read

#: Bytes whose smallest hash in a string decides its run.
GRAM = 40
#: Different runs with the same gram that one task compares by itself.
TOGETHER = 20_000

RUN = "gram long, whole long, start int, n int"
#: What tells a text: its hash and length. Equal texts are cut alike.
TEXT = ["key", "size"]
SPAN = "key long, size int, start int, stop int"


def text_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of ``length``-byte strings in every text, with the text's key, size and copy."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first in range(0, batch.num_rows, 256):
                last = min(first + 256, batch.num_rows)
                found = [runs(prefix_hashes(data[a:b]), length, GRAM)
                         for a, b in zip(offsets[first:last], offsets[first + 1:last + 1], strict=True)]
                row = pa.array(np.repeat(np.arange(first, last), [len(r.n) for r in found]))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(row) for c in ("key", "size", "copy")), pa.array(columns[0], pa.int64()),
                     pa.array(columns[1], pa.int64()), pa.array(columns[2].astype(np.int32)),
                     pa.array(columns[3].astype(np.int32))], ["key", "size", "copy", "gram", "whole", "start", "n"])

    return texts.mapInArrow(rows, f"key long, size int, copy long, {RUN}")


class SuffixIndex:
    """Sorted arrays of the suffixes that start runs, in levels of 1, 2, 4, ... batches."""

    def __init__(self, folder: str, length: int):
        self.folder, self.length = folder, length
        self.levels: list[tuple[int, DataFrame]] = []
        self.written = 0

    def _write(self, arrays: DataFrame) -> DataFrame:
        sums = arrays.groupBy("gram", "whole").agg(F.sum("copies").alias("copies"))
        self.written += 1
        return write_and_read(arrays.sparkSession, sums.sortWithinPartitions("gram", "whole"),
                              f"{self.folder}/array-{self.written}")

    def add(self, texts: DataFrame) -> None:
        """Index a batch of texts, and merge levels until no two have the same size."""
        array = text_runs(texts, self.length).select("gram", "whole", F.lit(1).cast("long").alias("copies"))
        batches, array = 1, self._write(array)
        while self.levels and self.levels[-1][0] == batches:
            array = self._write(array.unionByName(self.levels.pop()[1]))
            batches *= 2
        self.levels.append((batches, array))

    def matches(self) -> DataFrame:
        """Grams that several suffixes share, in any levels, and a bound on how many different runs they start."""
        together = reduce(DataFrame.unionByName, (array for _, array in self.levels))
        return together.groupBy("gram").agg(
            F.sum("copies").alias("copies"), F.count("*").alias("rows"), (F.min("whole") != F.max("whole")).alias("mixed")
        ).filter("copies > 1").select("gram", F.when(F.col("mixed"), F.col("rows")).otherwise(1).alias("kinds"))


def _packed(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Texts compressed for shuffling, with their key, size and copy."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            packed = [tool.compress(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(packed, pa.binary())],
                                             [*columns, "packed"])

    return docs.select(*columns, "text").mapInArrow(pack, output_schema(docs, columns, "packed binary"))


def _window_hashes(contexts: list[bytes], n: list[int], length: int) -> Iterator[np.ndarray]:
    for context, many in zip(contexts, n, strict=True):
        at = np.arange(many)
        yield hashes(prefix_hashes(np.frombuffer(context, np.uint8)), at, at + length)


def _repeated_parts(contexts: DataFrame, length: int) -> DataFrame:
    """Where strings are that also occur in other runs with the same gram, except in runs known to be repeated: key, size, start, stop.

    Rows of a gram are together in a task. Strings with different grams differ,
    so a task compares all strings of many grams at once.
    """

    def compare(n: list, texts: list, keys: list, sizes: list, starts: list, known: list) -> pa.RecordBatch:
        found = list(_window_hashes(texts, n, length))
        run = np.repeat(np.arange(len(n)), n)
        place = np.concatenate([np.arange(x) for x in n])
        _, same, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        keep = (times[same] > 1) & ~np.array(known, bool)[run]
        run, place = run[keep], place[keep]
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(run))[:len(first)] - 1
        start = np.array(starts, np.int32)[run[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(keys, np.int64)[run[first]]), pa.array(np.array(sizes, np.int32)[run[first]]),
             pa.array((start + place[first]).astype(np.int32)), pa.array((start + place[last] + length).astype(np.int32))],
            ["key", "size", "start", "stop"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list] = [[] for _ in range(6)]
        gram = previous = None
        for batch in batches:
            for own, *row in zip(*(batch.column(c).to_pylist() for c in ("gram", "n", "context", "key", "size", "start", "known")),
                                 strict=True):
                if len(waiting[0]) >= 5000 and own != gram:
                    yield compare(*waiting)
                    waiting = [[] for _ in range(6)]
                # Rows of the same text and copy bring the same runs.
                if (own, *row[2:5]) != previous:
                    for column, value in zip(waiting, row, strict=True):
                        column.append(value)
                gram, previous = own, (own, *row[2:5])
        if waiting[0]:
            yield compare(*waiting)

    return contexts.repartition("gram").sortWithinPartitions("gram", *TEXT, "start").mapInArrow(scan, SPAN)


def _repeated_parts_of_many(contexts: DataFrame, length: int) -> DataFrame:
    """As ``_repeated_parts``, for grams with more runs than one task should hold: strings meet by their hash."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_pylist()
            found = list(_window_hashes(batch.column("context").to_pylist(), n, length))
            row = np.repeat(np.arange(len(n)), n)
            if len(row):
                start = batch.column("start").to_numpy()[row] + np.concatenate([np.arange(x) for x in n])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row)) for c in ("gram", "key", "size", "known")),
                     pa.array(start.astype(np.int32)), pa.array(np.concatenate(found).view(np.int64))],
                    ["gram", "key", "size", "known", "start", "hash"])

    strings = contexts.mapInArrow(spread, "gram long, key long, size int, known boolean, start int, hash long")
    where = F.struct("key", "size", "start")
    common = strings.groupBy("gram", "hash").agg(F.min(where).alias("a"), F.max(where).alias("b")).filter("a <> b")
    return strings.filter("not known").join(common, ["gram", "hash"], "left_semi").select(
        "key", "size", "start", (F.col("start") + length).alias("stop"))


def repeated_spans(hits: DataFrame, kinds: DataFrame, contexts: DataFrame, length: int, together: int) -> DataFrame:
    """The stretches of texts whose strings occur elsewhere.

    A run with copies is one stretch in each of them, however its strings compare with other
    runs. Any other run is in one text only, so its stretches need no search for more places.
    """
    copied = hits.join(kinds.filter("copies > 1"), ["gram", "whole"], "left_semi").select(
        *TEXT, "start", (F.col("start") + F.col("n") - 1 + length).alias("stop"))
    return copied.unionByName(_repeated_parts(contexts.filter(F.col("kinds") <= together), length)).unionByName(
        _repeated_parts_of_many(contexts.filter(F.col("kinds") > together), length))


def remove_repeats(docs: DataFrame, length: int = 200, batches: int = 3, together: int = TOGETHER) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that also starts elsewhere.

    ``docs`` needs text, and may have doc_id; all columns but text are returned,
    and n_bytes, n_removed, n_spans (runs of removed bytes) and kept (binary: the
    bytes left, which may break a character). All copies of a string go, the
    first one too, and strings may overlap. Matches don't cross rows, but
    repeated rows match each other. A null text is empty. Columns with the new
    names are replaced. Empty input gives no rows.

    A run whose bytes all occur elsewhere is removed at once. Only runs that
    share a gram but differ somewhere are compared string by string.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated-bytes")
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    others = [c for c in docs.columns if c not in ("text", *new)]
    copy = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)) if "doc_id" in docs.columns else F.lit(0).cast("long")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("key"), F.octet_length(text).alias("size"), copy.alias("copy"),
                        text.alias("text"))
    long = texts.filter(F.col("size") >= length)

    index = SuffixIndex(folder, length)
    for i in range(batches):
        index.add(long.filter(F.pmod(F.xxhash64("key", "copy"), F.lit(batches)) == i))
    hits = write_and_read(spark, text_runs(long, length).join(index.matches(), "gram"), f"{folder}/hits")

    kinds = hits.groupBy("gram", "whole").agg(
        F.count("*").alias("copies"), F.max("kinds").alias("kinds"),
        F.min(F.struct("key", "size", "copy", "start", "n")).alias("at"))
    kinds = write_and_read(spark, kinds, f"{folder}/kinds")

    wanted = kinds.filter("kinds > 1").select("at.*", "gram", "kinds", (F.col("copies") > 1).alias("known")).groupBy(
        *TEXT, "copy").agg(F.collect_list(F.struct("start", "n", "gram", "kinds", "known")).alias("runs"))

    def cut_contexts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdDecompressor()
        for batch in parts:
            for packed, key, size, found in zip(*(batch.column(c).to_pylist() for c in ("packed", *TEXT, "runs")), strict=True):
                whole = tool.decompress(packed)
                yield pa.RecordBatch.from_pylist(
                    [{**r, "key": key, "size": size, "context": whole[r["start"]:r["start"] + r["n"] - 1 + length]} for r in found],
                    pa.schema([("gram", pa.int64()), ("n", pa.int32()), ("kinds", pa.int64()), ("known", pa.bool_()),
                               ("key", pa.int64()), ("size", pa.int32()), ("start", pa.int32()), ("context", pa.binary())]))

    contexts = write_and_read(spark, _packed(long, [*TEXT, "copy"]).join(wanted, [*TEXT, "copy"]).select(
        "packed", *TEXT, "runs").mapInArrow(
            cut_contexts, "gram long, n int, kinds long, known boolean, key long, size int, start int, context binary"),
        f"{folder}/contexts")
    spans = repeated_spans(hits, kinds, contexts, length, together).groupBy(*TEXT).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdDecompressor()
        for batch in parts:
            for i in range(0, batch.num_rows, 256):
                rows, results = batch.slice(i, 256), []
                for packed, spans in zip(rows.column("packed").to_pylist(), rows.column("spans").to_pylist(), strict=True):
                    data = np.frombuffer(tool.decompress(packed), np.uint8)
                    change = np.zeros(len(data) + 1, np.int32)
                    for span in spans or []:
                        change[span["start"]] += 1
                        change[span["stop"]] -= 1
                    gone = np.cumsum(change)[:-1] > 0
                    results.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)),
                                    data[~gone].tobytes()))
                columns = zip(*results, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([*(rows.column(f"kept_{i}") for i in range(len(others))),
                                                  *map(pa.array, columns, kinds)], [*others, *new])

    whole = docs.select(F.xxhash64(text).alias("key"), F.octet_length(text).alias("size"), text.alias("text"),
                        *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(others)))
    packed = _packed(whole, [c for c in whole.columns if c != "text"])
    return packed.join(spans, TEXT, "left").drop(*TEXT).mapInArrow(cut, output_schema(
        docs, others, "n_bytes long", "n_removed long", "n_spans long", "kept binary"))
