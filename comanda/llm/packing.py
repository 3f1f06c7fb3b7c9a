"""Packing token sequences of varied lengths into as few sequences of a fixed capacity as possible.

Only the number of pieces of each length matters for the plan, so it is made
from a histogram that has at most ``capacity`` entries however many documents
there are. Large lengths are rounded up within groups of equal cardinality;
the few sizes that remain are packed by combining configurations in an
optimal mix (column generation). Actual lengths then take the places planned
for their group, and everything else goes where it fits best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from comanda.llm.tokens import balanced, json_tokenizer, output_schema
from comanda.session import run_dir
from comanda.sources.store import write_and_read

#: Lengths over this part of the capacity are large.
LARGE = 0.45
#: Sizes that large lengths are rounded up to.
GROUPS = 64

#: A kind of sequence: how many there are, and the lengths in each.
Kind = tuple[int, tuple[int, ...]]


def groups_of(counts: np.ndarray, capacity: int, number: int = GROUPS) -> list[list[tuple[int, int]]]:
    """Large lengths, longest first, in groups that hold about as many pieces each: (length, pieces)."""
    large = [(n, int(counts[n])) for n in range(capacity - 1, int(capacity * LARGE), -1) if counts[n]]
    each = max(1, -(-sum(c for _, c in large) // number))
    groups, room = [], 0
    for length, left in large:
        while left:
            if not room:
                groups.append([])
                room = each
            taken = min(left, room)
            groups[-1].append((length, taken))
            left, room = left - taken, room - taken
    return groups


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the capacity."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        gains = best[room - sizes[fits]] + values[fits]
        k = int(gains.argmax())
        best[room], choice[room] = gains[k], fits[k]
        if best[room - 1] >= best[room]:
            best[room], choice[room] = best[room - 1], -1
    found, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            found[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), found


def configurations(sizes: np.ndarray, demands: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Whole numbers of configurations that together come close to the best packing of a few sizes.

    Solves the relaxed problem by column generation and rounds down; what the
    rounding leaves over is at most one configuration for each size.
    """
    k = len(sizes)
    if not k:
        return []
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    for _ in range(60 * k):
        value, column = best_configuration(sizes, np.maximum(inverse.sum(axis=0), 0), capacity)
        if value <= 1 + 1e-4:
            break
        amounts, direction = inverse @ demands, inverse @ column
        ratios = np.where(direction > 1e-9, amounts / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = column
        inverse = np.linalg.inv(basis)
    amounts = np.floor(inverse @ demands + 1e-6).astype(int)
    return [(int(n), basis[:, i].astype(int)) for i, n in enumerate(amounts) if n > 0]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Kind]:
    """Kinds of sequences that hold ``counts[n]`` pieces of each length n from 1 to the capacity."""
    left = counts.astype(np.int64).copy()
    kinds: list[Kind] = [(int(left[capacity]), (capacity,))] if left[capacity] else []
    left[capacity] = 0
    groups = groups_of(left, capacity)
    sizes = np.array([g[0][0] for g in groups], np.int64)
    demands = np.array([sum(c for _, c in g) for g in groups], float)
    open_kinds: dict[int, list[list]] = defaultdict(list)  # by room left: [number, lengths]
    queues = [[list(x) for x in g] for g in groups]
    for number, configuration in configurations(sizes, demands, capacity):
        places = np.repeat(np.arange(len(sizes)), configuration).tolist()
        while number:  # groups hold runs of one length, so sequences of one kind come in runs too
            if not all(queues[g] for g in places):
                break
            uses = {g: places.count(g) for g in places}
            run = min(number, *(queues[g][0][1] // n for g, n in uses.items()))
            taken = []
            if run:
                for g in places:
                    taken.append(queues[g][0][0])
                    queues[g][0][1] -= run
            elif all(sum(c for _, c in queues[g]) >= n for g, n in uses.items()):
                run = 1
                for g in places:
                    taken.append(queues[g][0][0])
                    queues[g][0][1] -= 1
                    if not queues[g][0][1]:
                        queues[g].pop(0)
            else:
                break
            for g in uses:
                if queues[g] and not queues[g][0][1]:
                    queues[g].pop(0)
            for length in taken:
                left[length] -= run
            open_kinds[capacity - sum(taken)].append([run, tuple(taken)])
            number -= run
    for length in range(capacity - 1, 0, -1):
        _best_fit(open_kinds, length, int(left[length]), capacity)
    return kinds + [(n, lengths) for same in open_kinds.values() for n, lengths in same if n]


def _best_fit(open_kinds: dict[int, list[list]], length: int, pieces: int, capacity: int) -> None:
    """Put pieces of one length where the least room is left, then into new sequences."""
    for room in sorted(r for r in open_kinds if r >= length):
        while pieces and open_kinds[room]:
            number, lengths = open_kinds[room].pop()
            fit = room // length  # the same sequence stays the best place while it has room
            full = min(number, pieces // fit)
            if full:
                open_kinds[room - fit * length].append([full, lengths + (length,) * fit])
                pieces -= full * fit
            elif pieces < fit:
                open_kinds[room - pieces * length].append([1, lengths + (length,) * pieces])
                pieces, full = 0, 1
            if number > full:
                open_kinds[room].append([number - full, lengths])
        if not pieces:
            return
    fit = capacity // length
    if pieces // fit:
        open_kinds[capacity - fit * length].append([pieces // fit, (length,) * fit])
    if pieces % fit:
        open_kinds[capacity - pieces % fit * length].append([1, (length,) * (pieces % fit)])


def places(kinds: list[Kind]) -> np.ndarray:
    """Where pieces go: rows (length, first rank, sequence, offset), sorted.

    The pieces of one length are ranked; those from a row's rank up to the next
    row's go to consecutive sequences, at the same offset.
    """
    rows, ranks, sequence = [], defaultdict(int), 0
    for number, lengths in kinds:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += number
            offset += length
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of every text and ``end_id``, cut to pieces of at most ``capacity``.

    Returns the other columns of ``docs`` but text, and piece (from 0), start,
    length and ids (little-endian unsigned 32-bit). All pieces of a cut text but
    the first are full. A null or empty text is one piece with ``end_id`` alone.
    Two more columns number the pieces of each length: task, and nth in the task.
    Columns of ``docs`` with these names are replaced. Empty input gives no rows.
    """
    new = ["piece", "start", "length", "ids", "task", "nth"]
    others = [c for c in docs.columns if c not in ("text", *new)]
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen, task = json_tokenizer(tokenizer_path), defaultdict(int), TaskContext.get().partitionId()
        for batch, texts in balanced(batches, "text"):
            rows = []
            for row, ids in enumerate(tokenizer.encode(texts)):
                ids += end
                stop = (len(ids) // 4 - 1) % capacity + 1
                start = piece = 0
                while start < len(ids) // 4:
                    rows.append((row, piece, start, stop - start, ids[4 * start:4 * stop], task, seen[stop - start]))
                    seen[stop - start] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            by_row, *columns = zip(*rows, strict=True)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(by_row)) for c in others), *map(pa.array, columns, kinds)],
                [*others, *new])

    return docs.select(*others, "text").mapInArrow(cut, output_schema(
        docs, others, "piece int", "start long", "length long", "ids binary", "task int", "nth long"))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Deal pieces to sequences: all columns but task and nth, and sequence_id and offset.

    ``pieces`` has length (1 to capacity), task and nth as ``token_pieces``
    numbers them, and must be a written table, as it is read twice. Offsets in a
    sequence have no gaps. Empty input gives no rows.

    A piece's rank among those of its length is its number in the task plus the
    pieces in earlier tasks. Ranks decide the places, so nothing is sorted. The
    plan has a bounded number of rows, which depends on the capacity alone, and
    is sent to all executors.
    """
    others = [c for c in pieces.columns if c not in ("task", "nth", "sequence_id", "offset")]
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    plan = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        key = rows[:, 0] << 44 | rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(key, length << 44 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(rows[at, 2] + rank - rows[at, 1]), pa.array(rows[at, 3])],
                [*others, "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("nth") + F.col("before"))
    return ranked.select(*others, "rank").mapInArrow(place, output_schema(
        pieces, others, "sequence_id long", "offset long"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack the checked pieces of all documents; see ``token_pieces`` and ``pack``.

    The ids themselves are replaced by ids_crc32: a writer of training files makes
    them again with ``token_pieces`` and finds their places by doc_id and piece.
    """
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_path, capacity).withColumn(
        "ids_crc32", F.crc32("ids")).drop("ids")
    folder = run_dir(docs.sparkSession, "packing")
    return pack(write_and_read(docs.sparkSession, pieces, f"{folder}/pieces"), capacity)
