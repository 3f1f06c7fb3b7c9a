"""Documents whose word-shingle sets have a high Jaccard similarity.

The join indexes short prefixes of every set. Shingles are ordered rare ones
first; a set's prefix is long enough that two similar sets must share one of
its signatures. Rare shingles are signatures by themselves. Shingles of the
frequent class would gather too many documents, so only combinations of two of
them are signatures, and the prefix is extended to make up for that. Candidates
are verified on the whole texts, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from comanda.llm.components import components
from comanda.llm.shingles import mix, shingle_sets
from comanda.session import run_dir
from comanda.sources.store import write_and_read

#: Shingle frequencies are counted in this many cells (a power of two). More
#: cells tell frequent shingles apart better; results don't depend on it.
CELL_BITS = 20
#: Cells that are summed together.
BLOCK = 4096
#: Longs in the parity bitmap that rules out most candidates.
BITMAP_LONGS = 8
#: Sets over this size fill the bitmap, and keep counts of their shingles by as many groups as it has bits.
LARGE_SET = 1500
#: Counts of shingles are kept up to this one, so that a byte holds them; counts capped alike differ no more than before.
MOST_COUNTED = 127
#: Texts are looked up by a table of this many bits (a power of two) before they are moved.
LOOKUP_BITS = 24

#: Signatures of more nodes than this are split by set size before their nodes are compared.
MANY_NODES = 64
#: Common signatures of a pair are looked for among this many of each node's, so that one of them makes the pair.
EARLIEST = 16


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def frequent_cells(texts: DataFrame, size: int) -> np.ndarray:
    """Which cells hold shingles that are frequent over all texts.

    Every task counts its shingles per cell; the counts are summed by block of
    cells. At most one flag for each of the ``2**CELL_BITS`` cells is returned.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int32)
        for batch in batches:
            pending, n = [], 0
            for s in shingle_sets(batch.column(0), size):
                pending.append(s)
                n += len(s)
                if n > 1 << 20:
                    counts += np.bincount(_cells(np.concatenate(pending)), minlength=len(counts)).astype(np.int32)
                    pending, n = [], 0
            if pending:
                counts += np.bincount(_cells(np.concatenate(pending)), minlength=len(counts)).astype(np.int32)
        if counts.any():
            rows = [x.tobytes() for x in counts.reshape(-1, BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())],
                                             ["block", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        for block, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(block * BLOCK + np.arange(BLOCK)), pa.array(counts)],
                                             ["cell", "n"])

    blocks = texts.mapInArrow(count, "block int, counts binary").repartition("block")
    cells = write_and_read(texts.sparkSession, blocks.mapInArrow(total, "cell long, n long"),
                           f"{run_dir(texts.sparkSession, 'similar-sets')}/cells")
    mean = cells.agg(F.avg("n")).first()[0] or 0.0
    flags = np.zeros(1 << CELL_BITS, bool)
    flags[[r.cell for r in cells.filter(F.col("n") > mean + 4 * mean ** 0.5 + 8).select("cell").collect()]] = True
    return flags


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set; two different sets of ``percent`` similarity share at least one.

    A similar set lacks at most ``spare`` of these shingles. Single shingles
    must outnumber that. Frequent shingles are dealt to groups, and a group
    with g of them still shares a pair after losing g - 2, so each group adds
    one less than it holds. The number of groups follows the set's size class;
    a set near the upper end of its class is also indexed in the next one.
    """
    n = len(shingles)
    if 100 * n < percent * (n + 1):
        return shingles[:0]  # so small that only equal sets are similar enough
    spare = n - -(-percent * n // 100)
    order = mix(shingles)
    often = frequent[_cells(shingles)]
    single = np.sort(order[~often])[:spare + 1]
    if len(single) == spare + 1:
        return single
    found = [single]
    rest = np.sort(order[often])
    for level in {n.bit_length() - 1, (100 * n // percent).bit_length() - 1}:
        groups = mix(rest) % np.uint64(max(1, 1 << (level - 1)))
        _, first = np.unique(groups, return_index=True)
        gain = np.ones(len(rest), np.int64)
        gain[first] = 0
        end = int(np.searchsorted(np.cumsum(gain), spare + 1 - len(single))) + 1
        by = np.argsort(groups[:end], kind="stable")
        groups, members = groups[:end][by], rest[:end][by]
        for gap in range(1, end):
            same = np.flatnonzero(groups[gap:] == groups[:-gap])
            if not len(same):
                break
            found.append(mix(members[same] * np.uint64(3) + mix(members[same + gap] + np.uint64(level))))
    return np.unique(np.concatenate(found))


def describe_sets(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): set size, fingerprint, parity bitmap and signatures."""
    flags = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.unpackbits(flags.value).astype(bool)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            sizes, marks, bitmaps, counts, found = [], [], [], [], []
            for s in shingle_sets(batch.column(2), size):
                sizes.append(len(s))
                marks.append(np.array([s.sum(), mix(s ^ np.uint64(len(s))).sum()], np.uint64).tobytes())
                groups = np.bincount((mix(s) & np.uint64(64 * BITMAP_LONGS - 1)).astype(np.int64),
                                     minlength=64 * BITMAP_LONGS)
                bitmaps.append(np.packbits((groups & 1).astype(np.uint8)).view(np.int64))
                counts.append(np.minimum(groups, MOST_COUNTED) if len(s) > LARGE_SET else None)
                found.append(signatures(s, often, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(sizes))), batch.column(0), batch.column(1),
                pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BITMAP_LONGS),
                                         pa.array(np.concatenate(bitmaps) if bitmaps else np.zeros(0, np.int64))),
                pa.array(counts, pa.list_(pa.int64())).cast(pa.list_(pa.int8())),
                pa.ListArray.from_arrays(pa.array(ends),
                                         pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))],
                ["row", "doc_id", "text_key", "n_shingles", "mark", "bitmap", "counts", "signatures"])
            row += len(sizes)

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        describe, "row long, doc_id long, text_key long, n_shingles long, mark binary, bitmap array<long>, "
                  "counts array<tinyint>, signatures array<long>")


def _may_link(percent: int) -> Column:
    """Whether sets a and b can be similar enough, by their sizes and bitmaps.

    Two sets differ in at least as many shingles as their parity bitmaps differ
    in bits.
    """
    apart = sum(F.bit_count(F.col("bitmap_a")[i].bitwiseXOR(F.col("bitmap_b")[i])) for i in range(BITMAP_LONGS))
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & ((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))


def _across(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in different components that share a signature and can be similar enough.

    ``nodes`` has node, component, n, bitmap and found, the sorted array of
    (signature, many). Two texts with a common passage share many signatures; the
    pair is made at the smallest one, as far as the first signatures of both tell.
    Where a signature has many nodes, each meets only those of its own size level
    and the next ones, since similar sets differ by at most one level.
    """
    many = F.col("many") > MANY_NODES
    level = F.floor(F.log("n") / (1.001 * math.log(100 / percent))) if percent < 100 else F.col("n")
    rows = nodes.select("node", "component", "n", "bitmap", F.slice("found.signature", 1, EARLIEST).alias("early"), F.inline("found"))
    one, other = (rows.select("signature", levels.alias("level"), *(
        F.col(c).alias(f"{c}_{x}") for c in ("node", "component", "n", "bitmap", "early"))) for x, levels in (
            ("a", F.explode(F.when(many, F.array(level - 1, level, level + 1)).otherwise(F.array(F.lit(0).cast("long"))))),
            ("b", F.when(many, level).otherwise(F.lit(0)))))
    first = F.coalesce(F.array_min(F.array_intersect("early_a", "early_b")), one["signature"]) >= one["signature"]
    return one.join(other, (one["signature"] == other["signature"]) & (one["level"] == other["level"])
                    & F.expr("component_a < component_b") & _may_link(percent) & first).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _possibly_in(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose id and key occur in ``rows``, and few others while these are few.

    Each id and key sets one of ``2**LOOKUP_BITS`` bits. The table has a row for
    64 of them, so its size is bounded and it is broadcast.
    """
    place = F.xxhash64("id", "key")
    word = F.shiftrightunsigned(place, 64 - LOOKUP_BITS + 6).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    table = rows.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return docs.withColumn("word", word).join(F.broadcast(table), "word").filter(
        F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The pairs (a, b) of rows of ``sets`` that are similar enough, decided on their whole texts.

    Two sets differ in at least as many shingles as their counts by group differ,
    which rules out most pairs of large sets. Only the texts that the other pairs
    name are fetched. The pairs are written first, so Spark knows their size and
    doesn't move all texts for a few pairs.
    """
    spark = docs.sparkSession
    large = sets.filter("counts is not null").select("row", "n_shingles", "counts")
    apart = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.abs(x - y).cast("int")), F.lit(0), lambda total, x: total + x)
    pairs = pairs.join(large.toDF("a", "n_a", "counts_a"), "a", "left").join(large.toDF("b", "n_b", "counts_b"), "b", "left")
    possible = (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    pairs = pairs.filter(F.coalesce(possible, F.lit(True))).select("a", "b")
    pairs = write_and_read(spark, pairs, f"{folder}-pairs")
    rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct().join(sets, "row")
    rows = write_and_read(spark, rows.select("row", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.col("text_key").alias("key")),
                          f"{folder}-rows")
    named = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("key"), "text")
    texts = write_and_read(spark, _possibly_in(named, rows).join(rows, ["id", "key"]).select("row", "text").dropDuplicates(["row"]),
                           f"{folder}-texts")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size), strict=True):
                merged = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep.append(100 * common >= percent * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return write_and_read(spark, both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long"),
                          f"{folder}-links")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns
    a row for each input row: doc_id, text_key (xxhash64 of the text), n_shingles,
    component_id (the smallest doc_id that links reach, its own included) and
    is_first (true for one row of each group). Rows with equal sets, repeated rows too, are in one group.
    Rows without words or text have no shingles and are groups of their own. A
    null doc_id is kept and named by no other row. Empty input gives no rows.

    Rows with equal sets share one node. Each signature first compares its nodes
    with the smallest of them, which is then done. Of the others, only nodes that
    are still in different components are compared with each other, so a large
    group of copies isn't expanded into all its pairs.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "similar-sets")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = frequent_cells(docs.select("text"), size)
    sets = write_and_read(spark, describe_sets(docs, size, percent, frequent), f"{folder}/sets")
    nodes = write_and_read(spark, sets.filter("n_shingles > 0").groupBy("mark").agg(F.min("row").alias("node")),
                           f"{folder}/nodes")

    copies = write_and_read(spark, sets.select("mark", "row").join(nodes, "mark").filter("row <> node").select("row"),
                            f"{folder}/copies")
    index = (sets.filter(F.size("signatures") > 0).select("row", "signatures").join(copies, "row", "left_anti")
             .select(F.explode("signatures").alias("signature"), F.col("row").alias("node")))
    common = index.groupBy("signature").agg(F.count("*").alias("n"), F.min("node").alias("first")).filter("n > 1")
    shared = write_and_read(spark, index.join(common.drop("n"), "signature").filter("node <> first"), f"{folder}/shared")

    marks = sets.select(F.col("row").alias("node"), F.col("n_shingles").alias("n"), "bitmap")
    stars = shared.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    stars = stars.join(marks.toDF("a", "n_a", "bitmap_a"), "a").join(marks.toDF("b", "n_b", "bitmap_b"), "b")
    links = _verified(stars.filter(_may_link(percent)).select("a", "b"), sets, docs, size, percent, f"{folder}/first")
    member = components(links)

    # Passages and near copies give many signatures with the same nodes; one of them finds the same pairs.
    alike = shared.groupBy("signature").agg(F.min("first").alias("first"), F.count("*").alias("n"),
                                            F.bit_xor(F.xxhash64("node")).alias("nodes"))
    alike = alike.groupBy("first", "n", "nodes").agg(F.min("signature").alias("signature")).select("signature")
    labelled = shared.join(alike, "signature", "left_semi").join(member, "node", "left").select(
        "signature", "node", F.coalesce("component", "node").alias("component"))
    mixed = labelled.groupBy("signature").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("many")).filter("x <> y")
    labelled = labelled.join(mixed.select("signature", "many"), "signature").groupBy("node", "component").agg(
        F.array_sort(F.collect_list(F.struct("signature", "many"))).alias("found"))
    labelled = write_and_read(spark, labelled.join(marks, "node"), f"{folder}/labelled")
    more = _verified(_across(labelled, percent), sets, docs, size, percent, f"{folder}/more")
    member = components(links.unionByName(more))

    rows = sets.select("row", "doc_id", "text_key", "n_shingles", "mark").join(nodes, "mark", "left")
    rows = rows.join(member, "node", "left").select(
        "row", "doc_id", "text_key", "n_shingles", F.coalesce("component", "node", "row").alias("component"))
    groups = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("kept"))
    return rows.join(groups, "component").select(
        "doc_id", "text_key", "n_shingles", "component_id", (F.col("row") == F.col("kept")).alias("is_first"))
