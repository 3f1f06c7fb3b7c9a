"""Vectors linked by a high cosine, compared tile by tile in 8-bit integers.

Every vector is scaled to unit length and rounded to 8-bit integers, and keeps
the exact length of what rounding took away. The product of two tiles of
integers then gives every cosine up to a known error, in single precision. Only
pairs whose error leaves the threshold open are computed again in double precision,
so the links are those that comparing all vectors in double precision finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from comanda.llm.components import components
from comanda.session import run_dir
from comanda.sources.store import write_and_read

#: Vectors in a tile, about.
TILE = 2048
#: Tiles that a task compares with one other tile, at most about.
TILES_AT_ONCE = 16
#: Allowance for rounding in the double-precision bounds themselves.
ROUNDING = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision and without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each row, and the length of each row's rounding error."""
    units = unit(vectors)
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None]).astype(np.int8)
    return whole, scale, np.sqrt(((units - whole * scale[:, None]) ** 2).sum(axis=1))


class Tile(NamedTuple):
    """Different vectors of one length: their rows, how many copies each has, the vectors and rounded ones."""

    node: np.ndarray
    copies: np.ndarray
    vector: np.ndarray
    whole: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def _packed(table: pa.Table, kind: type) -> pa.Table:
    """The vectors of one tile, with components of type ``kind``, as a single row."""
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), kind).reshape(table.num_rows, -1)
    columns = (table["node"].to_numpy(), table["copies"].to_numpy(), vectors, *quantised(vectors))
    return pa.table({"size": table["size"][:1], "tile": table["tile"][:1]} | {
        name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(Tile._fields, columns, strict=True)})


def _unpacked(row: dict, side: str, kind: type) -> Tile:
    """A tile with its vectors scaled to length 1."""
    kinds = (np.int64, np.int64, kind, np.int8, np.float64, np.float64)
    tile = Tile(*(np.frombuffer(row[f"{name}_{side}"], kind) for name, kind in zip(Tile._fields, kinds, strict=True)))
    return tile._replace(vector=unit(tile.vector.reshape(len(tile.node), -1)), whole=tile.whole.reshape(len(tile.node), -1))


def linked(a: Tile, b: Tile, cosine: float) -> np.ndarray:
    """Which rows of one tile are linked with which rows of another.

    For unit vectors u = x + e and v = y + f, with x and y the rounded ones, u.v
    differs from x.y by at most |e| + |f| |x|, and |x| is at most 1 + |e|. The
    largest |f| stands for all rows of ``b``, so that each row of ``a`` has one pair
    of limits, and products are compared with them in single precision as they are.
    """
    x, y = ((t.whole * t.scale[:, None]).astype(np.float32) for t in (a, b))
    # Rounding in single precision changes a product by less than this, since |x| and |y| are at most 2.
    single = 4 * (x.shape[1] + 4) * np.finfo(np.float32).eps
    error = (a.error + b.error.max() * (1 + a.error) + single + ROUNDING)[:, None]
    linked_from, open_from = (cosine + error).astype(np.float32), (cosine - error).astype(np.float32)
    found = np.empty((len(a.node), len(b.node)), bool)
    for i in range(0, len(a.node), 256):
        s = slice(i, i + 256)
        about = x[s] @ y.T
        found[s] = about >= linked_from[s]
        # Few pairs are open, and finding them in a flat array is several times as fast as in two dimensions.
        p, q = np.divmod(np.flatnonzero((about >= open_from[s]) & ~found[s]), len(b.node))
        for j in range(0, len(p), 4096):
            m, n = i + p[j:j + 4096], q[j:j + 4096]
            found[m, n] = np.einsum("ij,ij->i", a.vector[m], b.vector[n]) >= cosine
    return found


def _tile_links(a: Tile, b: Tile | None, cosine: float) -> pa.RecordBatch:
    """For each vector that is linked within a pair of tiles, or within ``a`` alone: its links, and the first vector it is connected with.

    Labels spread along links until nothing changes, so a group of thousands of
    vectors gives one row for each of them and not one for each link.
    """
    if b is None:
        found = linked(a, a, cosine)
        np.fill_diagonal(found, False)
        nodes, weight = a.node, a.copies
    else:
        part = linked(a, b, cosine)
        used_a, used_b = part.any(axis=1), part.any(axis=0)
        part = part[used_a][:, used_b]
        found = np.zeros((sum(part.shape),) * 2, bool)
        found[:len(part), len(part):], found[len(part):, :len(part)] = part, part.T
        nodes, weight = np.concatenate([a.node[used_a], b.node[used_b]]), np.concatenate([a.copies[used_a], b.copies[used_b]])
    used = found.any(axis=1)
    found, nodes, weight = found[used][:, used], nodes[used], weight[used]
    label = nodes.copy()
    while len(nodes):
        low = np.array([min(label[row].min(), own) for row, own in zip(found, label, strict=True)])
        if (low == label).all():
            break
        label = low
    return pa.RecordBatch.from_pydict({"node": nodes, "links": found @ weight, "first": label})


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, tile: int = TILE) -> DataFrame:
    """Groups of vectors linked by a cosine of ``cosine`` or more.

    ``vectors`` needs vec_id (integer) and embedding (array of numbers); other
    columns are ignored. Returns a row for each input row: vec_id, n_links (other
    rows linked directly), component_id (the smallest vec_id that links reach,
    its own included). Vectors that are null, empty or zero, or hold null or
    non-finite components, are linked with nothing. Vectors of different length
    are never linked. Empty input gives no rows.

    Equal vectors are compared once and counted as often as they occur. Tiles
    hold about ``tile`` different vectors, dealt by hash, and are compared two at a
    time. Each tile is stored once, and the tasks that compare it read it from there,
    so what is kept on disk grows with the vectors and not with the pairs of tiles.
    Single-precision vectors are kept and moved as such, and only computed with in double.
    """
    spark = vectors.sparkSession
    kind = np.float32 if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else np.float64
    folder = run_dir(spark, "similar-vectors")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            raw: list[bytes | None] = []
            for v in batch.column("embedding"):
                x = None if v.values is None or v.values.null_count or not len(v.values) else np.asarray(v.values)
                raw.append(x.astype(kind).tobytes() if x is not None and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(raw))), batch.column("vec_id"), pa.array(raw, pa.binary())],
                ["row", "vec_id", "vector"])
            row += len(raw)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield _tile_links(_unpacked(row, "a", kind), None if row["tile_a"] == row["tile_b"] else _unpacked(row, "b", kind), cosine)

    rows = write_and_read(spark, vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).mapInArrow(read, "row long, vec_id long, vector binary"), f"{folder}/rows")
    nodes = write_and_read(spark, rows.filter("vector is not null").groupBy("vector").agg(
        F.min("row").alias("node"), F.count("*").alias("copies")), f"{folder}/nodes")

    tiles = max(1, -(-nodes.count() // tile))
    kept = ", ".join(f"{name} binary" for name in Tile._fields)
    packed = write_and_read(spark, nodes.select(
        "*", F.octet_length("vector").alias("size"), F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int").alias("tile")
    ).groupBy("size", "tile").applyInArrow(lambda table: _packed(table, kind), f"size int, tile int, {kept}"), f"{folder}/tiles")
    many = max(1, packed.count())
    one, other = (packed.repartition(parts).toDF(*(f"{c}_{x}" for c in packed.columns))
                  for x, parts in (("a", many), ("b", -(-many // TILES_AT_ONCE))))
    # Without this hint the tiles would be sorted and moved by size, which most often is the same for all.
    pairs = one.join(other.hint("shuffle_replicate_nl"), F.expr("size_a = size_b and tile_a <= tile_b"))
    found = write_and_read(spark, pairs.mapInArrow(compare, "node long, links long, first long"), f"{folder}/links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    member = components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    described = nodes.join(links, "node", "left").join(member, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    labelled = rows.join(described, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component"))
    return labelled.join(labelled.groupBy("component").agg(F.min("vec_id").alias("component_id")), "component").select(
        "vec_id", "n_links", "component_id")
