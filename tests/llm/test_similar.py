"""Similarity joins and repeated bytes against comparing everything with everything."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from comanda.llm.components import components
from comanda.llm import repeated_bytes as bytes_module
from comanda.llm.repeated_bytes import remove_repeats
from comanda.llm.similar_sets import describe_sets, similar_documents
from comanda.llm import similar_vectors as vectors_module
from comanda.llm.similar_vectors import similar_vectors
from tests.llm.rows import documents, frame, words


def smallest_reachable(ids: list, linked) -> list:
    """For each item, the smallest id among those that links reach, by repeated comparison."""
    label = list(range(len(ids)))
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if label[j] < label[i] and linked(i, j):
                    label[i], changed = label[j], True
    groups: dict[int, list] = {}
    for i, own in zip(ids, label, strict=True):
        groups.setdefault(own, []).append(i)
    return [min((i for i in groups[own] if i is not None), default=None) for own in label]


def shingles(text: str | None, size: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, min(len(found), 1))))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_similar_documents_equal_brute_force(spark, size, percent):
    rows = documents()
    sets = [shingles(t, size) for _, t in rows]
    linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    want = Counter(zip((i for i, _ in rows), map(len, sets), smallest_reachable([i for i, _ in rows], linked), strict=True))
    got = similar_documents(frame(spark, rows), size, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert any(n != c for n, _, c in want)


def test_similar_documents_all_shingles_frequent(spark, monkeypatch):
    """When every shingle is of the frequent class, pairs alone must find the links."""
    monkeypatch.setattr("comanda.llm.similar_sets.frequent_cells", lambda texts, size: np.ones(1 << 20, bool))
    base = words(1, 150)
    rows = [(i, " ".join([*base[:10 * i], f"x{i}", *base[10 * i + 1:]])) for i in range(12)] + [
        (100 + i, " ".join(words(50 + i, 20 + i))) for i in range(12)]
    got = {r.doc_id: r.component_id for r in similar_documents(frame(spark, rows), 4, 85).collect()}
    sets = {i: shingles(t, 4) for i, t in rows}
    ids = [i for i, _ in rows]
    linked = lambda i, j: 100 * len(sets[ids[i]] & sets[ids[j]]) >= 85 * len(sets[ids[i]] | sets[ids[j]])
    assert got == dict(zip(ids, smallest_reachable(ids, linked), strict=True))
    assert got[11] == 0


def test_similar_documents_no_rows(spark):
    assert similar_documents(frame(spark, [])).count() == 0
    assert describe_sets(frame(spark, []), 4, 85, np.zeros(1 << 20, bool)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 900: 900, 901: 900}


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    rows = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        rows.append((len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return rows


@pytest.mark.parametrize("together", [20_000, 1])
def test_remove_repeats_equals_brute_force(spark, together):
    rows = documents()
    got = remove_repeats(frame(spark, rows), together=together).collect()
    want = [(i, *r) for (i, _), r in zip(rows, without_repeats([t for _, t in rows], 200), strict=True)]
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == Counter(want)
    assert 0 < sum(w[2] for w in want) < sum(w[1] for w in want)


@pytest.mark.parametrize("together", [20_000, 1])
def test_copied_runs_are_one_span_in_each_text(spark, tmp_path, monkeypatch, together):
    """Copies of a text that also shares strings with others don't multiply these strings."""
    monkeypatch.setattr(bytes_module, "run_dir", lambda *_: str(tmp_path))
    notice = " ".join(words(1, 60))
    rows = [(i, f"{notice} {' '.join(words(2, 40))}") for i in range(30)] + [(100 + i, f"{notice} {' '.join(words(3 + i, 40))}") for i in range(5)]
    assert remove_repeats(frame(spark, rows), together=together).count() == 35
    hits, kinds, contexts = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("hits", "kinds", "contexts"))
    copied = kinds.filter("copies > 1").agg({"copies": "sum"}).first()[0]
    alone = contexts.filter("not known").agg({"n": "sum"}).first()[0]
    spans = bytes_module.repeated_spans(hits, kinds, contexts, 200, together)
    assert contexts.filter("known").count() and copied < spans.count() <= copied + alone


def test_remove_repeats_replaces_clashing_columns(spark):
    docs = frame(spark, [(1, "x" * 300, "old")], "doc_id long, text string, kept string")
    assert remove_repeats(docs).columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    assert remove_repeats(docs).first().n_removed == 300
    assert remove_repeats(docs.limit(0)).count() == 0


def test_similar_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(7)
    centres = pick.normal(size=(6, 24))
    vectors = [(i, (centres[i % 6] * (1 + i) + pick.normal(size=24) * 0.27 * (1 + i)).tolist()) for i in range(90)]
    vectors += [(200, vectors[4][1]), (201, vectors[4][1]), (4, vectors[4][1]), (202, [1e-300] * 24), (203, [1e300] * 24)]
    odd = [(300, None), (301, []), (302, [0.0] * 24), (303, [None] + [1.0] * 23), (304, [float("nan")] * 24), (305, [1.0, 2.0])]
    unit = np.stack([np.array(v) / np.abs(v).max() for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    ids = [i for i, _ in vectors]
    want = Counter(zip(ids, (near.sum(axis=1) - 1).tolist(), smallest_reachable(ids, lambda i, j: near[i, j]), strict=True))
    want.update((i, 0, i) for i, _ in odd)
    for tile in (2048, 20):
        got = similar_vectors(frame(spark, vectors + odd, "vec_id long, embedding array<double>"), 0.95, tile).collect()
        assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == want
    assert similar_vectors(frame(spark, [], "vec_id long, embedding array<double>")).count() == 0


def tile(vectors: np.ndarray) -> vectors_module.Tile:
    units, rows = vectors_module.unit(vectors), np.arange(len(vectors))
    return vectors_module.Tile(rows, np.ones_like(rows), units, *vectors_module.quantised(units))


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_tiles_link_what_double_precision_links(width):
    """Also for cosines just above and below the threshold, and vectors with one large component."""
    pick = np.random.default_rng(width)
    centre = pick.normal(size=width)
    vectors = centre + pick.normal(size=(300, width)) * np.linspace(0.1, 0.4, 300)[:, None]
    vectors[::7, 0] *= 1000
    a, b = tile(vectors[:170]), tile(vectors[170:])
    cosines = a.vector @ b.vector.T
    for cosine in (0.95, *np.quantile(cosines, [0.2, 0.5, 0.8]) + 1e-7, *np.quantile(cosines, [0.2, 0.5, 0.8]) - 1e-7):
        assert (vectors_module.linked(a, b, cosine) == (cosines >= cosine)).all()


def test_comparing_tiles_needs_no_double_precision_products():
    """Unrelated vectors are told apart by single-precision products alone."""
    pick = np.random.default_rng(5)
    a, b = (tile(pick.normal(size=(2048, 64))) for _ in range(2))
    tracemalloc.start()
    assert not vectors_module.linked(a, b, 0.95).any()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The answers take a byte a pair. Of the products, 256 rows are held at once, with 4 bytes and three flags a pair.
    assert peak < 2048 * 2048 + 256 * 2048 * 8 + 4 * 2048 * 64 * 8


def test_similar_vectors_store_each_vector_once(spark, tmp_path, monkeypatch):
    """However many tiles there are, the stored tiles hold every vector once."""
    monkeypatch.setattr(vectors_module, "run_dir", lambda *_: str(tmp_path))
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(120, 8)))]
    assert similar_vectors(frame(spark, rows, "vec_id long, embedding array<double>"), 0.95, 10).count() == 120
    tiles = spark.read.parquet(f"{tmp_path}/tiles").collect()
    assert len(tiles) > 6 and sum(len(t.vector) for t in tiles) == 120 * 8 * 8


def test_similar_vectors_keep_single_precision(spark, tmp_path, monkeypatch):
    """Vectors of floats take four bytes a component, and are linked as their exact values are."""
    folders = iter([f"{tmp_path}/single", f"{tmp_path}/double"])
    monkeypatch.setattr(vectors_module, "run_dir", lambda *_: next(folders))
    pick = np.random.default_rng(11)
    centres = pick.normal(size=(5, 16))
    rows = [(i % 70, (centres[i % 5] + pick.normal(size=16) * 0.2).tolist()) for i in range(80)]
    rows += [(None, rows[0][1]), (90, None), (91, []), (92, [0.0] * 16), (93, [None] * 16), (94, [-0.0, *[1.0] * 15]), (95, [0.0, *[1.0] * 15])]
    single = frame(spark, rows, "vec_id long, embedding array<float>")
    got, want = (Counter(map(tuple, similar_vectors(v, 0.95, 20).collect())) for v in (
        single, single.selectExpr("vec_id", "cast(embedding as array<double>) as embedding")))
    assert got == want and any(n for _, n, _ in got)
    sizes = [spark.read.parquet(f"{tmp_path}/{name}/tiles").selectExpr("sum(octet_length(vector))").first()[0] for name in ("single", "double")]
    assert sizes == [82 * 16 * 4, 82 * 16 * 8]
