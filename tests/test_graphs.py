"""Graph jobs against brute-force versions computed in the test."""

import os

import numpy as np
import pandas as pd

from comanda.operators import graph
from comanda.plans import graphs
from tests.conftest import sf_dir


def _edges(root, tables):
    frames = [pd.read_parquet(os.path.join(root, f"{t}.parquet")) for t in tables]
    frames = [f.drop_duplicates(subset=["id"]) for f in frames]
    e = pd.concat([f[["user_id", "restaurant_id"]] for f in frames]).dropna().drop_duplicates()
    return e


def test_communities_match_union_find(spark):
    root = sf_dir("odd")
    e = _edges(root, ["reservations", "food_orders"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, r in e.itertuples(index=False):
        a, b = find(("user", u)), find(("restaurant", r))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "restaurant")
        for kind, node in members:
            want[(kind, node)] = (label, len(members))
    got = {(r.kind, r.node_id): (r.component, r.component_size)
           for r in graphs.co_booking_communities(spark, root).collect()}
    assert got == want


def test_restaurant_rank_matches_power_iteration(spark):
    root = sf_dir("sf0.001")
    e = _edges(root, ["reservations"])
    users = sorted(e.user_id.unique())
    rests = sorted(e.restaurant_id.unique())
    idx = {("u", u): i for i, u in enumerate(users)}
    idx.update({("r", r): len(users) + i for i, r in enumerate(rests)})
    n = len(idx)
    a = np.zeros((n, n))
    for u, r in e.itertuples(index=False):
        a[idx[("u", u)], idx[("r", r)]] = 1
        a[idx[("r", r)], idx[("u", u)]] = 1
    p = a / a.sum(axis=0, keepdims=True)
    x = np.full(n, 1 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * p @ x
        if np.abs(nxt - x).max() <= 1e-13:
            x = nxt
            break
        x = nxt
    got = {r.restaurant_id: r.score for r in graphs.restaurant_rank(spark, root).collect()}
    assert set(got) == set(rests)
    for r in rests:
        assert abs(got[r] - x[idx[("r", r)]]) < 1e-8


def test_rounds_store_scores_by_number_and_not_by_name(spark, tmp_path):
    """Made-up accounts and restaurants with long ids, which every round would have to move."""
    edges = spark.createDataFrame([(f"u{i}" * 300, f"r{i * j % 7}" * 300) for i in range(40) for j in (1, 2)], "user_id string, restaurant_id string").distinct()
    ranks = {r.node_id: r.score for r in graph.pagerank(spark, edges, str(tmp_path)).collect()}
    assert set(ranks) == {x for e in edges.collect() for x in e} and abs(sum(ranks.values()) - 1) < 1e-8
    assert all(kind != "string" for name, kind in spark.read.parquet(f"{tmp_path}/ranks/*").dtypes if name != "kind")


def test_scores_of_a_long_chain_settle_in_few_rounds(spark, tmp_path):
    """Made-up accounts that each link two neighbouring restaurants, so scores spread slowly."""
    edges = spark.createDataFrame([(f"u{i}", f"r{i + j}") for i in range(60) for j in (0, 1)], "user_id string, restaurant_id string")
    ranks = {r.node_id: r.score for r in graph.pagerank(spark, edges, str(tmp_path)).collect()}
    links = {}
    for u, r in edges.collect():
        links.setdefault(u, []).append(r)
        links.setdefault(r, []).append(u)
    for node, others in links.items():
        assert abs(ranks[node] - 0.15 / len(links) - 0.85 * sum(ranks[o] / len(links[o]) for o in others)) < 1e-10
    assert max(map(int, os.listdir(tmp_path / "ranks"))) <= 25
