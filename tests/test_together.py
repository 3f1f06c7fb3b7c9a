"""Rules between restaurants equal a direct count over all groups."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from comanda.operators.together import used_together


def test_rules_equal_a_direct_count(spark):
    """Made-up visits of forty accounts to seven restaurants, one of them used by most."""
    pick = random.Random(6)
    baskets = {f"u{i}": {r for r in "abcdefg" if pick.random() < (0.9 if r == "a" else 0.4)} for i in range(40)}
    rows = [(u, r) for u, rs in baskets.items() for r in rs]
    total = len({u for u, _ in rows})
    count = lambda group: sum(set(group) <= rs for rs in baskets.values())
    want = {(tuple(x for x in group if x != member), member): count(group)
            for n in range(2, 8) for group in combinations("abcdefg", n) if count(group) >= 5 for member in group}
    got = used_together(spark.createDataFrame(rows, "user_id string, restaurant_id string"), 5).collect()
    assert {(tuple(r.antecedent), r.consequent): r.accounts for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.support == pytest.approx(r.accounts / total)
        assert r.confidence == pytest.approx(r.accounts / count(r.antecedent))
        assert r.lift == pytest.approx(r.confidence / (count(r.consequent) / total))
    assert used_together(spark.createDataFrame(rows[:3], "user_id string, restaurant_id string"), 5).count() == 0
