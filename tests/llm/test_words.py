"""Periodic runs and spelling variants against plain versions, and toxicity on held-out texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from comanda.llm.periodic_runs import COVER, SPAN, collapse_runs, run_report
from comanda.llm.spelling_variants import spelling_variants
from comanda.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import documents, frame, words


def plain_runs(text: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, found by trying every period at every place."""
    found: dict = {}
    for p in range(1, len(text) // 2 + 1):
        start = 0
        while start < len(text) - p:
            end = start
            while end < len(text) - p and text[end] == text[end + p]:
                end += 1
            if end > start and end + p - start >= max(least, 2 * p):
                found.setdefault((start, end + p - start), p)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(text: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(text) if i not in dropped)


def periodic_texts() -> list[tuple[int | None, str | None]]:
    pick, rows = random.Random(7), []
    for i in range(300):
        letters = "a b é cc A 🙂 f g h".split()[:pick.choice([1, 2, 3, 9])]
        text = [pick.choice(letters) for _ in range(pick.randrange(120))]
        if i % 3 == 0:
            text = text[:5] + text[:pick.randrange(1, 40)] * pick.randrange(2, 6) + text
        rows.append((i, pick.choice(["", " ", "\n"]) + pick.choice([" ", "  ", "\t\n"]).join(text)))
    return [*rows, (900, "x " * 3000 + " ".join(map(str, range(3000))) + " a b c" * 900), (None, "y " * 20), (3, rows[3][1]), *documents()]


def test_runs_equal_a_plain_search(spark):
    assert {(a - b) % SPAN for a in COVER for b in COVER} == set(range(SPAN))
    rows = [r for r in periodic_texts() if len(r[1] or "") < 5000]
    want = []
    for i, text in rows:
        split = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(split)
        want.append((i, runs, plain_collapse(split, runs)))
    docs = frame(spark, rows).selectExpr("*", "'own' as runs", "1 as period")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "period", "runs", "collapsed"]
    assert Counter(map(repr, want)) == Counter(repr((r.doc_id, [tuple(x) for x in r.runs], r.collapsed)) for r in got.collect())


def test_long_texts_and_the_longest_run(spark):
    report = {r.doc_id: r for r in run_report(frame(spark, periodic_texts())).collect()}
    long = report[900]
    assert (long.n_runs, long.start, long.length, long.period, long.exponent_milli) == (2, 0, 3000, 1, 3_000_000)
    assert long.runs_sha256 == hashlib.sha256(b"0,3000,1\n6000,2700,3\n").hexdigest()
    none = report[64]
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(frame(spark, [])).count() == 0


def one_edit(a: str, b: str) -> bool:
    """Whether what is left without the letters that both begin and end with is a single letter."""
    if len(a) < len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and a[start + 1:] == b[start + (len(a) == len(b)):]


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=w)
        if counts[best] >= 10 * counts[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_a_plain_search(spark):
    """Made-up misspelt words: common words with few different letters, and chains of edits of them."""
    pick, found = random.Random(4), []

    def edited(w: str) -> str:
        i, c = pick.randrange(len(w) + 1), pick.choice("abcéz")
        return pick.choice([w[:i] + c + w[i:], w[:i] + w[i + 1:], w[:i] + c + w[i + 1:]])

    for _ in range(60):
        word = "".join(pick.choice("abcé") for _ in range(pick.randrange(6, 12)))
        found += [word] * pick.choice([1, 2, 5, 50, 600])
        for _ in range(8):
            word = edited(word)
            found += [word] * pick.choice([1, 2, 3, 30])
    found += ["É" + "a" * 3000] * 30 + ["É" + "A" * 3001] * 3 + ["Capital"] * 2 + ["cApital"] * 3
    pick.shuffle(found)
    rows = [(i, pick.choice([" ", ".", "1", "\n", "漢"]).join(found[i::30])) for i in range(30)] + [(90, None), (None, "")]
    got = spelling_variants(frame(spark, rows).selectExpr("*", "1 as word", "2 as n")).collect()
    want = plain_variants([t for _, t in rows])
    assert any(form and form != root for form, root, *_ in want.values())
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(want)
    assert spelling_variants(frame(spark, [])).count() == 0


def test_toxicity_of_held_out_texts(spark):
    """Made-up insults in half of the texts; their other forms are only in texts without a label."""
    pick = random.Random(3)
    insults = ["grobling", "snarkish", "vileworm", "mudbrain"]

    def text(i: int) -> str:
        own = words(i, 60 + i % 50)
        if i % 2:
            own[5:5] = [pick.choice(insults) + ("s" if i >= 600 else "") for _ in range(3)]
        return " ".join(own)

    rows = [(i, text(i)) for i in range(800)] + [(1, text(1)), (901, None), (902, ""), (903, " ".join(words(1, 9000))), (None, "Mudbrain, grobling!")]
    labels = frame(spark, [(i, i % 2) for i in range(300)] + [(301, None), (5, 1), (5000, 1)], "doc_id long, toxic int")
    docs = frame(spark, rows)
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs.selectExpr("*", "'x' as score", "7 as bias"), model)
    assert scored.columns == ["doc_id", "bias", "score"] and scored.count() == len(rows)
    got = {r.doc_id: r.score for r in scored.collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(800))
    assert got[901] == got[902] < 0.5 and got[903] < 0.5 <= got[None]
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.0}
    assert score_toxicity(frame(spark, []), model).count() == 0
