"""Quality rules as a ledger of bits: every rule is evaluated once for each document.

A document's row keeps what was measured and which rules it breaks, one bit
for each rule. A policy is a set of rules, so applying another policy, or
asking what a policy would do without one of its rules, needs only bitwise
operations on the ledger and never reads the texts again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from comanda.llm.tokens import balanced, output_schema

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Each rule's condition for failing; a rule's bit is its place here, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Versions of the policy: the rules that a document must pass. A version never changes.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "short_words", "long_words", "repeated_lines"),
}


def measure(text: str) -> tuple[int, ...]:
    """The values of MEASURES for one text.

    Lines without a word are not counted. Words count as repeated when they are
    in a window of three words that the text holds at least twice.
    """
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if x and not x.isspace() or WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but text, the MEASURES (long), and failures (long), a bit for each broken rule.

    A null text is measured as an empty one. Columns of ``docs`` that have the
    name of a new column are replaced. Repeated rows are measured each for
    itself. Empty input gives no rows.
    """
    others = [c for c in docs.columns if c not in ("text", "failures", *MEASURES)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in balanced(batches, "text"):
            columns = zip(*map(measure, texts), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), *(pa.array(c, pa.int64()) for c in columns)], [*others, *MEASURES])

    measured = docs.select(*others, "text").mapInArrow(rows, output_schema(docs, others, *(f"{m} long" for m in MEASURES)))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger breaks no rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents break it, and how many only it keeps out.

    Columns: rule, n_failed, n_only (the documents that the policy would keep
    without the rule). One aggregation over the bits, with one row for each rule
    as its result.
    """
    rules = POLICIES[policy]
    broken = F.col("failures").bitwiseAND(F.lit(mask(rules)))
    totals = ledger.agg(*(F.array(F.count_if(broken.bitwiseAND(F.lit(mask((r,)))) != 0),
                                  F.count_if(broken == mask((r,)))).alias(r) for r in rules))
    return totals.select(F.explode(F.array(*(
        F.struct(F.lit(r).alias("rule"), F.col(r)[0].alias("n_failed"), F.col(r)[1].alias("n_only"))
        for r in rules))).alias("x")).select("x.*")


def reject_low_quality(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` whose text passes a policy, unchanged; a null text has no words and fails."""
    whole = docs.withColumn("document", F.struct(*docs.columns)).select("document", "text")
    return quality_ledger(whole).filter(passes(policy)).select("document.*")
