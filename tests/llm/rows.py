"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the a of river stone light under over seven quiet engine paper green night walks sings école ñandú 東京 🙂".split()


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n)]


def documents() -> list[tuple[int | None, str | None]]:
    """Plain, copied, edited, periodic, empty, null and very long texts, with repeated rows and ids."""
    rows: list[tuple[int | None, str | None]] = [(i, " ".join(words(i, 30 + 7 * i))) for i in range(12)]
    base = words(3, 200)
    rows += [(20 + i, " ".join([*base[:i], f"edit{i}", *base[i + 1:]])) for i in range(0, 12, 3)]
    shared = " ".join(words(99, 60))
    rows += [(40 + i, f"{' '.join(words(200 + i, 40))}\n{shared}\n{' '.join(words(300 + i, 40))}") for i in range(4)]
    rows += [(60, rows[2][1]), (61, rows[2][1]), (62, "one two"), (63, "ONE  two"), (64, ""), (65, None), (66, " \n\t "),
             (67, "ab " * 500), (68, " ".join(words(5, 6000))), (5, rows[5][1]), (5, "another text with the same id"),
             (None, rows[2][1]), (None, None)]
    return rows


def frame(spark: SparkSession, rows: list, schema: str = "doc_id long, text string") -> DataFrame:
    return spark.createDataFrame(rows, schema)
