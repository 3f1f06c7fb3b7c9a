"""Words of a corpus that differ by one letter, and the common form behind each rare one.

Comparing all words with each other is out of the question. A word is cut in three
pieces; one edit leaves two of them as they are, so words with one edit between them
meet in a block that shares all but one piece. Words that are one letter longer are
cut as if they lacked a letter in that piece.

In a block, the third pieces are sorted, and each word is compared with the whole
list by the edit matrix. Neighbours in the list start alike, so the matrix goes on from
the last row that both share, and where a row has no value of one edit or less, all
words that start the same way are passed over. Only the three cells next to the diagonal
can matter. All words of many blocks take their steps together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from comanda.session import run_dir
from comanda.sources.store import write_and_read

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words are the longest runs of these letters, after CAPITALS are lower-cased.
LETTERS = "a-zÀ-ÿ"

PIECES = 3
#: Words compared at a time; a block is never split.
CHUNK = 1 << 17
#: Edits that are too many; the cells outside the band count as this.
FAR = 2


def word_counts(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``(word, n)`` for words of enough letters that occur often enough in all texts together."""
    found = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()),
                                 F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(
        F.col("n") >= least_count)


def blocks(words: DataFrame, least_letters: int) -> DataFrame:
    """For each word, a row for each block that it is in: block, width, last, piece, word and n.

    ``width`` is the number of letters that the shorter words of the block have in the
    piece that isn't shared; ``last`` tells whether it is the last of the three.
    """
    size = F.length("word")

    def row(longer: int, i: int) -> Column:
        base = size - longer
        start, end = (F.floor(base * k / PIECES).cast("int") for k in (i, i + 1))
        tail = base - end
        shared = F.xxhash64(base, F.lit(i), F.substring("word", F.lit(1), start), F.substr("word", size - tail + 1))
        return F.when(base >= least_letters, F.struct(
            shared.alias("block"), (end - start).alias("width"), F.lit(i == PIECES - 1).alias("last"),
            F.substring("word", start + 1, size - start - tail).alias("piece")))

    rows = F.explode(F.array(*(row(longer, i) for longer in (0, 1) for i in range(PIECES))))
    return words.select("word", "n", rows.alias("at")).filter("at is not null").select("at.*", "word", "n")


def _letters(pieces: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of code points for each piece, padded with 0, and the lengths."""
    size = pc.utf8_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.frombuffer("".join(pieces.to_pylist()).encode("utf-32-le"), np.uint32)
    table = np.zeros((len(pieces), width + 1), np.uint32)
    table[np.arange(width + 1) < size[:, None]] = flat
    return table, size


def one_edit_pairs(block: np.ndarray, letters: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, in both directions, that have the same block and one edit between their letters.

    Rows are sorted by block and letters, and no two are equal. The letters of a row
    fill all columns, or all but the last one.
    """
    n, depth = letters.shape
    alike = np.zeros(n, np.int64)  # leading letters that a row shares with the row before it
    alike[1:] = np.cumprod(letters[1:] == letters[:-1], axis=1).sum(axis=1)
    first = np.ones(n, bool)
    first[1:] = block[1:] != block[:-1]
    alike[first] = -1
    # For each row and each depth, the next row that shares fewer letters with those before it.
    follows = np.empty((depth + 1, n + 1), np.int64)
    for d in range(depth + 1):
        at = np.where(np.append(alike, -1) < d, np.arange(n + 1), n)
        follows[d] = np.minimum.accumulate(at[::-1])[::-1]
    end = np.append(follows[0], n)[np.arange(n) + 1]

    rows = np.full((n, depth + 1, 3), FAR, np.int8)  # cells before, on and after the diagonal
    rows[:, 0, 1:] = 0, 1
    padded = np.concatenate([np.zeros((n, 1), np.uint32), letters, np.zeros((n, 1), np.uint32)], axis=1)
    who = np.arange(n)
    at = np.flatnonzero(first)[np.cumsum(first) - 1]
    found = []
    while len(who):
        level = np.maximum(alike[at], 0)
        following = at + 1
        alive = np.ones(len(who), bool)
        for d in range(depth):
            now = np.flatnonzero(alive & (level <= d) & (size[at] > d))
            q, letter = who[now], letters[at[now], d]
            before, on, after = rows[q, d].T
            low = np.minimum(on + 1, before + (padded[q, d] != letter))
            middle = np.minimum(np.minimum(low, after) + 1, on + (padded[q, d + 1] != letter))
            high = np.minimum(middle + 1, after + (padded[q, d + 2] != letter)) if d + 2 <= depth else np.full(len(q), FAR)
            cells = np.minimum(np.stack([low, middle, high], axis=1), FAR)
            rows[q, d + 1] = cells
            over = now[cells.min(axis=1) >= FAR]
            alive[over] = False
            following[over] = follows[d + 1, at[over] + 1]
        whole = np.flatnonzero(alive)
        q, x = who[whole], at[whole]
        hit = (rows[q, size[x], size[q] - size[x] + 1] == 1)
        found.append((q[hit], x[hit]))
        going = following < end[who]
        who, at = who[going], following[going]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _near_words(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pairs of near words in some whole blocks, each pair once in each direction."""
    block = table.column("block").to_numpy()
    order = np.argsort(block, kind="stable")
    edge = np.append(True, block[order][1:] != block[order][:-1])
    many = np.diff(np.append(np.flatnonzero(edge), len(block)))
    table = table.take(pa.array(order[np.repeat(many, many) > 1]))
    width = table.column("width").to_numpy()
    for w in np.unique(width).tolist():
        part = table.filter(pa.array(width == w)).combine_chunks()
        letters, size = _letters(part.column("piece").combine_chunks(), w)
        block = part.column("block").to_numpy()
        order = np.lexsort((*letters.T[::-1], block))
        letters, size = letters[order], size[order]
        a, b = one_edit_pairs(block[order], letters, size)
        # Two longer words also meet in a block of their own length. A letter added just behind a piece
        # also stands before the next one.
        last = part.column("last").to_numpy(zero_copy_only=False)[order]
        new = (size[a] + size[b] <= 2 * w + 1) & (last[a] | (letters[a, :w] != letters[b, :w]).any(axis=1))
        a, b = pa.array(order[a[new]]), pa.array(order[b[new]])
        pairs = pa.table({"word": part.column("word").take(a), "near": part.column("word").take(b), "near_n": part.column("n").take(b)})
        yield from pairs.to_batches()


def near_words(words: DataFrame, least_letters: int) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of different words with one edit between them, in both directions."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size > CHUNK:
                table = pa.Table.from_batches(waiting)
                block = table.column("block").to_numpy()
                cut = int(np.searchsorted(block, block[-1]))
                if cut:
                    yield from _near_words(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
                size = table.num_rows - cut
        if size:
            yield from _near_words(pa.Table.from_batches(waiting))

    dealt = blocks(words, least_letters).repartition("block").sortWithinPartitions("block")
    pairs = dealt.mapInArrow(search, "word string, near string, near_n bigint")
    # Blocks are told apart by a hash, so pairs are checked once more.
    return pairs.filter(F.levenshtein("word", "near", 1) == 1)


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``(word, root)``: where the forms of forms end. Each round doubles the steps, so chains of n take log n rounds."""
    spark = forms.sparkSession
    roots, step = write_and_read(spark, forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        step += 1
        moved = write_and_read(spark, moved, f"{folder}/roots-{step}")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of ``docs`` with its count, its near words and the common form that it may be a variant of.

    Words are the longest runs of LETTERS, with only A to Z lower-cased, of at least
    ``least_letters`` letters and ``least_count`` occurrences in all texts. Words are near if one
    letter added, left out or replaced turns one into the other. The form of a word is its near
    word with the highest count (of equal ones the first in code-point order), if that count is at
    least ``ratio`` times its own. The root is where following forms ends: the word itself, if it has no form.

    Columns: word, form, root, n, n_near and form_n; form and form_n are null without a form. Null and empty
    texts have no words. Repeated rows count each for themselves. Without words there are no rows.
    Only counts of words leave the tasks that read texts; memory grows with the longest text and word.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "spelling")
    words = write_and_read(spark, word_counts(docs, least_letters, least_count), f"{folder}/words")
    best = near_words(words, least_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    known = words.join(best, "word", "left")
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
                         F.when(is_form, -F.col("best.rank")).alias("form_n"))
    known = write_and_read(spark, known, f"{folder}/near")
    roots = _roots(known.filter("form is not null"), folder)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
