"""Lines that many documents share up to variable fields, found by a tree of templates.

A line goes down the tree by its number of words and by its leading words, of which those with
digits count as fields. In the leaf it reaches, each place has words that keep coming back and
words that don't. The first ones are fixed, all others are fields: "Posted by Ann in News" and the
same line with another name become "Posted by * in News". Few leaves are reached from more than one
text, and only their lines are carried on.

Near copies of a text share all their lines, which says nothing about the
lines. So texts are put in groups of near copies, and groups are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from comanda.llm.components import components
from comanda.session import run_dir
from comanda.sources.store import write_and_read

#: Leading words that lines of one leaf share.
LEADING = 2
#: Words from which on the same line in two places is no chance.
LONG_FROM = 12
#: Hashes of three words that stand for a text, and the share of them that near copies have in common.
SKETCH, COPY = 32, 0.75
#: Rows are looked up by a table of this many bits (a power of two) before they are moved.
LOOKUP_BITS = 25


def _marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with a column ``maybe``: false where the hash in ``column`` is none of those in ``wanted``.

    Each wanted hash sets one bit. The table has at most 2 ** (LOOKUP_BITS - 6) rows of 64 bits,
    however many hashes there are, so it can be sent to all tasks.
    """
    place = F.col(column).bitwiseAND(F.lit((1 << LOOKUP_BITS) - 1))
    word = F.shiftright(place, 6).alias("_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    table = wanted.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(table), "_word", "left").withColumn(
        "maybe", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_bits")


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: key (its text), place, line, n (its words), leaf and exact (the line itself)."""
    lines = docs.select(F.xxhash64("text").alias("key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", F.trim("line")).filter("line <> ''").withColumn("words", F.split("line", " "))
    leading = F.transform(F.slice("words", 1, LEADING), lambda w: F.when(w.rlike("[0-9]"), "*").otherwise(w))
    return lines.select("key", "place", "line", F.size("words").alias("n"), F.xxhash64(F.size("words"), leading).alias("leaf"),
                        F.xxhash64("line").alias("exact"))


def _templates(lines: DataFrame, documents: int, folder: str) -> DataFrame:
    """``(exact, template)`` for each of ``lines`` (exact, leaf, n, line, many) whose fixed words are more than half of it.

    A word is fixed where at least ``documents`` lines of its leaf have it.
    """
    spark = lines.sparkSession
    words = lines.select("exact", "leaf", "n", "many", F.posexplode(F.split("line", " ")).alias("at", "word"))
    words = write_and_read(spark, words.withColumn("word", F.xxhash64("leaf", "at", "word")), f"{folder}/words")
    fixed = words.groupBy("word").agg(F.sum("many").alias("many")).filter(F.col("many") >= documents).select("word")
    kept = words.join(write_and_read(spark, fixed, f"{folder}/fixed"), "word", "left_semi")
    return kept.groupBy("exact", "leaf", "n").agg(F.count("*").alias("kept"), F.sort_array(F.collect_list("word")).alias("words")).filter(
        "2 * kept > n").select("exact", F.xxhash64("leaf", "words").alias("template"))


def near_copies(docs: DataFrame) -> DataFrame:
    """``(node, component)`` for the hash of every text that has near copies; those of a group have one component.

    A text is known by its smallest hashes of three words. Texts that share one
    of them are compared with the first and the last text that has it, so a
    hash in very many texts makes two links for each.
    """
    spark = docs.sparkSession
    words = docs.select(F.xxhash64("text").alias("key"), F.split(F.expr(r"replace(text, '\n', ' ')"), " ").alias("words"))
    hashes = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    sketches = words.filter("words is not null").select(
        "key", F.array_distinct(F.slice(F.sort_array(hashes), 1, SKETCH)).alias("sketch")).dropDuplicates(["key"])
    folder = run_dir(spark, "near-copies")
    sketches = write_and_read(spark, sketches, f"{folder}/sketches")

    values = sketches.select("key", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    ends = values.groupBy("value").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high")
    # Texts that share but a few values are no copies; copies share most of them with one of the ends.
    pairs = values.join(ends, "value").select("key", "size", F.explode(F.array("low", "high")).alias("other")).filter(
        "key <> other").groupBy("key", "other").agg(F.count("*").alias("many"), F.first("size").alias("size")).filter(
        "4 * many >= size").select("key", "other")
    # Fifteen bits of a value are enough to compare two texts.
    short = sketches.select("key", F.transform("sketch", lambda x: x.bitwiseAND(F.lit(0x7FFF)).cast("smallint")).alias("sketch"))
    pairs = pairs.join(short, "key").join(short.select(F.col("key").alias("other"), F.col("sketch").alias("others")), "other")
    alike = F.size(F.array_intersect("sketch", "others")) >= COPY * F.greatest(F.size("sketch"), F.size("others"))
    links = pairs.filter(alike).select(F.col("key").alias("a"), F.col("other").alias("b"))
    return components(write_and_read(spark, links, f"{folder}/links"))


def drop_repeated_lines(docs: DataFrame, documents: int = 10, long_documents: int = 2) -> DataFrame:
    """``docs`` without lines whose template occurs in ``documents`` different texts or more.

    More than half of a template's words are fixed, so lines that only begin alike stay. A line
    of LONG_FROM words or more also goes when it occurs, letter for letter, in ``long_documents``
    different texts. Near copies count as one text; removing copies is another task, so they
    keep the lines that only they share. Recurring lines go whatever their share of a text, and a text of
    nothing else becomes empty. Lines of white space count for nothing and stay. A null text
    stays null, and all other columns are unchanged. Repeated rows stay. Empty
    input gives no rows. Memory grows with the longest text.

    Lines are counted by hashes, with a sum for each task before any are moved. Only lines that may
    recur are moved themselves, and only texts that may lose a line are joined with their losses.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated-lines")
    recurs = lambda df: df.groupBy("kind", "hash").agg(F.count("*").alias("many"), F.min("key").alias("low"), F.max("key").alias("high")).filter(
        (F.col("low") < F.col("high")) & (F.col("many") >= F.when(F.col("kind") == "leaf", documents).otherwise(long_documents)))
    hashes = lambda df: df.withColumn("at", F.explode(F.array(
        F.struct(F.lit("leaf").alias("kind"), F.col("leaf").alias("hash")),
        F.struct(F.when(F.col("n") >= LONG_FROM, "line").alias("kind"), F.col("exact").alias("hash"))))).filter("at.kind is not null")
    recurring = write_and_read(spark, recurs(hashes(_lines(docs)).select("at.*", "key")).select("kind", "hash"), f"{folder}/recurring")
    leaves = recurring.filter("kind = 'leaf'").select(F.col("hash").alias("leaf"))
    whole = recurring.filter("kind = 'line'").select(F.col("hash").alias("exact"))

    # Lines of recurring leaves, each distinct line once
    lines = _marked(_lines(docs), "leaf", leaves).filter("maybe").join(leaves, "leaf", "left_semi")
    lines = lines.groupBy("exact").agg(*(F.first(c).alias(c) for c in ("leaf", "n", "line")), F.count("*").alias("many"))
    templates = _templates(lines, documents, folder).withColumn("least", F.lit(documents))
    templates = templates.unionByName(whole.select("exact", F.col("exact").alias("template"), F.lit(long_documents).alias("least")))
    templates = write_and_read(spark, templates, f"{folder}/templates")

    places = _marked(_lines(docs).select("key", "place", "exact"), "exact", templates.select("exact")).filter("maybe").drop("maybe")
    places = write_and_read(spark, places, f"{folder}/places")
    texts = places.select("key", "exact").distinct().join(templates, "exact").select("template", "least", "key").distinct()
    enough = lambda df: df.groupBy("template", "least").agg(F.count("*").alias("texts")).filter("texts >= least").drop("texts")
    texts = write_and_read(spark, texts.join(enough(texts), ["template", "least"], "left_semi"), f"{folder}/texts")
    # Only now does it matter which of these texts are copies.
    holders = _marked(docs.select("text", F.xxhash64("text").alias("key")), "key", texts.select("key")).filter("maybe")
    copies = near_copies(holders.select("text")).withColumnRenamed("node", "key")
    groups = texts.join(copies, "key", "left").select("template", "least", F.coalesce("component", "key").alias("group")).distinct()
    dropped = templates.join(enough(groups), ["template", "least"], "left_semi").select("exact").distinct()
    losses = places.join(dropped, "exact", "left_semi").groupBy("key").agg(F.collect_set("place").alias("places"))
    losses = write_and_read(spark, losses, f"{folder}/losses")

    marked = _marked(docs.select(F.struct(*docs.columns).alias("document"), "text", F.xxhash64("text").alias("key")), "key", losses)
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("places", i)), "\n")
    text = F.when(F.col("places").isNotNull(), rest).otherwise(F.col("text"))
    # Losses grow with the texts, so they are never sent to all tasks, and the plan is the same at every size.
    shorter = marked.filter("maybe").join(losses.hint("merge"), "key", "left").select(
        *(text.alias("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))
    return marked.filter("not maybe").select("document.*").unionByName(shorter)
