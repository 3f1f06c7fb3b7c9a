"""Personal data in texts: patterns of its own form, and identifiers found by their context.

Identifiers of a known form are seeds. The two words before a seed are a
lexical pattern; patterns and the words they introduce form a graph. Scores
pass between them: a pattern is as good as the words it introduces, and a word
as good as its other patterns that are reliable. Patterns that end with high confidence and several
different seeds reveal identifiers whose form alone doesn't give them away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from comanda.session import run_dir
from comanda.sources.store import write_and_read

#: Patterns by kind, in the order in which kinds are listed. Each starts where a run
#: of its first characters starts or the last match ended, which finds the same matches
#: as trying every character, without scanning a run again from each of them.
PATTERNS: dict[str, str] = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that could be identifiers: at least six characters with a digit.
IDENTIFIER = r"(?<![^\s])(?=[^\s]{6})(?=[^\s0-9]*+[0-9])[^\s]++"

#: Rounds in which patterns and words score each other.
ROUNDS = 3
#: Different seeds that a pattern needs, and its least score.
SEEDS, CONFIDENCE = 5, 0.8

SPAN = "struct<start:int,stop:int,value:string>"


def matches(pattern: str) -> Column:
    """All matches of a pattern in text, leftmost first: array of (start, stop, value) in characters."""
    return F.expr(f"""aggregate(
        arrays_zip(split(text, r'{pattern}', -1), regexp_extract_all(text, r'{pattern}', 0)),
        named_struct('at', 0, 'found', cast(array() as array<{SPAN}>)),
        (a, x) -> named_struct(
            'at', a.at + coalesce(length(x.`0`), 0) + coalesce(length(x.`1`), 0),
            'found', if(x.`1` is null, a.found, concat(a.found, array(cast(named_struct(
                'start', a.at + coalesce(length(x.`0`), 0),
                'stop', a.at + coalesce(length(x.`0`), 0) + length(x.`1`), 'value', x.`1`) as {SPAN}))))),
        a -> a.found)""")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    doubled = lambda d: (2 * d) % 10 + F.floor(d / 5).cast("int")
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: F.when(
        i % 2 == 0, d.try_cast("int")).otherwise(doubled(d.try_cast("int"))))
    return F.aggregate(digits, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


#: What a match must fulfil besides its pattern.
CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda v: F.when(F.length(_digits(v)).between(14, 19), _luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def known_forms() -> Column:
    """The checked matches of all kinds in text, by start and kind: array of (start, order, stop, kind)."""
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    needs = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        may = needs.get(kind, F.col("text").rlike("[0-9]"))
        checked = F.filter(F.when(may, matches(pattern)).otherwise(none), lambda m: CHECKS[kind](m["value"]))
        found.append(F.transform(checked, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["stop"].alias("stop"), F.lit(kind).alias("kind"))))
    return F.array_sort(F.concat(*found))


def _learnt(words: DataFrame, folder: str) -> DataFrame:
    """Patterns (context) that reliably introduce identifiers, each with the kind of most of its seeds.

    ``words`` has context, value and kind, null where the value isn't a seed.
    Repeated rows count once, so copies of a document add no evidence.
    """
    graph = write_and_read(words.sparkSession, words.groupBy("context", "value").agg(F.max("kind").alias("kind")),
                           f"{folder}/graph")
    seeds = graph.filter("kind is not null").groupBy("context", "kind").agg(F.count("*").alias("n"))
    seeds = seeds.groupBy("context").agg(F.sum("n").alias("seeds"), F.max_by("kind", F.struct("n", "kind")).alias("kind"))
    seeds = seeds.filter(F.col("seeds") >= SEEDS)
    graph = graph.withColumnRenamed("kind", "seed").join(seeds, "context")
    scored = graph.withColumn("score", F.col("seed").isNotNull().cast("double"))
    for i in range(ROUNDS):
        # Only reliable patterns vouch for a word, and none for itself, or doubtful ones would raise each other.
        patterns = scored.groupBy("context").agg(F.avg("score").alias("confidence")).filter(F.col("confidence") >= CONFIDENCE)
        rated = graph.join(patterns, "context", "left")
        value = rated.groupBy("value").agg(F.sum("confidence").alias("total"), F.count("confidence").alias("n"))
        others = F.col("n") - F.col("confidence").isNotNull().cast("int")
        found = F.when(others > 0, (F.col("total") - F.coalesce("confidence", F.lit(0.0))) / others).otherwise(0.0)
        scored = write_and_read(words.sparkSession, rated.join(value, "value").withColumn(
            "score", F.when(F.col("seed").isNotNull(), 1.0).otherwise(found)).drop("confidence", "total", "n"),
            f"{folder}/round-{i}")
    return scored.groupBy("context").agg(F.avg("score").alias("confidence"), F.first("kind").alias("kind")).filter(
        F.col("confidence") >= CONFIDENCE).select("context", "kind")


def find_personal_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Spans of personal data in every text: all columns of ``docs``, and base and spans.

    Without ``keep_text`` the text itself is left out, and isn't written anywhere.

    Both are arrays of (start, order, stop, kind) in characters, sorted by start
    and kind; stop is exclusive. base has the matches of known forms, spans adds
    the words that learnt contexts introduce, unless they overlap a known one.
    Only whole words of six characters or more with a digit are added. A null or
    empty text has no spans. Repeated rows stay. Columns called base or spans are
    replaced. Empty input gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "personal-data")
    kept = [c for c in docs.columns if c not in ("base", "spans") and (keep_text or c != "text")]
    text = F.coalesce("text", F.lit(""))
    candidates = F.when(F.col("text").rlike("[0-9]"), matches(IDENTIFIER))
    before = lambda start: F.lower(F.regexp_extract(
        F.substring(F.col("text"), F.greatest(F.lit(1), start - 79), F.least(start, F.lit(80))), r"(\S+\s+\S+)\s+\S*$", 1))
    word = lambda start, stop, value, kind: F.struct(
        start.alias("start"), stop.alias("stop"), F.xxhash64(value).alias("value"), before(start).alias("context"),
        kind.cast("string").alias("kind"))
    # Of forms that overlap, as a card in a phone number, the first is the seed.
    seeds = F.filter("base", lambda b, i: (i == 0) | (F.get("base", i - 1)["stop"] <= b["start"]))
    unknown = F.filter(F.coalesce(candidates, F.expr(f"cast(array() as array<{SPAN}>)")), lambda m: ~F.exists(
        "base", lambda b: (b["start"] < m["stop"]) & (b["stop"] > m["start"])))
    table = docs.select(F.struct(*kept).alias("document"), text.alias("text")).select(
        "document", "text", known_forms().alias("base")).select("document", "base", F.concat(
            F.transform(seeds, lambda b: word(b["start"], b["stop"], F.substring(
                F.col("text"), b["start"] + 1, b["stop"] - b["start"]), b["kind"])),
            F.transform(unknown, lambda m: word(m["start"], m["stop"], m["value"], F.lit(None)))).alias("words"))
    table = write_and_read(spark, table.withColumn("row", F.monotonically_increasing_id()), f"{folder}/found")

    words = table.select("row", F.explode("words").alias("word")).select("row", "word.*").filter("context <> ''")
    learnt = _learnt(words, folder)
    more = words.filter("kind is null").drop("kind").join(learnt, "context").withColumn(
        "order", F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int") - 1)
    more = more.groupBy("row").agg(F.collect_list(F.struct("start", "order", "stop", "kind")).alias("more"))
    return table.join(more, "row", "left").select(
        "document.*", "base", F.array_sort(F.when(F.col("more").isNull(), F.col("base")).otherwise(
            F.concat("base", "more"))).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in text replaced by its kind in brackets.

    Overlapping spans are replaced together, by the kind of the first. Other
    columns are unchanged, and a null text stays null; see ``find_personal_data``.
    """
    found = find_personal_data(docs)
    pieces = F.expr("""aggregate(spans, named_struct('at', 0, 'parts', cast(array() as array<string>)),
        (a, s) -> named_struct('at', greatest(a.at, s.stop), 'parts', if(s.start < a.at, a.parts, concat(a.parts,
            array(substring(text, a.at + 1, s.start - a.at), concat('[', upper(s.kind), ']'))))),
        a -> concat(array_join(a.parts, ''), substring(text, a.at + 1)))""")
    return found.withColumn("text", F.when(F.size("spans") > 0, pieces).otherwise(F.col("text"))).select(*docs.columns)
