"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from comanda.llm.jobs import tokenizer_file
from comanda.llm.packing import pack_documents
from comanda.llm.personal_data import mask_personal_data
from comanda.llm.quality import reject_low_quality
from comanda.llm.repeated_lines import drop_repeated_lines
from comanda.llm.similar_sets import similar_documents
from comanda.session import run_dir
from comanda.sources.store import write_and_read


def _with_length(docs: DataFrame) -> DataFrame:
    """Documents whose n_chars, if they have it, is again the length of their text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return reject_low_quality(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many documents share."""
    return _with_length(drop_repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    row = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("key")]
    firsts = similar_documents(docs).filter("is_first").select(
        F.coalesce("doc_id", F.lit(-1)).alias("id"), F.col("text_key").alias("key"))
    # Documents travel as one column, so that theirs may have any names.
    whole = docs.select(F.struct(*docs.columns).alias("document"), *row)
    # A row that occurs several times has one id and text, so it would pass as often.
    return whole.join(firsts, ["id", "key"], "left_semi").dropDuplicates(["id", "key"]).select("document.*")


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_length(mask_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each stage makes is written before the next one."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
