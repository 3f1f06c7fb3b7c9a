"""One job for each operator: the whole table of a folder in, its full result out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from comanda.llm.html_text import main_text
from comanda.llm.packing import pack_documents
from comanda.llm.personal_data import PATTERNS, find_personal_data
from comanda.llm.quality import passes, quality_ledger
from comanda.llm.repeated_bytes import remove_repeats
from comanda.llm.repeated_lines import drop_repeated_lines
from comanda.llm.similar_sets import similar_documents
from comanda.llm.similar_vectors import similar_vectors
from comanda.llm.tokens import count_tokens, decode_ids, encode_texts
from comanda.llm.toxicity import fit_toxicity, score_toxicity
from comanda.session import prepare, table_path

#: Tokens that a model reads at once, for the report of documents over the limit.
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    """A file in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(root, table)).select(*columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, broken rules and the verdict of the current policy for every document."""
    ledger = quality_ledger(_read(spark, root, "documents", "doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(_read(spark, root, "documents", "doc_id", "text"), size=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def token_round_trip(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ranks = ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(_read(spark, root, "documents", "doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    docs = _read(spark, root, "documents", "doc_id", "text")
    return pack_documents(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    docs = _read(spark, root, "documents", "doc_id", "text")
    return count_tokens(docs, model or tokenizer_file("piece_bpe_32k.model")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(_read(spark, root, "pages", "page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_read(spark, root, "documents", "doc_id", "text"), keep_text=False)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return remove_repeats(_read(spark, root, "documents", "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the first of each group is kept."""
    return similar_vectors(_read(spark, root, "embeddings", "vec_id", "embedding")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many documents share."""
    return drop_repeated_lines(_read(spark, root, "documents", "*"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic. A fifth of them is held out from the fit, to judge the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _read(spark, root, "documents", "doc_id", "text").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    labels = _read(spark, root, "labels", "doc_id", "toxic").filter(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs.filter("not held_out"), labels))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
