"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mask secrets, and pack.

Each stage takes (spark, docs, root) and returns a DataFrame that is written as Parquet and read again for the next.
All but the last return the columns of the documents, and keep the values of any further columns, whatever their
names. Null and empty texts fail the quality rules; the later stages take them as texts without words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijera.llm import decontaminate, near_duplicates, packing, quality, secrets, tokens
from tijera.llm.text import read_documents, set_aside
from tijera.sources.tables import scratch_root


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or lie far from others of their language and source."""
    return set_aside(docs, ["text", "lang", "source"], lambda held: quality.judge(held).where("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    return set_aside(docs, ["doc_id", "text"], lambda held: near_duplicates.find_near_duplicates(held).where("first_of_class"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop contaminated documents and cut benchmark passages out of the others."""
    return _recount(decontaminate.decontaminate(docs, read_documents(spark, root, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials in the texts."""
    return _recount(secrets.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences, one row for each piece."""
    return packing.pack(docs, tokens.tokenizer_path("word_bpe_49k.json"), 2, keep=["doc_id"])


def _recount(docs: DataFrame) -> DataFrame:
    """Bring `n_chars`, the length of the text, up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents under `root` and return the packed sequences."""
    docs, folder = read_documents(spark, root), scratch_root(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
