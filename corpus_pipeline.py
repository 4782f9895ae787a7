"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, secrets are masked, and what
is left is packed. Each stage's result is written and read again, so that a lost executor costs no
more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import tokenizer_file
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.secrets import find_secrets, mask_secrets
from tidemark.llm.toxicity import drop_toxic
from tidemark.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the classifiers, trained on the labelled ones, find toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows without a doc_id stay, as do rows that repeat a kept one.
    """
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def with_masked_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put a mask in place of every secret, and count the characters again."""
    masked = mask_secrets(find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into training sequences, similar ones side by side."""
    return pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", with_masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name)
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
