"""Cleaning of a document corpus for training, from raw documents to packed sequences.

Each stage takes the documents that the one before kept, as ``(spark, docs,
tables_dir)``, and returns a DataFrame. ``run`` writes every stage's result to
the shared folder and reads it again, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.llm import exact_copies, near_copies, packing, secrets, toxicity
from estate.llm.common import documents, tokenizer_file
from estate.session import run_dir
from estate.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the ``labels`` table doesn't call toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_copies.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more."""
    return near_copies.drop_near_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and ``n_chars`` brought up to date."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents' token streams in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``tables_dir``."""
    folder, docs = run_dir(spark, "corpus"), documents(spark, tables_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
