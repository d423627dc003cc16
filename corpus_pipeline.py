"""Prepares a text corpus for training: from raw documents to mixed, tokenized files.

Each stage takes the documents its predecessor kept.  Toxic documents, near duplicates and
documents with benchmark items go; the rest is mixed to the sources' target weights and
written as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import decontamination, mixing, simhash, token_files, toxicity
from comptoir.llm.shared import bound_batches, table
from comptoir.session import new_run_dir


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    bound_batches(spark)
    return simhash.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.drop_leaked(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that the source mixture takes; a document taken twice has two rows."""
    bound_batches(spark)
    return mixing.mix_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mixture: one row per document with its place in them."""
    bound_batches(spark)
    return token_files.tokenize_to_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))


STAGES = [("toxicity", keep_civil), ("near duplicates", keep_distinct), ("benchmark decontamination", keep_unseen),
          ("source mixture", mix), ("token files", write_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
