"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinesift.llm import exact_dedup, packing, queries, simhash, toxicity
from cinesift.llm.staging import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model, learned from the stored labels, rejects."""
    model = queries.toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, "_toxicity").where(f"_toxicity < {queries.TOXIC}").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of texts that are equal but for white space."""
    return exact_dedup.keep_first_copies(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, words=4, radius=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.pack(docs, vocabulary, queries.END_ID, queries.SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the documents; each reads what the one before it stored."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
