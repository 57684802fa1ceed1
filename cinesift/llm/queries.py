"""The corpus operators applied to whole tables: one function per job, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import (
    exact_dedup, hard_negatives, line_dedup, main_text, manifest, mixing, neighbours, packing, pieces, sharding, simhash, toxicity,
)

#: A document with at least this score counts as toxic.
TOXIC = 0.7
#: The end-of-text id of the byte-level packing vocabulary's model family, and the length of a training sequence.
END_ID, SEQUENCE = 2, 1024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _hex(column: str) -> F.Column:
    return F.lower(F.hex(column))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops lines that a document with a smaller id already holds; reports a checksum of what stays."""
    found = line_dedup.dedup_lines(read(spark, data_dir, "documents"), line_dedup.new_runs(spark))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents whose SimHash fingerprints over 4-word shingles differ in at most 4 bits."""
    groups = simhash.near_groups(read(spark, data_dir, "documents"), words=4, radius=4)
    return groups.select("doc_id", F.lpad(_hex("fp"), 16, "0").alias("fingerprint"), "component_id")


def _third(doc_id: F.Column) -> F.Column:
    return F.crc32(doc_id.cast("string")) % 3


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learns toxicity from two thirds of the labelled documents; the last third is for measuring."""
    known = labels.where(_third(F.col("doc_id")) != 1).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.learn(docs, known)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id",
        (_third(F.col("doc_id")) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds the 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), 20)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents out to 8 shards of near equal bytes."""
    placed = sharding.shard_by_size(read(spark, data_dir, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the main text of every web page."""
    return main_text.extract(read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Packs all documents into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    vocabulary = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    pieces = packing.pack(read(spark, data_dir, "documents"), vocabulary, END_ID, SEQUENCE)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds documents whose texts are equal but for white space, and which of each group stays."""
    found = exact_dedup.dedup_texts(read(spark, data_dir, "documents"), exact_dedup.new_index(spark))
    return found.withColumn("digest", _hex("digest")).withColumnRenamed("digest", "text_sha256")


def piece_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes every document into SentencePiece tokens, and checks that decoding gives the text back."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return pieces.encode(read(spark, data_dir, "documents"), model).withColumn("n_ids", F.size("ids").cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes the sources of all documents by weight: how many words of each document a training run reads."""
    return mixing.mix(read(spark, data_dir, "documents"), weights=(5, 2, 1), most=3)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds hard negatives for every fiftieth embedding; every seventh has been given a wrong label."""
    vectors = read(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(
        vectors.select(
            F.col("vec_id").alias("id"),
            label.alias("label"),
            hard_negatives.whole_numbers(F.col("embedding"), 256).alias("vector"),
            (F.col("vec_id") % 50 == 0).alias("anchor"),
        )
    )


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks a copy of all documents, in which every third lost its capitals, against their Merkle manifest."""
    text, capitals = F.col("text"), line_dedup.CAPITALS
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate(text, capitals, capitals.lower())).otherwise(text)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = read(spark, data_dir, "documents").select(
        F.col("lang").alias("tree"),
        F.col("doc_id").alias("key"),
        manifest.leaf(*fields, text).alias("leaf"),
        manifest.leaf(*fields, changed).alias("claimed"),
    )
    return manifest.check(manifest.build(rows)).withColumnsRenamed({"key": "doc_id", "proof": "proof_sha256"})


# SQL (DuckDB dialect) stating the result of ``equal_documents`` over the table ``documents``.
EQUAL_DOCUMENTS_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
), groups AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM groups
"""
