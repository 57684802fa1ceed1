"""Exact deduplication of documents against a stored index of digests.

Texts count as equal when they are identical without ASCII white space.  The
index holds the SHA-256 digest of every distinct text ever loaded, bucketed and
sorted.  A load is reduced to one row per digest and anti-joined with the index;
what remains is new and is appended.  For the others the index counts the copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.digest_index import DigestTables
from cinesift.llm.staging import keep_rows, new_folder, numbered, stage, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
TEXTS = "texts"


class TextIndex:
    """Every distinct text's ``digest``, ``keep_id`` (the document that stays) and ``copies``, in a folder that may be opened again."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int | None = None):
        self.tables = DigestTables(spark, name, path, "digest", buckets)

    def read(self) -> DataFrame | None:
        """One row per text.  Each load has a row of its own in the table; they lie together, so nothing is shuffled."""
        rows = self.tables.read(TEXTS)
        return rows and rows.groupBy("digest").agg(F.first("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))

    def append(self, rows: DataFrame) -> None:
        self.tables.write(rows.select("digest", "keep_id", "copies"), TEXTS)


def new_index(spark: SparkSession) -> TextIndex:
    """An empty index in the shared folder, for a corpus that is loaded in one go."""
    path = new_folder(spark, "texts")
    return TextIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path)


def _load(digests: DataFrame, index: TextIndex) -> DataFrame:
    """Adds ``digests`` to the index and returns ``digest, keep_row``: which of these rows stays, for every text that has one."""
    first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = digests.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
    groups = stage(groups.select("digest", F.col("first.doc_id").alias("keep_id"), "copies", F.col("first.row").alias("keep_row")), "text-groups")
    earlier = index.read()
    if earlier is None:
        index.append(groups)
        return groups.select("digest", "keep_row")
    fresh = stage(groups.join(earlier.hint("merge"), "digest", "left_anti"), "new-texts")
    known = stage(groups.drop("keep_id").join(earlier.select("digest", "keep_id").hint("merge"), "digest"), "known-texts")
    # the stored document may be loaded again
    again = digests.join(known.select("digest", "keep_id"), "digest").where("doc_id = keep_id").groupBy("digest")
    again = stage(again.agg(F.min_by("row", F.struct(-F.col("chars"), "row")).alias("keep_row")), "known-again")
    index.append(fresh.unionByName(known))
    return fresh.select("digest", "keep_row").unionByName(again)


def _decide(docs: DataFrame, index: TextIndex, batches: int) -> DataFrame:
    """What ``dedup_texts`` returns, and ``row``: the number of each row of the ``stored`` table ``docs``."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    digests = stage(
        numbered(docs.select("doc_id", "text")).select(
            "row",
            "doc.doc_id",
            F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
            F.char_length(text).alias("chars"),
        ),
        "digests",
    )
    shares = F.lit([i / batches for i in range(1, batches)])
    edges = digests.select(F.percentile_approx("chars", shares)).first()[0] if batches > 1 else None
    edges = [float("inf"), *sorted(set(edges or []), reverse=True), -1]
    stay = [_load(digests.where((F.col("chars") <= high) & (F.col("chars") > low)), index) for high, low in zip(edges, edges[1:])]
    # a copy loaded again in a later batch has a row there too; the longest came first
    stay = reduce(DataFrame.unionByName, [rows.withColumn("batch", F.lit(i)) for i, rows in enumerate(stay)])
    stay = stay.groupBy("digest").agg(F.min_by("keep_row", "batch").alias("keep_row"))
    decided = digests.join(index.read(), "digest").join(stay, "digest", "left").select(
        "row",
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        "digest",
    )
    return stage(decided, "decided")  # later loads change the index


def dedup_texts(docs: DataFrame, index: TextIndex, batches: int = 3) -> DataFrame:
    """Decides for every row of ``docs`` whether it stays, and adds the new texts to ``index``.

    Returns ``doc_id, keep_id, group_size, kept, digest``.  Within one load, of
    equal texts the one with the most code points stays, then the smallest
    ``doc_id``, null ones last, then the first row.  A text that the index
    already holds keeps its earlier document, and ``group_size`` counts the
    copies in this load plus those in the index.  A null text equals an empty
    one; an empty table gives an empty result; only ``doc_id`` and ``text`` are
    read, so other columns may have any name.  Ids may be null or repeat: one
    row of each group stays.

    The documents are loaded in ``batches``, the longest first, so that the
    index holds the one that stays before its shorter copies come.
    """
    return _decide(stored(docs), index, batches).drop("row")


def keep_first_copies(docs: DataFrame, index: TextIndex, batches: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay after ``dedup_texts``, with their own columns."""
    docs = stored(docs)
    return keep_rows(docs, _decide(docs, index, batches).where("kept").select("row"))
