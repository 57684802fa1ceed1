"""Readers for the three raw inputs, in their stored and their original formats.

The stored tables are Parquet (one per input, splittable, column-pruned and
filter-pushed).  The original formats are a JSON array of infobox objects and
two headered CSV files.  Their readers produce the same schemas, and the session
setting ``cinesift.input.format`` chooses what every job reads: ``parquet`` or
``original``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.functions.names import quote
from cinesift.operators.records import RECORD_TYPE
from cinesift.settings import stored_step
from cinesift.sources import split_text

RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"

# Text that pandas' CSV reader treats as missing by default; the catalog export
# was written with these meaning "no value".
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
    "n/a", "nan", "null",
]


FORMAT_CONF = "cinesift.input.format"


def input_format(spark: SparkSession) -> str:
    return spark.conf.get(FORMAT_CONF, "parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input ``name`` under ``data_dir``, in the session's input format."""
    place = f"{data_dir.rstrip('/')}/{name}"
    if input_format(spark) == "parquet":
        return spark.read.parquet(f"{place}.parquet")
    read, ending = {
        "wiki_records": (read_json_records, "json"),
        "movie_catalog": (read_catalog_csv, "csv"),
        "ratings": (read_ratings_csv, "csv"),
    }[name]
    return read(spark, f"{place}.{ending}")


class DamagedInput(ValueError):
    """An input file that cannot be read whole."""


def _numbered(records: DataFrame) -> DataFrame:
    """``record_no, body`` from ``file, number, body``, counted from 1 over the files in path order."""
    counts = records.groupBy("file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return records.join(offsets, "file").select((F.col("_offset") + F.col("number") + 1).cast("bigint").alias("record_no"), "body")


def _nesting(text: Column) -> Column:
    """Brackets opened less brackets closed, of text without escapes that starts outside quotes."""
    bare = F.regexp_replace(text, '"[^"]*+(?:"|$)', "")
    return F.regexp_count(bare, F.lit(r"[\[{]")) - F.regexp_count(bare, F.lit(r"[\]}]"))


def _json_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text of JSON arrays cut at every closing brace: ``number`` counts the objects that ended before a piece.

    An object ends at a brace outside quotes that leaves only the array open.
    ``depth`` is the nesting after a piece and its brace.  The last piece of a
    file counts a brace that it lacks, so an array that was closed ends at -1.
    """
    quotes = F.char_length("_plain") - F.char_length(F.replace("_plain", F.lit('"')))
    parts = split_text.pieces(spark, path, "}").withColumn("_plain", F.regexp_replace("text", r"(?s)\\.", "__"))
    # how the nesting changes if a piece starts outside quotes, or inside; its brace counts if it lies outside
    parts = parts.select(
        *split_text.PLACE,
        "text",
        (quotes % 2).alias("quotes"),
        (_nesting(F.col("_plain")) - (1 - quotes % 2)).alias("outside"),
        (_nesting(F.concat(F.lit('"'), "_plain")) - quotes % 2).alias("inside"),
    )
    sizes = {"opened": F.col("quotes"), "byte_offset": F.octet_length("text") + 1}
    found = split_text.with_totals_before(stored_step(parts, "json-pieces"), **sizes)
    quoted = F.col("opened") % 2 == 1
    found = found.withColumn("change", F.when(quoted, F.col("inside")).otherwise(F.col("outside")))
    found = split_text.with_totals_before(found, depth=F.col("change"))
    found = found.withColumn("depth", F.col("depth") + F.col("change"))
    ends = (F.col("depth") == 1) & ((F.col("opened") + F.col("quotes")) % 2 == 0)
    return split_text.with_totals_before(found.withColumn("ends", ends), number=ends)


def _refuse(damage: Row | None) -> None:
    if damage:
        raise DamagedInput(f"{damage['file']} is damaged at or after byte {damage['byte_offset']}")


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """A JSON array of objects per file to ``(record_no, body)``, in file order; ``body`` is each object's exact text.

    Many tasks read one file.  Raises :class:`DamagedInput` with the place of
    the damage if a file is cut off or holds anything that is not JSON, so that
    no later step takes part of a dump for the whole.  An object may name a key
    twice.  An empty file has no records.
    """
    parts = _json_pieces(spark, path)
    between_objects = (F.col("depth") - F.col("change") == 1) & (F.col("opened") % 2 == 0)
    files = parts.groupBy("file").agg(
        F.max_by("depth", F.struct("block", "at")).alias("depth"), F.coalesce(F.max(F.when(between_objects, F.col("byte_offset"))), F.lit(0)).alias("byte_offset")
    )
    # checked first, because an object that never ends would hold the rest of its file
    _refuse(files.where("depth <> -1").orderBy("file").first())
    items = split_text.joined(parts, ["file", "number"], "}", F.min("byte_offset").alias("byte_offset"), F.max("ends").alias("ends"))
    start = F.when(F.col("ends"), F.locate("{", F.col("text"))).otherwise(F.char_length("text") + 1)
    items = stored_step(
        items.select(
            "file",
            "number",
            "byte_offset",
            F.substring("text", F.lit(1), start - 1).alias("before"),
            F.when(F.col("ends"), F.concat(F.substring("text", start, F.char_length("text")), F.lit("}"))).alias("body"),
        ),
        "json-records",
    )
    first, ended = F.col("number") == 0, F.col("body").isNull()
    between = (
        F.when(first & ended, r"^\s*\[\s*\]\s*$").when(first, r"^\s*\[\s*$").when(ended, r"^\s*\]\s*$").otherwise(r"^\s*,\s*$")
    )
    good = F.regexp_like("before", between) & (ended | F.from_json("body", RECORD_TYPE).isNotNull())
    _refuse(items.where(~good).orderBy("file", "number").first())
    return _numbered(items.where(~ended))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """One JSON object per line to ``(record_no, body)``, blank lines left out, in file order."""
    lines = split_text.pieces(spark, path, "\n").withColumn("text", F.rtrim(F.col("text"), F.lit("\r")))
    lines = split_text.with_totals_before(lines.where("trim(text) <> ''"), number=F.lit(1))
    return _numbered(lines.withColumnRenamed("text", "body"))


def recover_json_records(spark: SparkSession, path: str) -> DataFrame:
    """What is left of a damaged JSON array that has one object per line.

    Returns ``file, position, byte_offset, body`` for every line but the array's
    own brackets: its place among them from 1, its place in the file, and the
    object's exact text, or null if the line isn't one whole object.  Damage to
    one line never affects another.
    """
    lines = split_text.pieces(spark, path, "\n").withColumn("held", ~F.regexp_like("text", F.lit(r"^\s*[\[\]]?\s*$")))
    lines = split_text.with_totals_before(lines, byte_offset=F.octet_length("text") + 1, position=F.col("held"))
    body = F.regexp_replace("text", r",\s*$", "")
    # neither a bracket nor a brace too many passes both of the outer tests
    whole = (
        F.json_object_keys(body).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"":'), body, F.lit("}"))).isNotNull()
    )
    return lines.where("held").select("file", (F.col("position") + 1).alias("position"), "byte_offset", F.when(whole, body).alias("body"))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalog export: every field as text, quoted multi-line fields allowed.

    Missing-value tokens become NULL, as the export intended.  Many tasks read
    one file: a line starts a record if the quotes before it are paired.
    """
    options = {"header": "true", "escape": '"'}
    columns = spark.read.options(**options).csv(path).columns
    lines = split_text.pieces(spark, path, "\n").withColumn("text", F.rtrim(F.col("text"), F.lit("\r")))
    quotes = F.char_length("text") - F.char_length(F.replace("text", F.lit('"')))
    lines = split_text.with_totals_before(lines, opened=quotes)
    starts = (F.col("opened") % 2 == 0).cast("int")
    lines = split_text.with_totals_before(lines.withColumn("starts", starts), number=starts)
    # the first record of each file names the columns
    records = split_text.joined(lines.withColumn("number", F.col("number") + F.col("starts")), ["file", "number"], "\n")
    schema = ", ".join(f"{quote(c)} string" for c in columns)
    raw = records.where("number > 1 AND text <> ''").select(F.from_csv("text", schema, options).alias("line")).select("line.*")
    return raw.select(
        *[F.when(~F.coalesce(F.col(quote(c)).isin(MISSING_TOKENS), F.lit(False)), F.col(quote(c))).alias(c) for c in raw.columns]
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ratings log with its declared schema (splittable, no inference pass); NaN counts as missing."""
    log = spark.read.schema(RATINGS_SCHEMA).option("header", True).csv(path)
    return log.withColumn("rating", F.when(~F.isnan("rating"), F.col("rating")))
