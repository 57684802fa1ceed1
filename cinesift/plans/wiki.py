"""Jobs over the scraped infobox dump (``wiki_records``: ``record_no``, ``body``).

The cleaning chain is: parse each JSON body into ``rec map<string, variant>``,
keep film records, fold alternate titles, merge synonym keys, derive the imdb
id, keep the first record per id, prune keys that are mostly null, then parse
money, dates and durations.  Every job below is one step of that chain, or a
profile of it, and takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import parsing as P
from cinesift.functions import values as V
from cinesift.operators import cleaning, profiling, records, rows
from cinesift.settings import store_path
from cinesift.sources.readers import read_table
from cinesift.sources.sinks import Target, write_replace

TABLE = "wiki_records"

# A film record names a director (either key), has an imdb link, and is not a
# TV series (no episode count).  Presence counts even with a JSON-null value.
FILM_ANY_OF = ["Director", "Directed by"]
FILM_ALL_OF = ["imdb_link"]
FILM_NONE_OF = ["No. of episodes"]

# Keys holding alternate titles, folded into one ``alt_titles`` object.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
    "Hepburn", "Japanese", "Literally", "Mandarin", "McCune–Reischauer", "Original title",
    "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional",
    "Yiddish",
]
ALT_TITLES = "alt_titles"

# Synonym renames, applied in this order; each moves the old key's value to the
# new key, overwriting it.  Two production-company keys end in a space.
SYNONYM_RENAMES = [
    ("Adaptation by", "Writer(s)"),
    ("Country of origin", "Country"),
    ("Directed by", "Director"),
    ("Distributed by", "Distributor"),
    ("Edited by", "Editor(s)"),
    ("Length", "Running time"),
    ("Original release", "Release date"),
    ("Music by", "Composer(s)"),
    ("Produced by", "Producer(s)"),
    ("Producer", "Producer(s)"),
    ("Productioncompanies ", "Production company(s)"),
    ("Productioncompany ", "Production company(s)"),
    ("Released", "Release Date"),
    ("Release Date", "Release date"),
    ("Screen story by", "Writer(s)"),
    ("Screenplay by", "Writer(s)"),
    ("Story by", "Writer(s)"),
    ("Theme music composer", "Composer(s)"),
    ("Written by", "Writer(s)"),
]
CANONICAL_FIELDS = [
    "Writer(s)", "Country", "Director", "Distributor", "Editor(s)", "Running time",
    "Release date", "Composer(s)", "Producer(s)", "Production company(s)",
]

# A key is kept when it is null in fewer than this share of deduplicated records.
KEY_NULL_SHARE = 0.9

# Canonical keys carried into the movies table as string arrays, by output name.
MOVIE_LIST_FIELDS = {
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
PARSED_FIELDS = ["Box office", "Budget", "Release date", "Running time"]
TEXT_FIELDS = {"url": "url", "title": "title", "imdb_link": "imdb_link"}

# Keys the clean table and the movies table are built from; pruning one fails.
REQUIRED_KEYS = sorted(set(TEXT_FIELDS.values()) | set(PARSED_FIELDS) | set(MOVIE_LIST_FIELDS.values()))

CLEAN_COLUMNS = [
    "record_no", "imdb_id", "url", "title", "imdb_link", "director",
    "box_office", "budget", "release_date", "running_time",
]

# Canonical fields as expressions over the raw record (no per-record map rebuild).
CANON = records.CanonicalKeys(ALT_TITLE_KEYS, ALT_TITLES, SYNONYM_RENAMES)


def canonical(rec: str, key: str):
    """The value of canonical ``key`` of the record column ``rec`` after folding and renames.

    A variant, NULL when the key is absent after normalization.
    """
    return CANON.value(rec, key)


# ---------------------------------------------------------------------------
# Chain steps (DataFrame -> DataFrame)
# ---------------------------------------------------------------------------

def parsed(raw: DataFrame) -> DataFrame:
    """``(record_no, rec)`` for every row of the dump."""
    return records.parse_records(raw, "body", "record_no")


def films(recs: DataFrame) -> DataFrame:
    return records.filter_by_keys(recs, FILM_ANY_OF, FILM_ALL_OF, FILM_NONE_OF)


def renamed(recs: DataFrame) -> DataFrame:
    """Synonym keys merged into a rebuilt map (no alternate-title fold)."""
    return recs.withColumn("rec", records.merge_synonyms(F.col("rec"), SYNONYM_RENAMES))


def normalized(recs: DataFrame) -> DataFrame:
    """Alternate titles folded, then synonym keys merged, into a rebuilt map."""
    return records.normalize_records(recs, ALT_TITLE_KEYS, ALT_TITLES, SYNONYM_RENAMES)


def imdb_id(rec) -> F.Column:
    return P.extract_id(V.string_value(rec["imdb_link"]))


def deduplicated(recs: DataFrame) -> DataFrame:
    """The first record (smallest ``record_no``) per imdb id; a NULL id is one group."""
    keyed = recs if "imdb_id" in recs.columns else recs.withColumn("imdb_id", imdb_id(F.col("rec")))
    return cleaning.dedupe_keep_first(keyed.select("record_no", "imdb_id", "rec"), ["imdb_id"], "record_no")


def kept_films(raw: DataFrame) -> DataFrame:
    """Deduplicated film records with their raw maps: ``(record_no, imdb_id, rec)``.

    Keys are not rewritten here; every later step reads canonical fields
    through :data:`CANON`.  (The imdb link is never renamed, so keying before
    or after normalization is the same.)
    """
    return deduplicated(films(parsed(raw)))


def presence_only(recs: DataFrame) -> DataFrame:
    """Keyed records with every value cut down to whether it is JSON null, for counting keys."""
    held, null = (F.parse_json(F.lit(value)) for value in ("1", "null"))
    marks = F.transform_values("rec", lambda k, v: F.when(V.has_value(v), held).otherwise(null))
    return recs.select("record_no", imdb_id(F.col("rec")).alias("imdb_id"), marks.alias("rec"))


def canonical_key_rows(kept: DataFrame, with_imdb_id: bool = True) -> DataFrame:
    """``(key, value)`` per canonical key of each record, plus one marker row per record."""
    extra = []
    if with_imdb_id:
        extra = [("imdb_id", "CASE WHEN imdb_id IS NOT NULL THEN CAST(imdb_id AS VARIANT) ELSE parse_json('null') END")]
    return CANON.exploded_presence(kept, "rec", extra)


def key_density(kept: DataFrame, threshold: float = KEY_NULL_SHARE) -> DataFrame:
    """Per canonical key of the kept records (plus ``imdb_id``): null count, row count, kept flag."""
    stats = records.presence_counts(canonical_key_rows(kept))
    null_count = F.col("row_count") - F.col("non_null_count")
    return stats.select(
        "key",
        null_count.alias("null_count"),
        "row_count",
        (null_count < F.lit(threshold) * F.col("row_count")).alias("kept"),
    )


def parse_fields(kept: DataFrame) -> DataFrame:
    """Typed columns from the kept records; ``rec`` stays for later steps.

    Four projections -- canonical values, texts, tokens, then typed values --
    so each canonical value, text and token is computed once per row and read
    by the next stage as a column (the planner does not copy an expensive
    expression into several readers).  The typed values, computed in generated
    code, then pass through a one-row generator: a filter on them (a date
    bound, a NULL test) stays above the parse instead of being pushed below it
    with the parse copied into it.
    """
    rec = F.col("rec")
    needed = sorted(set(TEXT_FIELDS.values()) | set(PARSED_FIELDS) | set(MOVIE_LIST_FIELDS.values()))
    slot = {k: f"_v{i}" for i, k in enumerate(needed)}
    values = kept.select("record_no", "imdb_id", "rec", *[canonical("rec", k).alias(slot[k]) for k in needed])

    def v(key: str):
        return F.col(slot[key])

    texts = values.select(
        "*",
        *[V.string_value(v(k)).alias(c) for c, k in TEXT_FIELDS.items()],
        P.money_text(V.list_to_text(v("Box office"))).alias("_box_office"),
        P.money_text(V.list_to_text(v("Budget")), citations=True).alias("_budget"),
        V.list_to_text(v("Release date")).alias("_release"),
        F.when(V.has_value(v("Running time")), F.coalesce(V.list_to_text(v("Running time")), F.lit(""))
               ).alias("_running"),
    )
    tokens = texts.select(
        "*",
        P.extract_money(F.col("_box_office")).alias("_box_office_token"),
        P.extract_money(F.col("_budget")).alias("_budget_token"),
        P.extract_date(F.col("_release")).alias("_release_token"),
    )
    out = [F.col("record_no"), F.col("imdb_id"), *[F.col(c) for c in TEXT_FIELDS]]
    out += [
        P.parse_money(F.col("_box_office_token")).alias("box_office"),
        P.parse_money(F.col("_budget_token")).alias("budget"),
        P.parse_date_token(F.col("_release_token")).alias("release_date"),
        P.parse_duration(F.col("_running")).alias("running_time"),
    ]
    out += [V.string_array(v(k)).alias(c) for c, k in MOVIE_LIST_FIELDS.items() if c != "director"]
    out += [V.string_array(v("Director")).alias("director")]
    typed = tokens.select(rec.alias("rec"), *out)
    names = [c for c in typed.columns if c != "rec"]
    return typed.select("rec", F.inline_outer(F.array(F.struct(*[F.col(c) for c in names]))))


def dense_keys(raw: DataFrame, threshold: float = KEY_NULL_SHARE) -> set[str]:
    """Canonical keys of the kept film records that are null in less than ``threshold`` of them.

    Only these reach the driver; records hold each in more than one of ten, so
    their number is bounded by the size of a record, not by the dump.
    """
    density = key_density(deduplicated(presence_only(films(parsed(raw)))), threshold)
    return {r["key"] for r in density.where("kept").select("key").collect()}


def check_keys(dense: set[str], required: list[str] = REQUIRED_KEYS) -> None:
    """Fails when a key that later steps need is too sparse; a dump without films passes."""
    lost = [k for k in required if k not in dense]
    if dense and lost:
        raise ValueError(f"keys needed later are null in too many film records: {lost}")


def typed_films(raw: DataFrame) -> DataFrame:
    """One row of typed columns per film.

    Fields are parsed before records are deduplicated, so the shuffle carries
    the columns that a job goes on to use instead of whole records.
    """
    keyed = films(parsed(raw)).withColumn("imdb_id", imdb_id(F.col("rec")))
    return cleaning.dedupe_keep_first(parse_fields(keyed).drop("rec"), ["imdb_id"], "record_no")


def clean_wiki(raw: DataFrame, required: list[str] = REQUIRED_KEYS, threshold: float = KEY_NULL_SHARE) -> DataFrame:
    """Raw dump to one clean row per film: typed columns, and ``rec``, the normalized record without sparse keys."""
    dense = dense_keys(raw, threshold)
    check_keys(dense, required)
    normal = normalized(parse_fields(kept_films(raw)))
    return normal.withColumn("rec", F.map_filter("rec", lambda k, v: k.isin(sorted(dense))))


# ---------------------------------------------------------------------------
# Jobs (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def wiki_records_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five records of the dump."""
    return rows.head_rows(_raw(spark, data_dir).select("record_no", "body"), "record_no", 5)


def wiki_records_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five records of the dump."""
    return rows.tail_rows(_raw(spark, data_dir).select("record_no", "body"), "record_no", 5)


def wiki_records_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records at positions 3600 to 3604 (zero-based) of the dump."""
    return rows.slice_rows(_raw(spark, data_dir).select("record_no", "body"), "record_no", 3600, 3605)


def wiki_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present key of every record, with its JSON kind and JSON text."""
    return records.record_fields(parsed(_raw(spark, data_dir)))


def wiki_key_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (key, JSON kind) over the raw dump."""
    return records.key_type_census(parsed(_raw(spark, data_dir)))


def wiki_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw key: records with a value, and records where it is absent or JSON null."""
    return records.key_null_counts(parsed(_raw(spark, data_dir)))


def wiki_records_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per key found anywhere in the dump (values stay ``variant``)."""
    return records.records_to_table(parsed(_raw(spark, data_dir)))


def wiki_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per key found anywhere in the dump, of the type that all its values share."""
    return records.records_to_typed_table(parsed(_raw(spark, data_dir)))


def wiki_film_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """``record_no`` of the film records."""
    return films(parsed(_raw(spark, data_dir))).select("record_no")


def wiki_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records after each stage -- raw, films, deduplicated -- from a single pass."""
    recs = parsed(_raw(spark, data_dir))
    is_film = records.key_filter(F.col("rec"), FILM_ANY_OF, FILM_ALL_OF, FILM_NONE_OF)
    film_id = F.when(is_film, imdb_id(F.col("rec")))
    one = recs.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(is_film).alias("films"),
        (F.count_distinct(film_id) + F.max(F.when(is_film & film_id.isNull(), 1).otherwise(0))).alias("dedup"),
    )
    return one.select(
        F.inline(F.array(
            F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("records")),
            F.struct(F.lit("films").alias("stage"), F.col("films").alias("records")),
            F.struct(F.lit("deduplicated").alias("stage"), F.coalesce(F.col("dedup"), F.lit(0)).cast("bigint").alias("records")),
        ))
    )


def wiki_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records holding alternate titles, with them as one key -> JSON text map."""
    f = films(parsed(_raw(spark, data_dir)))
    return f.select("record_no", records.folded_keys_text(F.col("rec"), ALT_TITLE_KEYS).alias("alt_titles")).filter(
        F.col("alt_titles").isNotNull()
    )


def wiki_synonym_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film record, the canonical fields present after the synonym renames."""
    f = films(parsed(_raw(spark, data_dir)))
    rows_ = F.array(*[
        F.when(CANON.present("rec", k), F.struct(F.lit(k).alias("field"), V.json_text(canonical("rec", k)).alias("value_json")))
        for k in CANONICAL_FIELDS
    ])
    return f.select("record_no", F.inline_outer(rows_)).filter(F.col("field").isNotNull())


def wiki_imdb_id_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imdb id of each film record, from its link."""
    return films(parsed(_raw(spark, data_dir))).select("record_no", imdb_id(F.col("rec")).alias("imdb_id"))


def wiki_dedupe_imdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per imdb id: the first film record and how many records share the id."""
    f = films(parsed(_raw(spark, data_dir))).select("record_no", imdb_id(F.col("rec")).alias("imdb_id"))
    return cleaning.group_sizes(f, ["imdb_id"], "record_no").select("imdb_id", "record_no", "n_records")


def wiki_sparse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key of the kept film records: null count, row count and whether it is kept."""
    return key_density(deduplicated(presence_only(films(parsed(_raw(spark, data_dir))))))


def _first_values(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """One field of each kept film record: ``record_no, imdb_id, value``; only that field is shuffled."""
    f = films(parsed(_raw(spark, data_dir)))
    one = f.select("record_no", imdb_id(F.col("rec")).alias("imdb_id"), canonical("rec", key).alias("value"))
    return cleaning.dedupe_keep_first(one, ["imdb_id"], "record_no")


def _parsed_field(spark: SparkSession, data_dir: str, key: str, name: str, parse) -> DataFrame:
    held = _first_values(spark, data_dir, key).filter(V.has_value(F.col("value")))
    texts = held.select("record_no", "imdb_id", V.list_to_text(F.col("value")).alias("text"))
    return texts.select("record_no", "imdb_id", parse(F.col("text")).alias(name))


def wiki_box_office_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box office in dollars per kept film record that has one."""
    return _parsed_field(spark, data_dir, "Box office", "box_office", P.parse_money_text)


def wiki_budget_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget in dollars per kept film record that has one (citation marks ignored)."""
    return _parsed_field(spark, data_dir, "Budget", "budget", lambda t: P.parse_money_text(t, citations=True))


def wiki_release_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date per kept film record that has one."""
    return _parsed_field(spark, data_dir, "Release date", "release_date", P.parse_mixed_date)


def wiki_running_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time in minutes per kept film record that has one (0 when unreadable)."""
    return _parsed_field(spark, data_dir, "Running time", "running_time", lambda t: P.parse_duration(F.coalesce(t, F.lit(""))))


def _field_texts(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    values = _first_values(spark, data_dir, key)
    return values.select("record_no", V.list_to_text(F.col("value")).alias("text")).filter(F.col("text").isNotNull())


def wiki_box_office_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box office texts (after range collapse) that neither money form matches."""
    t = _field_texts(spark, data_dir, "Box office").withColumn("text", P.money_text(F.col("text")))
    return t.filter(~P.matches_money(F.col("text")))


def wiki_budget_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget texts (after range collapse and citation removal) that no money form matches."""
    t = _field_texts(spark, data_dir, "Budget").withColumn("text", P.money_text(F.col("text"), citations=True))
    return t.filter(~P.matches_money(F.col("text")))


def wiki_release_date_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date texts in which none of the four date forms occurs."""
    return _field_texts(spark, data_dir, "Release date").filter(~P.matches_date(F.col("text")))


def wiki_running_time_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time texts that do not start with a number and ``m``."""
    return _field_texts(spark, data_dir, "Running time").filter(~P.is_loose_minutes(F.col("text")))


def wiki_running_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many running time texts follow the strict and the loose minutes forms."""
    t = _field_texts(spark, data_dir, "Running time")
    return profiling.pattern_coverage(
        t, F.col("text"), {"strict": P.DURATION_STRICT, "loose": P.DURATION_LOOSE}
    ).select(F.col("texts").cast("bigint"), F.col("strict").cast("bigint"), F.col("loose").cast("bigint"))


def wiki_language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language values of kept film records as JSON text (a list is one value)."""
    return profiling.value_counts_json(_first_values(spark, data_dir, "Language"), F.col("value"))


def wiki_non_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records whose money, date or duration field holds a non-string value."""
    f = films(parsed(_raw(spark, data_dir)))
    rows_ = F.array(*[
        F.struct(F.lit(k).alias("field"), canonical("rec", k).alias("value")) for k in PARSED_FIELDS
    ])
    e = f.select("record_no", F.inline_outer(rows_))
    kind = V.value_kind(F.col("value"))
    return e.filter(F.col("value").isNotNull() & ~kind.isin("string", "null")).select(
        "record_no", "field", kind.alias("kind"), V.json_text(F.col("value")).alias("value_json")
    )


def wiki_movies_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean wiki films, stored as the clean wiki table and returned from it."""
    clean = clean_wiki(_raw(spark, data_dir))
    path = store_path(spark, data_dir, "wiki_movies_clean")
    write_replace(clean, Target.files(path))
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def wiki_stage_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys after each cleaning stage: raw, films, normalized, keyed, kept.

    ``keyed`` adds the derived ``imdb_id`` key to the deduplicated, normalized
    records; ``kept`` counts the keys that survive the sparse-key rule.
    """
    recs = parsed(_raw(spark, data_dir))
    f = films(recs)

    def count(keys: DataFrame, stage: str) -> DataFrame:
        return keys.filter(F.col("key").isNotNull()).select("key").distinct().agg(
            F.count(F.lit(1)).alias("keys")).select(F.lit(stage).alias("stage"), "keys")

    def raw_keys(df: DataFrame) -> DataFrame:
        return df.select(F.explode_outer(F.map_keys("rec")).alias("key"))

    density = key_density(deduplicated(presence_only(f)))
    keyed = density.agg(F.count(F.lit(1)).alias("keys")).select(F.lit("keyed").alias("stage"), "keys")
    kept = density.agg(F.count_if("kept").alias("keys")).select(F.lit("kept").alias("stage"), "keys")
    normal = CANON.exploded_presence(f)
    out = count(raw_keys(recs), "raw").unionByName(count(raw_keys(f), "films")).unionByName(count(normal, "normalized"))
    return out.unionByName(keyed).unionByName(kept)

# SQL (DuckDB dialect) stating the expected result, over the raw tables registered as views
# under their own names; the tests compare the jobs above with it.

HEAD_SQL = "SELECT record_no, body FROM wiki_records ORDER BY record_no LIMIT 5"
TAIL_SQL = "SELECT record_no, body FROM wiki_records ORDER BY record_no DESC LIMIT 5"
SLICE_SQL = "SELECT record_no, body FROM wiki_records ORDER BY record_no LIMIT 5 OFFSET 3600"

_FILM_SQL = """(json_exists(body, '$."Director"') OR json_exists(body, '$."Directed by"'))
  AND json_exists(body, '$."imdb_link"') AND NOT json_exists(body, '$."No. of episodes"')"""

_IMDB_ID_SQL = """CASE WHEN json_type(body, '$."imdb_link"') = 'VARCHAR'
  THEN nullif(regexp_extract(json_extract_string(body, '$."imdb_link"'), 'tt[0-9]{7}'), '') END"""

FILM_FILTER_SQL = f"SELECT record_no FROM wiki_records WHERE {_FILM_SQL}"

IMDB_ID_EXTRACT_SQL = f"SELECT record_no, {_IMDB_ID_SQL} AS imdb_id FROM wiki_records WHERE {_FILM_SQL}"

DEDUPE_IMDB_SQL = f"""
SELECT imdb_id, min(record_no) AS record_no, count(*)::BIGINT AS n_records
FROM (SELECT record_no, {_IMDB_ID_SQL} AS imdb_id FROM wiki_records WHERE {_FILM_SQL})
GROUP BY imdb_id
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*)::BIGINT AS records FROM wiki_records
UNION ALL SELECT 'films', count(*)::BIGINT FROM wiki_records WHERE {_FILM_SQL}
UNION ALL SELECT 'deduplicated', count(DISTINCT coalesce(imdb_id, '<null>'))::BIGINT
  FROM (SELECT {_IMDB_ID_SQL} AS imdb_id FROM wiki_records WHERE {_FILM_SQL})
"""

_KIND_SQL = """CASE json_type(value)
  WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""

KEY_TYPE_CENSUS_SQL = f"""
SELECT key, {_KIND_SQL} AS kind, count(*)::BIGINT AS records
FROM wiki_records, json_each(body) GROUP BY ALL
"""

NULL_PROFILE_SQL = """
SELECT key, count(*) FILTER (WHERE json_type(value) <> 'NULL')::BIGINT AS non_null_count,
       ((SELECT count(*) FROM wiki_records) - count(*) FILTER (WHERE json_type(value) <> 'NULL'))::BIGINT AS null_count
FROM wiki_records, json_each(body) GROUP BY key
"""
