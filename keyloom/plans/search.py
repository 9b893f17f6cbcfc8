"""Term search over albums and performers.

The index holds (doc_type, field, term, doc_key) rows. Text fields contribute
their terms (maximal runs of letters, marks and digits, case kept); exact
fields contribute their whole untrimmed value; the album year contributes its
decimal text. Each document's terms are de-duplicated per field inside its own
row, and keys are unique in the loaded tables, so the index needs no shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import terms
from keyloom.operators.ranking import rank_within_groups
from keyloom.plans import music

ALBUM_TEXT_FIELDS = ("title", "performer")
ALBUM_EXACT_FIELDS = ("country", "status")
PERFORMER_TEXT_FIELDS = ("name", "born", "died")
PERFORMER_EXACT_FIELDS = ("country", "gender", "type")
DEFAULT_ALBUM_TERM = "Live"
DEFAULT_STYLE_TERM = "Jazz"
DEFAULT_YEAR_RANGE = (1990, 1999)
DEFAULT_PHRASE = "Early Recordings Deluxe Edition"



def _no_terms() -> Column:
    return F.array().cast("array<string>")


def _entries(field: str, values: Column) -> Column:
    """Array of (field, term) structs for the distinct non-null ``values``."""
    distinct = F.array_distinct(F.coalesce(values, _no_terms()))
    return F.transform(distinct, lambda t: F.struct(F.lit(field).alias("field"), t.alias("term")))


def _exact(c: str) -> Column:
    col = F.col(c)
    return F.when(col.isNotNull() & (col != ""), F.array(col))


def album_index(albums: DataFrame) -> DataFrame:
    parts = [_entries(f, terms(f)) for f in ALBUM_TEXT_FIELDS]
    parts += [_entries(f, _exact(f)) for f in ALBUM_EXACT_FIELDS]
    parts.append(_entries("year", F.when(F.col("year").isNotNull(),
                                         F.array(F.col("year").cast("string")))))
    rows = albums.select(F.col("title").alias("doc_key"), F.explode(F.concat(*parts)).alias("e"))
    return rows.select(F.lit("album").alias("doc_type"), "e.field", "e.term", "doc_key")


def performer_index(performers: DataFrame) -> DataFrame:
    parts = [_entries(f, terms(f)) for f in PERFORMER_TEXT_FIELDS]
    style_terms = F.flatten(F.transform(F.coalesce("styles", _no_terms()),
                                        lambda s: F.coalesce(terms(s), _no_terms())))
    parts.append(_entries("styles", style_terms))
    parts += [_entries(f, _exact(f)) for f in PERFORMER_EXACT_FIELDS]
    rows = performers.select(F.col("name").alias("doc_key"), F.explode(F.concat(*parts)).alias("e"))
    return rows.select(F.lit("performer").alias("doc_type"), "e.field", "e.term", "doc_key")


def search_term_index(albums: DataFrame, performers: DataFrame) -> DataFrame:
    """(doc_type, field, term, doc_key) rows over loaded albums and performers."""
    return album_index(albums).unionByName(performer_index(performers))


def search_fielded(index: DataFrame, doc_type: str, field: str, term: str) -> DataFrame:
    """Keys of the documents of ``doc_type`` whose ``field`` holds ``term``, looked
    up in a term index (exact, case-sensitive)."""
    hits = index.where(
        (F.col("doc_type") == doc_type) & (F.col("field") == field) & (F.col("term") == term)
    )
    return hits.select("doc_key").distinct()


def search_documents(documents: DataFrame, key: str, index: DataFrame, doc_type: str,
                     field: str, term: str) -> DataFrame:
    """Rows of ``documents`` whose ``field`` holds ``term`` according to ``index``,
    matched on ``key`` with a semi join."""
    keys = search_fielded(index, doc_type, field, term)
    return documents.join(keys, documents[key] == keys["doc_key"], "left_semi")


def search_albums_by_term(albums: DataFrame, term: str = DEFAULT_ALBUM_TERM) -> DataFrame:
    """Albums whose title has ``term`` among its terms (case-sensitive, whole terms)."""
    title = F.col("title")
    hit = title.contains(term) & F.array_contains(terms(title), term)
    return albums.where(hit).select("title", "performer", "year")


def search_performers_by_style(performers: DataFrame, term: str = DEFAULT_STYLE_TERM) -> DataFrame:
    """Performers with ``term`` among the terms of any of their styles."""
    hit = F.exists("styles", lambda s: F.coalesce(F.array_contains(terms(s), term), F.lit(False)))
    return performers.where(F.coalesce(hit, F.lit(False))).select("name", "type", "country")


def search_albums_year_range(albums: DataFrame, from_year: int = DEFAULT_YEAR_RANGE[0],
                             to_year: int = DEFAULT_YEAR_RANGE[1]) -> DataFrame:
    """Albums released from ``from_year`` to ``to_year`` inclusive; null years never match."""
    return albums.where(F.col("year").between(from_year, to_year)).select("title", "performer", "year")


def search_albums_ranked(albums: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """(rank, title, performer, year, score) of albums with a term of ``phrase`` in their title, best first.

    The score (BM25) sums over the phrase's terms: rare terms count more, and so do terms
    that make up more of a title. Ties are ranked by title.
    """
    wanted = F.array_distinct(terms(F.lit(phrase)))
    titles = albums.select("title", "performer", "year", terms("title").alias("terms")).where("size(terms) > 0")
    hits = titles.withColumn("found", F.filter("terms", lambda t: F.array_contains(wanted, t)))
    # One row, and one per term of the phrase.
    n_albums, mean_terms = hits.agg(F.count("*"), F.avg(F.size("terms"))).first()
    titles_with = hits.select(F.explode(F.array_distinct("found")).alias("term")).groupBy("term").count().collect()
    if not titles_with:
        return albums.limit(0).select(F.lit(0).cast("long").alias("rank"), "title", "performer", "year",
                                      F.lit(0.0).alias("score"))
    rarity = F.create_map(*[F.lit(v) for term, n in titles_with
                            for v in (term, math.log(1 + (n_albums - n + 0.5) / (n + 0.5)))])
    length = F.lit(0.25) + F.lit(0.75) * F.size("terms") / F.lit(mean_terms)

    def weight(term: Column) -> Column:
        times = F.size(F.filter("found", lambda t: t == term))
        return rarity[term] * times / (times + F.lit(1.2) * length)

    score = F.aggregate(F.array_sort(F.array_distinct("found")), F.lit(0.0), lambda total, t: total + weight(t))
    scored = hits.where("size(found) > 0").select("title", "performer", "year", F.round(score, 6).alias("score"))
    return rank_within_groups(scored, [], [F.desc("score"), F.asc("title")]).select(
        F.col("rank").cast("long"), "title", "performer", "year", "score")


# ---------------------------------------------------------------- runners

def run_search_term_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_type, field, term, doc_key) rows over loaded albums and performers, over the
    deliveries in ``folder``."""
    return search_term_index(music.loaded_albums(spark, folder), music.loaded_performers(spark, folder))


def run_search_fielded(spark: SparkSession, folder: str, field: str = "styles",
                       term: str = DEFAULT_STYLE_TERM) -> DataFrame:
    """Performers found through the term index: ``term`` in ``field``."""
    performers = music.loaded_performers(spark, folder)
    index = performer_index(performers)
    found = search_documents(performers, "name", index, "performer", field, term)
    return found.select("name", "type", "country")


def run_search_albums_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Albums whose title has ``term`` among its terms (case-sensitive, whole terms), over
    the deliveries in ``folder``."""
    return search_albums_by_term(music.loaded_albums(spark, folder, ["performer", "year"]))


def run_search_performers_by_style(spark: SparkSession, folder: str) -> DataFrame:
    """Performers with ``term`` among the terms of any of their styles, over the deliveries
    in ``folder``."""
    return search_performers_by_style(
        music.loaded_performers(spark, folder, ["type", "country", "styles"]))


def run_search_albums_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Albums released from ``from_year`` to ``to_year`` inclusive; null years never match,
    over the deliveries in ``folder``."""
    return search_albums_year_range(music.loaded_albums(spark, folder, ["performer", "year"]))


def run_search_albums_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Albums whose titles match a phrase, best match first, over the deliveries in ``folder``."""
    return search_albums_ranked(music.loaded_albums(spark, folder, ["performer", "year"]))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw deliveries that state what each job returns.

_TERM = r"'[\p{L}\p{M}\p{Nd}]+'"
_A = music.LOADED_ALBUMS_DUCKDB_SQL
_P = music.LOADED_PERFORMERS_DUCKDB_SQL

SEARCH_TERM_INDEX_DUCKDB_SQL = f"""
WITH a AS ({_A}), p AS ({_P}),
entries AS (
  SELECT 'album' AS doc_type, 'title' AS field, unnest(regexp_extract_all(title, {_TERM})) AS term, title AS doc_key FROM a
  UNION ALL SELECT 'album', 'performer', unnest(regexp_extract_all(performer, {_TERM})), title FROM a
  UNION ALL SELECT 'album', 'country', country, title FROM a WHERE country <> ''
  UNION ALL SELECT 'album', 'status', status, title FROM a WHERE status <> ''
  UNION ALL SELECT 'album', 'year', CAST(year AS VARCHAR), title FROM a WHERE year IS NOT NULL
  UNION ALL SELECT 'performer', 'name', unnest(regexp_extract_all(name, {_TERM})), name FROM p
  UNION ALL SELECT 'performer', 'born', unnest(regexp_extract_all(born, {_TERM})), name FROM p
  UNION ALL SELECT 'performer', 'died', unnest(regexp_extract_all(died, {_TERM})), name FROM p
  UNION ALL SELECT 'performer', 'styles', unnest(regexp_extract_all(s, {_TERM})), name
            FROM (SELECT name, unnest(styles) AS s FROM p)
  UNION ALL SELECT 'performer', 'country', country, name FROM p WHERE country <> ''
  UNION ALL SELECT 'performer', 'gender', gender, name FROM p WHERE gender <> ''
  UNION ALL SELECT 'performer', 'type', type, name FROM p WHERE type <> '')
SELECT DISTINCT doc_type, field, term, doc_key FROM entries WHERE term IS NOT NULL
"""

SEARCH_ALBUMS_BY_TERM_DUCKDB_SQL = f"""
SELECT title, performer, year FROM ({_A})
WHERE list_contains(regexp_extract_all(title, {_TERM}), '{DEFAULT_ALBUM_TERM}')
"""

SEARCH_PERFORMERS_BY_STYLE_DUCKDB_SQL = f"""
SELECT name, type, country FROM ({_P})
WHERE len(list_filter(styles, lambda s: list_contains(regexp_extract_all(s, {_TERM}), '{DEFAULT_STYLE_TERM}'))) > 0
"""

SEARCH_FIELDED_DUCKDB_SQL = SEARCH_PERFORMERS_BY_STYLE_DUCKDB_SQL

SEARCH_ALBUMS_YEAR_RANGE_DUCKDB_SQL = f"""
SELECT title, performer, year FROM ({_A})
WHERE year BETWEEN {DEFAULT_YEAR_RANGE[0]} AND {DEFAULT_YEAR_RANGE[1]}
"""

SEARCH_ALBUMS_RANKED_DUCKDB_SQL = f"""
WITH a AS (SELECT title, performer, year, regexp_extract_all(title, {_TERM}) AS terms FROM ({_A})),
s AS (SELECT count(*) AS n_albums, avg(len(terms)) AS mean_terms FROM a WHERE len(terms) > 0),
w AS (SELECT DISTINCT unnest(regexp_extract_all('{DEFAULT_PHRASE}', {_TERM})) AS term),
hits AS (SELECT a.*, w.term, len(list_filter(terms, lambda t: t = w.term)) AS f
         FROM a JOIN w ON list_contains(a.terms, w.term)),
n AS (SELECT term, count(*) AS n FROM hits GROUP BY term),
scores AS (
  SELECT title, any_value(performer) AS performer, any_value(year) AS year,
         round(sum(ln(1 + (n_albums - n + 0.5) / (n + 0.5)) * f
                   / (f + 1.2 * (0.25 + 0.75 * len(terms) / mean_terms)) ORDER BY term), 6) AS score
  FROM hits JOIN n USING (term), s GROUP BY title)
SELECT row_number() OVER (ORDER BY score DESC, title) AS rank, title, performer, year, score FROM scores
"""
