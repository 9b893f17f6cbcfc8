"""Jobs that correct single columns of stored tables and leave everything else alone.

The tables are filled from a delivery once. After that a job patches only the rows
concerned, and rewrites only the directories that hold them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.functions.text import spelling_key
from keyloom.operators.staging import Staging
from keyloom.plans import music
from keyloom.plans.maintenance import listed_countries
from keyloom.sources import deliveries
from keyloom.sources.parts import PartedTable, when_changed
from keyloom.sources.store import TableStore


def stored_performers(store: TableStore) -> PartedTable:
    return PartedTable(store, "performers", schemas.PERFORMERS, ("name",))


def stored_albums(store: TableStore) -> PartedTable:
    return PartedTable(store, "albums", schemas.ALBUMS, ("title",))


# ---------------------------------------------------------------- countries

def country_corrections(rows: DataFrame, key: str, countries: DataFrame) -> DataFrame:
    """``key`` and the right ``country`` of rows whose country differs from a listed one only by
    case or padding."""
    listed = listed_countries(countries)
    return rows.join(listed, spelling_key("country") == listed["key"]).where(
        F.col("country") != F.col("listed_country")).select(key, F.col("listed_country").alias("country"))


def normalise_countries(spark: SparkSession, tables: list[PartedTable], countries: DataFrame) -> None:
    """Give misspelt countries of stored ``tables`` their listed spelling.

    Null and blank countries, and those that match no listed one, stay. Running it again
    changes nothing.
    """
    for table in tables:
        table.patch(spark, country_corrections(table.read(spark), table.key[0], countries), ["country"])


# ---------------------------------------------------------------- credits

def credit_repairs(albums: DataFrame, performers: DataFrame) -> DataFrame:
    """(title, performer, matched_performer) of albums credited to no performer's exact name, but to
    one that differs from exactly one name by case or padding.

    A credit that matches several names is ambiguous and left out. Names are compared once
    per credited name, not per album.
    """
    names = performers.select("name").distinct()
    credited = albums.where("performer is not null").select("performer").distinct()
    unknown = credited.join(names, credited["performer"] == names["name"], "left_anti")
    known = names.groupBy(spelling_key("name").alias("key")).agg(
        F.count("*").alias("n"), F.min("name").alias("matched_performer")).where("n = 1")
    repairs = unknown.withColumn("key", spelling_key("performer")).join(known, "key")
    return albums.join(repairs.select("performer", "matched_performer"), "performer").select(
        "title", "performer", "matched_performer")


# ---------------------------------------------------------------- runners

def run_normalise_countries(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Patch the countries of stored performers and albums to their listed spelling; return the performers."""
    store = (store or TableStore.for_folder(spark, folder)).child("normalised")
    performers, albums = stored_performers(store), stored_albums(store)

    def fill() -> None:
        performers.fill(music.loaded_performers(spark, folder))
        albums.fill(music.loaded_albums(spark, folder))

    when_changed(spark, store, "state", deliveries.fingerprint(spark, folder, "albums", "performers"), fill)
    normalise_countries(spark, [performers, albums], deliveries.countries(spark, folder))
    return performers.read(spark)


def run_repair_album_credits(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Credit albums to the performer whose name differs only by case or padding.

    The stored albums get the performer's own name; the result lists what was changed.
    """
    store = (store or TableStore.for_folder(spark, folder)).child("credited")
    table, albums = stored_albums(store), music.loaded_albums(spark, folder)
    when_changed(spark, store, "state", deliveries.fingerprint(spark, folder, "albums"), lambda: table.fill(albums))
    repairs = Staging(spark).write(credit_repairs(albums, music.loaded_performers(spark, folder, [])), "repairs")
    table.patch(spark, repairs.select("title", F.col("matched_performer").alias("performer")), ["performer"])
    return repairs


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw deliveries that state what each job returns.

_WHITE = music.BLANK_DUCKDB.split("'")[1].removesuffix("*").format()


def _spelling_duckdb(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{_WHITE}+|{_WHITE}+$', '', 'g'))"


NORMALISE_COUNTRIES_DUCKDB_SQL = f"""
WITH listed AS (
  SELECT {_spelling_duckdb("name")} AS key, arg_min(name, (length(name), name)) AS listed_country
  FROM countries GROUP BY 1 HAVING key <> '')
SELECT name, coalesce(listed_country, country) AS country, gender, type, born, died, styles
FROM ({music.LOADED_PERFORMERS_DUCKDB_SQL}) LEFT JOIN listed ON {_spelling_duckdb("country")} = key
"""

REPAIR_ALBUM_CREDITS_DUCKDB_SQL = f"""
WITH names AS (SELECT DISTINCT name FROM performers),
known AS (SELECT {_spelling_duckdb("name")} AS key, min(name) AS matched_performer
          FROM names GROUP BY 1 HAVING count(*) = 1)
SELECT title, performer, matched_performer
FROM ({music.LOADED_ALBUMS_DUCKDB_SQL}) JOIN known ON {_spelling_duckdb("performer")} = key
WHERE performer NOT IN (SELECT name FROM names)
"""
