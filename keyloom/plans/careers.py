"""Performers' careers, from albums and performers that are stored ready to be joined."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.functions.text import date_shape
from keyloom.plans import music
from keyloom.sources import deliveries
from keyloom.sources.buckets import BucketedTable
from keyloom.sources.parts import when_changed
from keyloom.sources.store import TableStore

ALBUM_YEARS = schemas.struct(("performer", schemas.STRING), ("year", schemas.INT), ("albums", schemas.BIGINT))
BIRTHS = schemas.struct(("performer", schemas.STRING), ("born", schemas.STRING))


def album_years(albums: DataFrame, min_year: int = music.MIN_YEAR) -> DataFrame:
    """(performer, year, albums): albums per credited name and year. However many albums a name is
    credited on, it has one row per year."""
    return albums.where((F.col("year") >= min_year) & F.col("performer").isNotNull()).groupBy(
        "performer", "year").agg(F.count("*").alias("albums"))


def performer_careers(years: DataFrame, births: DataFrame) -> DataFrame:
    """(performer, albums, first_year, last_year, longest_break, debut_age) of performers with albums.

    ``years`` is the result of :func:`album_years`, ``births`` has performer and born.
    The age is null if born doesn't begin with a year in one of the known shapes; it is
    negative where the credit or the date is wrong.
    """
    before = F.lag("year").over(Window.partitionBy("performer").orderBy("year"))
    careers = years.join(births, "performer").withColumn("gap", F.col("year") - before).groupBy("performer").agg(
        F.sum("albums").alias("albums"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_break"), F.first("born").alias("born"))
    birth_year = F.when(date_shape("born").isin("year", "year_month", "full_date"), F.substring("born", 1, 4).cast("int"))
    return careers.withColumn("debut_age", F.col("first_year") - birth_year).drop("born")


def run_performer_careers(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Each performer's number of albums, first and last year, longest break and age at the first album.

    Both sides are stored in buckets of the performer once per delivery, and joined without a shuffle.
    """
    store = (store or TableStore.for_folder(spark, folder)).child("careers")
    years = BucketedTable(store, "album_years", ALBUM_YEARS, "performer")
    births = BucketedTable(store, "births", BIRTHS, "performer")

    def fill() -> None:
        years.fill(album_years(music.loaded_albums(spark, folder, ["performer", "year"])))
        births.fill(music.loaded_performers(spark, folder, ["born"]).withColumnRenamed("name", "performer"))

    when_changed(spark, store, "state", deliveries.fingerprint(spark, folder, "albums", "performers"), fill)
    return performer_careers(years.read(spark), births.read(spark))


# ---------------------------------------------------------------- expected-result SQL

PERFORMER_CAREERS_DUCKDB_SQL = f"""
WITH y AS (
  SELECT performer, year, count(*) AS n, year - lag(year) OVER (PARTITION BY performer ORDER BY year) AS gap
  FROM ({music.LOADED_ALBUMS_DUCKDB_SQL}) WHERE year >= {music.MIN_YEAR} GROUP BY performer, year)
SELECT performer, CAST(sum(n) AS BIGINT) AS albums, min(year) AS first_year, max(year) AS last_year,
       coalesce(max(gap), 0) AS longest_break,
       min(year) - CASE WHEN regexp_full_match(any_value(born), '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}')
                        THEN CAST(any_value(born)[:4] AS INTEGER) END AS debut_age
FROM y JOIN ({music.LOADED_PERFORMERS_DUCKDB_SQL}) p ON y.performer = p.name GROUP BY performer
"""
