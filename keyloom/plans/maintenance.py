"""Maintenance jobs: cleaning performers, profiling their dates, re-keying albums
by (country, year) and migrating a keyed table between stores.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom import schemas
from keyloom.functions.text import date_shape, fill_blank, is_not_blank, pad_partial_date, spelling_key
from keyloom.operators.checkpoint import reliable_checkpoint
from keyloom.operators.staging import Staging
from keyloom.plans import music
from keyloom.sources import deliveries
from keyloom.sources.parts import PartedTable, when_changed
from keyloom.sources.store import Layout, TableStore

UNKNOWN = "Unknown"
# Columns the cleaning job may change; every other column is left alone.
CLEANED_COLUMNS = ("country", "born", "died")

# Default slice read back from the re-keyed album table.
DEFAULT_COUNTRY = "Republic of Löova"
DEFAULT_YEAR = 2014

# Stored form of the re-keyed album table: the album columns plus the
# directory key of the country. Partition directories cannot hold an empty
# string (it would read back as null), so the country is kept as a data
# column and its directory key carries a prefix.
COUNTRY_KEY_PREFIX = "v_"
ALBUMS_BY_COUNTRY_STORED = T.StructType(
    list(schemas.ALBUMS.fields) + [T.StructField("country_key", T.StringType(), True)]
)
# One directory per country, dealt over files by year and sorted by title: the albums of one
# country and year lie in one file, or two, and a reader skips the others by their statistics.
ALBUMS_BY_COUNTRY_LAYOUT = Layout(
    partition_by=("country_key",), cluster_by=("year",), sort_by=("title",)
)


def country_key(country) -> F.Column:
    c = F.col(country) if isinstance(country, str) else country
    return F.concat(F.lit(COUNTRY_KEY_PREFIX), c)


# ---------------------------------------------------------------- cleaning

def cleaned_values() -> dict:
    """Column -> its cleaned value: blank countries become ``Unknown``, ``yyyy``
    and ``yyyy-MM`` dates are padded to full dates."""
    return {
        "country": fill_blank("country", UNKNOWN),
        "born": pad_partial_date("born"),
        "died": pad_partial_date("died"),
    }


def clean_performers(performers: DataFrame) -> DataFrame:
    """Blank countries become ``Unknown``; ``yyyy`` and ``yyyy-MM`` birth and death
    dates are padded to full dates. Other columns and values are unchanged.

    One projection, no shuffle; running it twice equals running it once.
    """
    return performers.withColumns(cleaned_values())


def _differs(values: dict, c: str) -> F.Column:
    return ~values[c].eqNullSafe(F.col(c))


def cleaning_patch(performers: DataFrame) -> DataFrame:
    """The rows the cleaning changes: name plus the cleaned country, born and died.

    Applying it with :func:`keyloom.operators.upsert.partial_upsert` on
    ``CLEANED_COLUMNS`` gives :func:`clean_performers`.
    """
    values = cleaned_values()
    changed = _differs(values, "country") | _differs(values, "born") | _differs(values, "died")
    return performers.where(changed).select("name", *[values[c].alias(c) for c in CLEANED_COLUMNS])


def cleaning_changes(performers: DataFrame) -> DataFrame:
    """(column, changed): how many performers the cleaning changes in each cleaned
    column, to size the cleaning before it is written. Columns with no change
    are listed with 0."""
    values = cleaned_values()
    counts = performers.agg(*[
        F.count(F.when(_differs(values, c), F.lit(1))).alias(c) for c in CLEANED_COLUMNS
    ])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("changed"))
                      for c in CLEANED_COLUMNS])
    return counts.select(F.explode(pairs).alias("p")).select("p.column", "p.changed")


def distinct_death_dates(performers: DataFrame) -> DataFrame:
    """Distinct non-blank ``died`` values, untrimmed, in ascending binary order."""
    return performers.where(is_not_blank("died")).select("died").distinct().orderBy("died")


def date_shapes(performers: DataFrame) -> DataFrame:
    """(column, shape, performers): how many names hold each shape of ``born`` and ``died``."""
    shaped = performers.select(
        F.explode(
            F.array(
                F.struct(F.lit("born").alias("column"), date_shape("born").alias("shape")),
                F.struct(F.lit("died").alias("column"), date_shape("died").alias("shape")),
            )
        ).alias("s")
    )
    return shaped.groupBy("s.column", "s.shape").agg(F.count(F.lit(1)).alias("performers"))


# ---------------------------------------------------------------- re-keying

def split_keyable(albums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keyable, quarantine): albums with both country and year, and the rest."""
    ok = F.col("country").isNotNull() & F.col("year").isNotNull()
    return albums.where(ok), albums.where(~ok)


def write_albums_by_country(spark: SparkSession, albums: DataFrame, store: TableStore,
                            table: str = "albums_by_country") -> DataFrame:
    """Upsert albums into the (country, year)-partitioned table; return the quarantine.

    The table is created if absent and never emptied. Rows are laid out by
    (country, year), sorted by title within (see ``ALBUMS_BY_COUNTRY_LAYOUT``).
    Only the country directories that receive rows are rewritten.
    """
    keyable, quarantine = split_keyable(albums)
    rows = keyable.withColumn("country_key", country_key("country"))
    store.upsert(spark, rows, table, ["country", "year", "title"], ALBUMS_BY_COUNTRY_STORED,
                 ALBUMS_BY_COUNTRY_LAYOUT)
    return quarantine


def read_albums_by_country(spark: SparkSession, store: TableStore,
                           table: str = "albums_by_country") -> DataFrame:
    """The re-keyed album table with the declared album columns."""
    stored = store.read(spark, table, ALBUMS_BY_COUNTRY_STORED)
    return stored.select(*[f.name for f in schemas.ALBUMS.fields])


def albums_for_country_year(spark: SparkSession, store: TableStore, country: str, year: int,
                            table: str = "albums_by_country") -> DataFrame:
    """One country's albums of one year, ordered by title.

    The country filter prunes directories and the year filter is pushed to the
    Parquet reader, which skips row groups of other years.
    """
    stored = store.read(spark, table, ALBUMS_BY_COUNTRY_STORED)
    part = stored.where(
        (F.col("country_key") == F.lit(COUNTRY_KEY_PREFIX + country))
        & (F.col("year") == F.lit(year))
        & (F.col("country") == F.lit(country))
    )
    return part.select("title", "performer", "quality", "status").orderBy("title")


# ---------------------------------------------------------------- migration

def migrate_table(
    spark: SparkSession,
    source: TableStore,
    target: TableStore,
    table: str,
    key: Sequence[str],
    schema: T.StructType,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    target_table: str | None = None,
) -> DataFrame:
    """Copy ``table`` from ``source`` to ``target``, upserting by ``key``.

    Each side is read or written with its own format and options. Rows of the
    target whose key is not in the source stay. A target that is the source
    table is refused.
    """
    target_table = target_table or table
    if source.path(table).rstrip("/") == target.path(target_table).rstrip("/"):
        raise ValueError(f"refusing to migrate {source.path(table)} onto itself")
    rows = source.read(spark, table, schema)
    if transform is not None:
        rows = transform(rows)
    target.upsert(spark, rows, target_table, key, schema)
    return target.read(spark, target_table, schema)


# ---------------------------------------------------------------- spelling and quarantine

def listed_countries(countries: DataFrame) -> DataFrame:
    """``key`` and ``listed_country``: the spelling that counts among listed names that differ only
    by case or padding. It is the shortest, then the first in binary order."""
    return countries.where(is_not_blank("name")).groupBy(spelling_key("name").alias("key")).agg(
        F.min(F.struct(F.length("name"), "name"))["name"].alias("listed_country"))


def country_spelling_report(performers: DataFrame, albums: DataFrame, countries: DataFrame) -> DataFrame:
    """(source, country, listed_country, records): countries of performers and albums that
    differ from a listed one only by case or padding.

    Records are counted per country before they meet the list.
    """
    listed = listed_countries(countries)
    used = None
    for source, rows in (("performer", performers), ("album", albums)):
        counts = rows.groupBy("country").agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(source).alias("source"), "country", "records", spelling_key("country").alias("key"))
        used = counts if used is None else used.unionByName(counts)
    return used.join(listed, "key").where("country <> listed_country").select(
        "source", "country", "listed_country", "records")


def quarantine_report(delivery: DataFrame) -> DataFrame:
    """(last_line, reason, albums): how many albums of a delivery cannot be keyed by country
    and year, by reason. ``last_line`` names the delivery; an empty one gives no rows."""
    latest = delivery.groupBy("title").agg(
        F.max("line_no").alias("line_no"), F.max_by(F.struct("country", "year"), "line_no").alias("album"))
    totals = latest.agg(
        F.max("line_no").alias("last_line"), F.count_if(F.isnull("album.country")).alias("countries"),
        F.count_if(F.isnull("album.year")).alias("years")).where("last_line IS NOT NULL")
    return totals.select("last_line", F.stack(
        F.lit(2), F.lit("null country"), "countries", F.lit("null year"), "years").alias("reason", "albums"))


# ---------------------------------------------------------------- runners

def _store(spark, folder, store):
    return store or TableStore.for_folder(spark, folder)


def cleaned_performers_table(store: TableStore) -> PartedTable:
    return PartedTable(store, "performers_cleaned", schemas.PERFORMERS, ("name",))


def run_clean_performers(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Clean the stored copy of the performers: only country, born and died of the names
    concerned are patched. The copy, ``performers_cleaned``, is filled once per delivery."""
    store = _store(spark, folder, store)
    table = cleaned_performers_table(store)
    when_changed(spark, store, "performers_cleaned_state", deliveries.fingerprint(spark, folder, "performers"),
                 lambda: table.fill(music.loaded_performers(spark, folder)))
    table.patch(spark, cleaning_patch(table.read(spark)), CLEANED_COLUMNS)
    return table.read(spark)


def run_cleaning_changes(spark: SparkSession, folder: str) -> DataFrame:
    """(column, changed): how many performers the cleaning changes in each cleaned column,
    to size the cleaning before it is written. Columns with no change are listed with 0,
    over the deliveries in ``folder``."""
    return cleaning_changes(music.loaded_performers(spark, folder, list(CLEANED_COLUMNS)))


def run_distinct_death_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-blank ``died`` values, untrimmed, in ascending binary order, over the
    deliveries in ``folder``."""
    return distinct_death_dates(music.loaded_performers(spark, folder, ["died"]))


def run_date_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """(column, shape, performers): how many names hold each shape of ``born`` and
    ``died``, over the deliveries in ``folder``."""
    return date_shapes(music.loaded_performers(spark, folder, ["born", "died"]))


def run_albums_by_decade_and_country_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Album counts per decade and performer country after cleaning the performers,
    so blank countries drop as ``Unknown``."""
    return music.albums_by_decade_and_country(
        music.loaded_albums(spark, folder, ["performer", "year"]),
        clean_performers(music.loaded_performers(spark, folder, list(CLEANED_COLUMNS))),
    )


def run_albums_by_country(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the loaded albums into ``albums_by_country``; quarantine goes to
    ``albums_by_country_quarantine``."""
    store = _store(spark, folder, store)
    # Both outputs come from the loaded albums, so the load is materialised once.
    albums = Staging(spark).write(music.loaded_albums(spark, folder), "albums")
    quarantine = write_albums_by_country(spark, albums, store)
    store.overwrite(quarantine, "albums_by_country_quarantine")
    return read_albums_by_country(spark, store)


def run_country_spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Countries that differ from a listed one only by case or padding, over the
    deliveries in ``folder``."""
    return country_spelling_report(
        music.loaded_performers(spark, folder, ["country"]), music.loaded_albums(spark, folder, ["country"]),
        deliveries.countries(spark, folder))


def run_quarantine_report(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Report the albums delivery's quarantined albums by reason, and keep the report in
    ``quarantine_report`` beside those of earlier deliveries."""
    report = reliable_checkpoint(quarantine_report(deliveries.albums(spark, folder)))
    # One directory per delivery, so that no other report is rewritten.
    _store(spark, folder, store).upsert(
        spark, report, "quarantine_report", ["last_line", "reason"], schemas.QUARANTINE_REPORT,
        Layout(partition_by=("last_line",)))
    return report


def run_albums_for_country_year(spark: SparkSession, folder: str, store: TableStore | None = None,
                                country: str = DEFAULT_COUNTRY, year: int = DEFAULT_YEAR) -> DataFrame:
    """Read one (country, year) slice of the re-keyed albums.

    The one re-keyed table is filled again when the albums delivery has changed.
    """
    store = _store(spark, folder, store).child("sliced")

    def fill() -> None:
        keyable, _ = split_keyable(music.loaded_albums(spark, folder))
        store.overwrite(keyable.withColumn("country_key", country_key("country")), "albums_by_country",
                        ALBUMS_BY_COUNTRY_LAYOUT)

    when_changed(spark, store, "state", deliveries.fingerprint(spark, folder, "albums"), fill)
    return albums_for_country_year(spark, store, country, year)


def run_migrate_table(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Migrate the loaded ``albums`` table into a separate store, upserting by title."""
    store = _store(spark, folder, store)
    source, target = store.child("to_migrate"), store.child("migrated")
    music.run_load_albums(spark, folder, source)
    return migrate_table(spark, source, target, "albums", ["title"], schemas.ALBUMS)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw deliveries that state what each job returns.

_BLANK = music.BLANK_DUCKDB
_P = music.LOADED_PERFORMERS_DUCKDB_SQL


def _pad_duckdb(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}') THEN {c} || '-01-01' "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}') THEN {c} || '-01' ELSE {c} END"
    )


CLEANED_PERFORMERS_DUCKDB_SQL = f"""
SELECT name,
       CASE WHEN country IS NULL OR {_BLANK.format(c="country")} THEN 'Unknown' ELSE country END AS country,
       gender, type, {_pad_duckdb("born")} AS born, {_pad_duckdb("died")} AS died, styles
FROM ({_P})
"""

CLEANING_CHANGES_DUCKDB_SQL = f"""
WITH p AS ({_P}), c AS ({CLEANED_PERFORMERS_DUCKDB_SQL})
SELECT 'country' AS "column", count(*) FILTER (WHERE p.country IS DISTINCT FROM c.country) AS changed
FROM p JOIN c USING (name)
UNION ALL SELECT 'born', count(*) FILTER (WHERE p.born IS DISTINCT FROM c.born) FROM p JOIN c USING (name)
UNION ALL SELECT 'died', count(*) FILTER (WHERE p.died IS DISTINCT FROM c.died) FROM p JOIN c USING (name)
"""

DISTINCT_DEATH_DATES_DUCKDB_SQL = f"""
SELECT DISTINCT died FROM ({_P})
WHERE died IS NOT NULL AND NOT {_BLANK.format(c="died")}
ORDER BY died
"""


def _shape_duckdb(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' WHEN {_BLANK.format(c=c)} THEN 'blank' "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}') THEN 'year' "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}') THEN 'year_month' "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'full_date' "
        f"ELSE 'other' END"
    )


DATE_SHAPES_DUCKDB_SQL = f"""
WITH p AS ({_P})
SELECT 'born' AS "column", {_shape_duckdb("born")} AS shape, count(*) AS performers FROM p GROUP BY 1, 2
UNION ALL
SELECT 'died' AS "column", {_shape_duckdb("died")} AS shape, count(*) AS performers FROM p GROUP BY 1, 2
"""

ALBUMS_BY_DECADE_AND_COUNTRY_CLEANED_DUCKDB_SQL = f"""
WITH a AS ({music.LOADED_ALBUMS_DUCKDB_SQL}), p AS ({CLEANED_PERFORMERS_DUCKDB_SQL})
SELECT {music.DECADE_DUCKDB} AS decade, p.country AS country, count(*) AS album_count
FROM a JOIN p ON a.performer = p.name
WHERE a.year >= 1900 AND p.country IS NOT NULL AND p.country <> 'Unknown'
GROUP BY ALL
"""

ALBUMS_BY_COUNTRY_DUCKDB_SQL = f"""
SELECT * FROM ({music.LOADED_ALBUMS_DUCKDB_SQL}) WHERE country IS NOT NULL AND year IS NOT NULL
"""

ALBUMS_FOR_COUNTRY_YEAR_DUCKDB_SQL = f"""
SELECT title, performer, quality, status FROM ({music.LOADED_ALBUMS_DUCKDB_SQL})
WHERE country = '{DEFAULT_COUNTRY}' AND year = {DEFAULT_YEAR}
ORDER BY title
"""

MIGRATE_TABLE_DUCKDB_SQL = music.LOADED_ALBUMS_DUCKDB_SQL
