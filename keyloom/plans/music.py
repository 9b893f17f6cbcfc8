"""Music catalog jobs: loading performers, albums and countries, and the style and
decade reports over them.

Pure functions take loaded tables (one row per key) and return DataFrames;
``run_*`` functions read a delivery folder, load it in memory, run the job and,
where the job owns an output table, write it to the folder's
:class:`~keyloom.sources.store.TableStore` and return it read back.

Album counts per (decade, performer country) are pre-aggregated per
(performer, decade) before the performer lookup: the catch-all performer that
is credited on a large share of albums becomes one row per decade, so the join
neither shuffles nor skews on it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.functions.labels import decade_label, recode
from keyloom.functions.text import as_set, is_not_blank
from keyloom.operators.conflicts import key_conflicts
from keyloom.operators.ranking import rank_within_groups, skip_k_per_group, top_k, top_k_per_group
from keyloom.operators.upsert import latest_per_key
from keyloom.sources import deliveries
from keyloom.sources.csv import read_csv, read_csv_with_list_column, with_file_order
from keyloom.sources.store import TableStore

# Performer types that the style reports keep, and the label each gets.
PERFORMER_TYPE_LABELS = {"Person": "artist", "Group": "group"}
REPORTED_TYPES = ("artist", "group")
UNKNOWN = "Unknown"
OTHERS = "Others"
MIN_YEAR = 1900
SQL_ALBUM_THRESHOLD = 250
# Precision (log2 of the register count) of the distinct-performer sketches:
# about 0.8% standard error, and exact counts for small groups.
STYLE_SKETCH_LG_K = 14

PERFORMER_COLUMNS = [f.name for f in schemas.PERFORMERS.fields]
ALBUM_COLUMNS = [f.name for f in schemas.ALBUMS.fields]


# ---------------------------------------------------------------- loading

def _keep(all_columns: list, key: str, columns) -> list:
    if columns is None:
        return all_columns
    return [key] + [c for c in all_columns if c in columns and c != key]


def load_performers(delivery: DataFrame, columns=None) -> DataFrame:
    """The performers table: one row per name, from its latest delivered line.

    ``columns`` restricts the output to the name plus those columns. Copies
    of a line are identical, so the survivor's values are the same; reading
    fewer columns lets the scan prune the rest.
    """
    return latest_per_key(delivery, ["name"], "line_no", _keep(PERFORMER_COLUMNS, "name", columns))


def load_albums(delivery: DataFrame, columns=None) -> DataFrame:
    """The albums table: one row per title, from its latest delivered line
    (restricted to the title plus ``columns`` when given)."""
    return latest_per_key(delivery, ["title"], "line_no", _keep(ALBUM_COLUMNS, "title", columns))


def read_performers_csv(spark, path: str, null_value: str | None = None) -> DataFrame:
    """Headerless performer lines whose styles field holds ``['a', 'b']`` text,
    ordered by their place in the files (quoted values may span lines)."""
    rows = read_csv_with_list_column(spark, path, schemas.PERFORMERS, "styles",
                                     null_value=null_value, multi_line=True)
    return with_file_order(rows)


def read_albums_csv(spark, path: str, null_value: str | None = None) -> DataFrame:
    """Headerless album lines, ordered by their place in the files."""
    return with_file_order(read_csv(spark, path, schemas.ALBUMS, null_value=null_value,
                                    multi_line=True))


def load_countries(delivery: DataFrame) -> DataFrame:
    """The countries table: one row per exact name."""
    return delivery.select("name").distinct()


# ---------------------------------------------------------------- styles

def performer_styles(performers: DataFrame) -> DataFrame:
    """(name, style) for every distinct style in a performer's list."""
    return performers.select("name", F.explode(F.array_distinct("styles")).alias("style"))


def performers_by_style(performers: DataFrame) -> DataFrame:
    """(style, performer) pairs: the style lists inverted, one row per pair.

    Names are unique in the loaded table and each list is de-duplicated, so
    the pairs are distinct without a shuffle.
    """
    return performer_styles(performers).select("style", F.col("name").alias("performer"))


def style_pairs(performers: DataFrame) -> DataFrame:
    """(style_a, style_b, performers, overlap): styles that performers list together.

    ``overlap`` is the share of both among the performers who list either. Pairs are
    formed within one performer's own list and counted before they are shuffled.
    """
    sets = performers.select(as_set(F.array_compact("styles")).alias("styles"))
    single = sets.select(F.explode("styles").alias("style")).groupBy("style").agg(F.count("*").alias("n"))
    together = sets.select("styles", F.posexplode("styles").alias("place", "style_a")).select(
        "style_a", F.explode(F.expr("slice(styles, place + 2, size(styles))")).alias("style_b")
    ).groupBy("style_a", "style_b").agg(F.count("*").alias("performers"))
    for side in "ab":
        together = together.join(
            single.select(F.col("style").alias(f"style_{side}"), F.col("n").alias(f"n_{side}")), f"style_{side}")
    return together.select("style_a", "style_b", "performers", (
        F.col("performers") / (F.col("n_a") + F.col("n_b") - F.col("performers"))).alias("overlap"))


def style_distribution(performers: DataFrame) -> DataFrame:
    """(type, style, count): style listings by solo artists and groups.

    ``Person`` becomes ``artist`` and ``Group`` becomes ``group``; any other
    type drops the performer. A style listed twice counts twice.
    """
    typed = performers.select(
        recode("type", PERFORMER_TYPE_LABELS, UNKNOWN).alias("type"), "styles"
    ).where(F.col("type") != UNKNOWN)
    listed = typed.select("type", F.explode("styles").alias("style"))
    return listed.groupBy("type", "style").agg(F.count(F.lit(1)).alias("count"))


def _style_order() -> list[Column]:
    return [F.desc("count"), F.asc("style")]


def top_styles_with_others(distribution: DataFrame, n: int = 10) -> DataFrame:
    """(type, rank, style, count): per type the ``n`` most listed styles, plus an
    ``Others`` row at rank ``n + 1`` summing the rest (0 when there is none).

    Style ``Unknown`` is left out. Ties are ordered by style, so a tie across
    place ``n`` sends the later style to ``Others``. Both reported types always
    get their ``Others`` row.
    """
    spark = distribution.sparkSession
    known = distribution.where(
        (F.col("style") != UNKNOWN) & F.col("type").isin(*REPORTED_TYPES)
    )
    top = top_k_per_group(known, ["type"], _style_order(), n)
    totals = known.groupBy("type").agg(F.sum("count").alias("__total"))
    shown = top.groupBy("type").agg(F.sum("count").alias("__shown"))
    types = spark.createDataFrame([(t,) for t in REPORTED_TYPES], "type STRING")
    others = (
        types.join(totals, "type", "left")
        .join(shown, "type", "left")
        .select(
            "type",
            F.lit(n + 1).cast("int").alias("rank"),
            F.lit(OTHERS).alias("style"),
            (F.coalesce("__total", F.lit(0)) - F.coalesce("__shown", F.lit(0)))
            .cast("long").alias("count"),
        )
    )
    ranked = top.select("type", F.col("rank").cast("int"), "style", F.col("count").cast("long"))
    return ranked.unionByName(others)


def styles_below_top(distribution: DataFrame, n: int = 10) -> DataFrame:
    """(type, rank, style, count): the styles that ``top_styles_with_others`` sums up as ``Others``."""
    known = distribution.where((F.col("style") != UNKNOWN) & F.col("type").isin(*REPORTED_TYPES))
    return skip_k_per_group(known, ["type"], _style_order(), n).select(
        "type", F.col("rank").cast("int"), "style", F.col("count").cast("long"))


def style_rank_within_type(distribution: DataFrame) -> DataFrame:
    """(type, style, count, rank): every style ranked within its type by count
    descending, then style ascending; ranks are 1, 2, 3 ... with no ties."""
    ranked = rank_within_groups(distribution, ["type"], _style_order(), "rank")
    return ranked.select("type", "style", F.col("count").cast("long"), "rank")


def performers_per_style(performers: DataFrame) -> DataFrame:
    """(style, performers): distinct performers listing each style."""
    return performer_styles(performers).groupBy("style").agg(
        F.count(F.lit(1)).alias("performers")
    )


def approx_distinct_performers_per_style(
    performers: DataFrame, lg_k: int = STYLE_SKETCH_LG_K
) -> DataFrame:
    """(style, approx_performers): distinct performers per style from an HLL sketch.

    One aggregation pass with mergeable sketches (partial per task, merged
    after the shuffle); the sketch stays exact while a group is small.
    """
    return performer_styles(performers).groupBy("style").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_k)).cast("long").alias("approx_performers")
    )


# ---------------------------------------------------------------- albums

def albums_per_performer_decade(albums: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """(performer, decade, albums) for albums from ``min_year`` on (null years drop)."""
    return (
        albums.where(F.col("year") >= min_year)
        .groupBy("performer", decade_label("year").alias("decade"))
        .agg(F.count(F.lit(1)).alias("albums"))
    )


def albums_by_decade_and_country(
    albums: DataFrame, performers: DataFrame, min_year: int = MIN_YEAR
) -> DataFrame:
    """(decade, country, album_count): albums from ``min_year`` on per decade and
    the performer's country.

    Albums whose performer matches no name exactly drop, as do performers
    whose country is null or exactly ``Unknown``; blank countries stay.
    """
    per_performer = albums_per_performer_decade(albums, min_year)
    known = performers.where(F.col("country").isNotNull() & (F.col("country") != UNKNOWN))
    joined = per_performer.join(
        known.select("name", "country"), per_performer["performer"] == known["name"], "inner"
    )
    return joined.groupBy("decade", "country").agg(
        F.sum("albums").cast("long").alias("album_count")
    )


# SQL form of the decade label, registered as a temporary function.
DECADE_FUNCTION_DDL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION decade_label(year INT) RETURNS STRING "
    "RETURN concat(CAST(year - pmod(year, 10) AS STRING), '-', "
    "CAST(year - pmod(year, 10) + 10 AS STRING))"
)

# Album counts per decade and performer country above a threshold, in Spark SQL.
ALBUMS_BY_DECADE_AND_COUNTRY_ABOVE_THRESHOLD_SPARK_SQL = """
WITH per_performer AS (
  SELECT performer, decade_label(year) AS decade, count(title) AS albums
  FROM {albums}
  WHERE year >= :min_year
  GROUP BY performer, decade_label(year)
)
SELECT pp.decade AS decade, p.country AS country, CAST(sum(pp.albums) AS BIGINT) AS album_count
FROM per_performer pp JOIN {performers} p ON pp.performer = p.name
WHERE p.country IS NOT NULL AND p.country <> 'Unknown'
GROUP BY pp.decade, p.country
HAVING sum(pp.albums) > :threshold
"""


def albums_by_decade_and_country_sql(
    albums: DataFrame,
    performers: DataFrame,
    min_year: int = MIN_YEAR,
    threshold: int = SQL_ALBUM_THRESHOLD,
) -> DataFrame:
    """:func:`albums_by_decade_and_country` as Spark SQL with a named decade
    function, keeping groups of more than ``threshold`` albums."""
    spark = albums.sparkSession
    spark.sql(DECADE_FUNCTION_DDL)
    return spark.sql(
        ALBUMS_BY_DECADE_AND_COUNTRY_ABOVE_THRESHOLD_SPARK_SQL,
        args={"min_year": min_year, "threshold": threshold},
        albums=albums,
        performers=performers,
    )


def albums_by_decade_and_album_country(albums: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """(decade, country, album_count) by the album's own release country."""
    kept = albums.where(
        (F.col("year") >= min_year) & F.col("country").isNotNull() & (F.col("country") != UNKNOWN)
    )
    return kept.groupBy(decade_label("year").alias("decade"), "country").agg(
        F.count(F.lit(1)).alias("album_count")
    )


def albums_by_style_and_decade(
    albums: DataFrame, performers: DataFrame, min_year: int = MIN_YEAR
) -> DataFrame:
    """(style, decade, album_count): each album counts once per distinct style
    of its performer."""
    per_performer = albums_per_performer_decade(albums, min_year)
    styles = performer_styles(performers)
    joined = per_performer.join(styles, per_performer["performer"] == styles["name"], "inner")
    return joined.groupBy("style", "decade").agg(F.sum("albums").cast("long").alias("album_count"))


def albums_per_performer(albums: DataFrame) -> DataFrame:
    """(performer, album_count) for every non-null credited name."""
    return albums.where(F.col("performer").isNotNull()).groupBy("performer").agg(
        F.count(F.lit(1)).alias("album_count")
    )


def top_performers_by_albums(per_performer: DataFrame, k: int = 10) -> DataFrame:
    """(rank, performer, album_count): the ``k`` most credited performers."""
    ranked = top_k(per_performer, [F.desc("album_count"), F.asc("performer")], k)
    return ranked.select(F.col("rank").cast("int"), "performer", "album_count")


def orphan_albums(albums: DataFrame, performers: DataFrame) -> DataFrame:
    """(title, performer) of albums whose performer is null or matches no name.

    One anti-join: a null performer matches nothing and stays. Spark broadcasts
    the names when their size allows; in a shuffled join, adaptive execution
    splits the partition of a performer credited on a large share of albums.
    """
    names = performers.select("name")
    return albums.join(names, albums["performer"] == names["name"], "left_anti").select("title", "performer")


def album_title_collisions(delivery: DataFrame) -> DataFrame:
    """Titles delivered on more than one line: lines, versions and the winning line."""
    values = [c for c in ALBUM_COLUMNS if c != "title"]
    return key_conflicts(delivery, ["title"], values).select(
        "title", "lines", "versions", "winner_line"
    )


def performer_name_conflicts(delivery: DataFrame) -> DataFrame:
    """Names delivered on more than one line: lines, versions and the winning line."""
    values = [c for c in PERFORMER_COLUMNS if c != "name"]
    return key_conflicts(delivery, ["name"], values).select(
        "name", "lines", "versions", "winner_line"
    )


def unlisted_performer_countries(performers: DataFrame, countries: DataFrame) -> DataFrame:
    """(country, performers): performer countries missing from the country list.

    Null, blank and ``Unknown`` countries are not considered.
    """
    c = F.col("country")
    per_country = (
        performers.where(is_not_blank(c) & (c != UNKNOWN))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("performers"))
    )
    listed = countries.select("name")
    return per_country.join(listed, per_country["country"] == listed["name"], "left_anti")


# ---------------------------------------------------------------- runners

# Columns each report needs from the loaded tables.
_TYPED_STYLES = ["type", "styles"]
_CREDITS = ["performer", "year"]


def _store(spark: SparkSession, folder: str, store: TableStore | None) -> TableStore:
    return store or TableStore.for_folder(spark, folder)


def loaded_performers(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Loaded performers of a delivery folder (name plus ``columns``, or all)."""
    return load_performers(deliveries.performers(spark, folder), columns)


def loaded_albums(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Loaded albums of a delivery folder (title plus ``columns``, or all)."""
    return load_albums(deliveries.albums(spark, folder), columns)


def _refresh(store: TableStore, spark: SparkSession, df: DataFrame, table: str, schema) -> DataFrame:
    store.overwrite(df.select(*[f.name for f in schema.fields]), table)
    return store.read(spark, table, schema)


def run_load_performers(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Load the performers delivery into the ``performers`` table (emptied first)."""
    return _refresh(_store(spark, folder, store), spark, loaded_performers(spark, folder),
                    "performers", schemas.PERFORMERS)


def run_load_albums(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Load the albums delivery into the ``albums`` table (emptied first)."""
    return _refresh(_store(spark, folder, store), spark, loaded_albums(spark, folder),
                    "albums", schemas.ALBUMS)


def run_load_countries(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Load the country list into the ``countries`` table (emptied first)."""
    loaded = load_countries(deliveries.countries(spark, folder))
    return _refresh(_store(spark, folder, store), spark, loaded, "countries", schemas.COUNTRIES)


def run_load_music(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Bulk-load performers, albums and countries into a catalog store of their own
    (each table emptied first); return (table, rows) for the three loaded tables."""
    store = store or TableStore.for_folder(spark, folder).child("catalog")
    loaded = [
        ("performers", run_load_performers(spark, folder, store)),
        ("albums", run_load_albums(spark, folder, store)),
        ("countries", run_load_countries(spark, folder, store)),
    ]
    summary = None
    for table, df in loaded:
        part = df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def run_performers_by_style(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the ``performers_by_style`` table."""
    result = performers_by_style(loaded_performers(spark, folder, ["styles"]))
    return _refresh(_store(spark, folder, store), spark, result, "performers_by_style",
                    schemas.PERFORMERS_BY_STYLE)


def run_style_distribution(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the ``performers_distribution_by_style`` table."""
    result = style_distribution(loaded_performers(spark, folder, _TYPED_STYLES))
    return _refresh(_store(spark, folder, store), spark, result,
                    "performers_distribution_by_style", schemas.STYLE_COUNTS)


def run_top_styles_with_others(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the ``top10_styles`` table."""
    result = top_styles_with_others(style_distribution(loaded_performers(spark, folder, _TYPED_STYLES)))
    return _refresh(_store(spark, folder, store), spark, result, "top10_styles", schemas.TOP_STYLES)


def run_styles_below_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    """The styles ranked 11th or later for solo artists and for groups."""
    return styles_below_top(style_distribution(loaded_performers(spark, folder, _TYPED_STYLES)))


def run_style_rank_within_type(spark: SparkSession, folder: str) -> DataFrame:
    """(type, style, count, rank): every style ranked within its type by count descending,
    then style ascending; ranks are 1, 2, 3 ... with no ties, over the deliveries in
    ``folder``."""
    return style_rank_within_type(style_distribution(loaded_performers(spark, folder, _TYPED_STYLES)))


def run_albums_by_decade_and_country(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the ``albums_by_decade_and_country`` table."""
    result = albums_by_decade_and_country(loaded_albums(spark, folder, _CREDITS),
                                          loaded_performers(spark, folder, ["country"]))
    return _refresh(_store(spark, folder, store), spark, result, "albums_by_decade_and_country",
                    schemas.DECADE_COUNTRY_COUNTS)


def run_albums_by_decade_and_country_sql(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the ``albums_by_decade_and_country_sql`` table."""
    result = albums_by_decade_and_country_sql(loaded_albums(spark, folder, _CREDITS),
                                              loaded_performers(spark, folder, ["country"]))
    return _refresh(_store(spark, folder, store), spark, result,
                    "albums_by_decade_and_country_sql", schemas.DECADE_COUNTRY_COUNTS)


def run_albums_by_decade_and_album_country(spark: SparkSession, folder: str) -> DataFrame:
    """(decade, country, album_count) by the album's own release country, over the
    deliveries in ``folder``."""
    return albums_by_decade_and_album_country(loaded_albums(spark, folder, ["year", "country"]))


def run_albums_by_style_and_decade(spark: SparkSession, folder: str) -> DataFrame:
    """(style, decade, album_count): each album counts once per distinct style of its
    performer, over the deliveries in ``folder``."""
    return albums_by_style_and_decade(loaded_albums(spark, folder, _CREDITS),
                                      loaded_performers(spark, folder, ["styles"]))


def run_albums_per_performer(spark: SparkSession, folder: str) -> DataFrame:
    """(performer, album_count) for every non-null credited name, over the deliveries in
    ``folder``."""
    return albums_per_performer(loaded_albums(spark, folder, ["performer"]))


def run_top_performers_by_albums(spark: SparkSession, folder: str) -> DataFrame:
    """(rank, performer, album_count): the ``k`` most credited performers, over the
    deliveries in ``folder``."""
    return top_performers_by_albums(albums_per_performer(loaded_albums(spark, folder, ["performer"])))


def run_style_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Styles listed together and how strongly they overlap, over the deliveries in ``folder``."""
    return style_pairs(loaded_performers(spark, folder, ["styles"]))


def run_orphan_albums(spark: SparkSession, folder: str) -> DataFrame:
    """(title, performer) of albums whose performer is null or matches no name, over the
    deliveries in ``folder``."""
    return orphan_albums(loaded_albums(spark, folder, ["performer"]), loaded_performers(spark, folder, []))


def run_album_title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Titles delivered on more than one line: lines, versions and the winning line, over
    the deliveries in ``folder``."""
    return album_title_collisions(deliveries.albums(spark, folder))


def run_performer_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Names delivered on more than one line: lines, versions and the winning line, over
    the deliveries in ``folder``."""
    return performer_name_conflicts(deliveries.performers(spark, folder))


def run_performers_per_style(spark: SparkSession, folder: str) -> DataFrame:
    """(style, performers): distinct performers listing each style, over the deliveries in
    ``folder``."""
    return performers_per_style(loaded_performers(spark, folder, ["styles"]))


def run_approx_distinct_performers_per_style(spark: SparkSession, folder: str) -> DataFrame:
    """(style, approx_performers): distinct performers per style from an HLL sketch, over
    the deliveries in ``folder``."""
    return approx_distinct_performers_per_style(loaded_performers(spark, folder, ["styles"]))


def run_unlisted_performer_countries(spark: SparkSession, folder: str) -> DataFrame:
    """(country, performers): performer countries missing from the country list, over the
    deliveries in ``folder``."""
    return unlisted_performer_countries(loaded_performers(spark, folder, ["country"]),
                                        deliveries.countries(spark, folder))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw deliveries (registered as views under their
# delivery names) that state what each job returns. The tests compare the
# jobs with them.

LOADED_PERFORMERS_DUCKDB_SQL = """
SELECT name, country, gender, type, born, died, styles FROM performers
QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no DESC) = 1
"""

LOADED_ALBUMS_DUCKDB_SQL = """
SELECT performer, title, year, country, quality, status FROM albums
QUALIFY row_number() OVER (PARTITION BY title ORDER BY line_no DESC) = 1
"""

DECADE_DUCKDB = "CAST(a.year - a.year % 10 AS VARCHAR) || '-' || CAST(a.year - a.year % 10 + 10 AS VARCHAR)"

LOAD_PERFORMERS_DUCKDB_SQL = LOADED_PERFORMERS_DUCKDB_SQL
LOAD_ALBUMS_DUCKDB_SQL = LOADED_ALBUMS_DUCKDB_SQL
LOAD_COUNTRIES_DUCKDB_SQL = "SELECT DISTINCT name FROM countries"

LOAD_MUSIC_DUCKDB_SQL = f"""
SELECT 'performers' AS "table", count(*) AS "rows" FROM ({LOADED_PERFORMERS_DUCKDB_SQL})
UNION ALL SELECT 'albums', count(*) FROM ({LOADED_ALBUMS_DUCKDB_SQL})
UNION ALL SELECT 'countries', count(*) FROM ({LOAD_COUNTRIES_DUCKDB_SQL})
"""

PERFORMERS_BY_STYLE_DUCKDB_SQL = f"""
WITH p AS ({LOADED_PERFORMERS_DUCKDB_SQL})
SELECT DISTINCT style, name AS performer FROM (SELECT name, unnest(styles) AS style FROM p)
"""

STYLE_DISTRIBUTION_DUCKDB_SQL = f"""
WITH p AS ({LOADED_PERFORMERS_DUCKDB_SQL}),
typed AS (
  SELECT CASE type WHEN 'Person' THEN 'artist' WHEN 'Group' THEN 'group' ELSE 'Unknown' END AS type,
         styles FROM p)
SELECT type, style, count(*) AS count
FROM (SELECT type, unnest(styles) AS style FROM typed WHERE type <> 'Unknown')
GROUP BY type, style
"""

TOP_STYLES_WITH_OTHERS_DUCKDB_SQL = f"""
WITH d AS ({STYLE_DISTRIBUTION_DUCKDB_SQL}),
known AS (SELECT * FROM d WHERE style <> 'Unknown'),
ranked AS (
  SELECT type, style, count,
         row_number() OVER (PARTITION BY type ORDER BY count DESC, style ASC) AS rank
  FROM known),
types AS (SELECT * FROM (VALUES ('artist'), ('group')) t(type))
SELECT type, CAST(rank AS INTEGER) AS rank, style, CAST(count AS BIGINT) AS count
FROM ranked WHERE rank <= 10
UNION ALL
SELECT t.type, 11 AS rank, 'Others' AS style,
       CAST(coalesce(sum(r.count), 0) AS BIGINT) AS count
FROM types t LEFT JOIN ranked r ON r.type = t.type AND r.rank > 10
GROUP BY t.type
"""

STYLES_BELOW_TOP_TEN_DUCKDB_SQL = f"""
SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY count DESC, style) AS INTEGER) AS rank,
       style, CAST(count AS BIGINT) AS count
FROM ({STYLE_DISTRIBUTION_DUCKDB_SQL}) WHERE style <> 'Unknown' QUALIFY rank > 10
"""

STYLE_RANK_WITHIN_TYPE_DUCKDB_SQL = f"""
WITH d AS ({STYLE_DISTRIBUTION_DUCKDB_SQL})
SELECT type, style, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (PARTITION BY type ORDER BY count DESC, style ASC) AS INTEGER) AS rank
FROM d
"""

ALBUMS_BY_DECADE_AND_COUNTRY_DUCKDB_SQL = f"""
WITH a AS ({LOADED_ALBUMS_DUCKDB_SQL}), p AS ({LOADED_PERFORMERS_DUCKDB_SQL})
SELECT {DECADE_DUCKDB} AS decade, p.country AS country, count(*) AS album_count
FROM a JOIN p ON a.performer = p.name
WHERE a.year >= 1900 AND p.country IS NOT NULL AND p.country <> 'Unknown'
GROUP BY ALL
"""

ALBUMS_BY_DECADE_AND_COUNTRY_SQL_DUCKDB_SQL = f"""
SELECT * FROM ({ALBUMS_BY_DECADE_AND_COUNTRY_DUCKDB_SQL}) WHERE album_count > 250
"""

ALBUMS_BY_DECADE_AND_ALBUM_COUNTRY_DUCKDB_SQL = f"""
WITH a AS ({LOADED_ALBUMS_DUCKDB_SQL})
SELECT {DECADE_DUCKDB} AS decade, a.country AS country, count(*) AS album_count
FROM a WHERE a.year >= 1900 AND a.country IS NOT NULL AND a.country <> 'Unknown'
GROUP BY ALL
"""

ALBUMS_BY_STYLE_AND_DECADE_DUCKDB_SQL = f"""
WITH a AS ({LOADED_ALBUMS_DUCKDB_SQL}), p AS ({LOADED_PERFORMERS_DUCKDB_SQL}),
s AS (SELECT DISTINCT name, style FROM (SELECT name, unnest(styles) AS style FROM p))
SELECT s.style AS style, {DECADE_DUCKDB} AS decade, count(*) AS album_count
FROM a JOIN s ON a.performer = s.name
WHERE a.year >= 1900
GROUP BY ALL
"""

ALBUMS_PER_PERFORMER_DUCKDB_SQL = f"""
WITH a AS ({LOADED_ALBUMS_DUCKDB_SQL})
SELECT performer, count(*) AS album_count FROM a WHERE performer IS NOT NULL GROUP BY performer
"""

TOP_PERFORMERS_BY_ALBUMS_DUCKDB_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY album_count DESC, performer ASC) AS INTEGER) AS rank,
       performer, album_count
FROM ({ALBUMS_PER_PERFORMER_DUCKDB_SQL})
QUALIFY rank <= 10
"""

ORPHAN_ALBUMS_DUCKDB_SQL = f"""
WITH a AS ({LOADED_ALBUMS_DUCKDB_SQL}), p AS ({LOADED_PERFORMERS_DUCKDB_SQL})
SELECT title, performer FROM a
WHERE performer IS NULL OR performer NOT IN (SELECT name FROM p)
"""

ALBUM_TITLE_COLLISIONS_DUCKDB_SQL = """
SELECT title, count(DISTINCT line_no) AS lines,
       count(DISTINCT (performer, year, country, quality, status)) AS versions,
       max(line_no) AS winner_line
FROM albums GROUP BY title HAVING count(DISTINCT line_no) > 1
"""

PERFORMER_NAME_CONFLICTS_DUCKDB_SQL = """
SELECT name, count(DISTINCT line_no) AS lines,
       count(DISTINCT (country, gender, type, born, died, styles)) AS versions,
       max(line_no) AS winner_line
FROM performers GROUP BY name HAVING count(DISTINCT line_no) > 1
"""

PERFORMERS_PER_STYLE_DUCKDB_SQL = f"""
SELECT style, count(*) AS performers FROM ({PERFORMERS_BY_STYLE_DUCKDB_SQL}) GROUP BY style
"""

# White space as the jobs define it (see keyloom.functions.text.WHITESPACE_CLASS).
BLANK_DUCKDB = (
    r"regexp_full_match({c}, '[\t\n\x0B\f\r\x1C-\x1F \x{{1680}}\x{{2000}}-\x{{2006}}"
    r"\x{{2008}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{205F}}\x{{3000}}]*')"
)

UNLISTED_PERFORMER_COUNTRIES_DUCKDB_SQL = f"""
WITH p AS ({LOADED_PERFORMERS_DUCKDB_SQL})
SELECT country, count(*) AS performers FROM p
WHERE country IS NOT NULL AND NOT {BLANK_DUCKDB.format(c="country")} AND country <> 'Unknown'
  AND country NOT IN (SELECT name FROM countries)
GROUP BY country
"""
