"""Labor statistics jobs: loading the yearly CSV lines into a keyed table and
reading it back as rates, typed records and a SQL threshold query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.operators.upsert import latest_per_key
from keyloom.sources import deliveries
from keyloom.sources.csv import parse_lines, read_csv, with_file_order
from keyloom.sources.store import TableStore

# Positions of the CSV fields and the columns they fill.
STAT_FIELDS = [
    (0, "year", "int"),
    (1, "civil_non_institutional_count", "int"),
    (2, "civil_labor_count", "int"),
    (3, "labor_population_percentage", "double"),
    (4, "employed_count", "int"),
    (5, "employed_percentage", "double"),
    (6, "agriculture_part_count", "int"),
    (7, "non_agriculture_part_count", "int"),
    (8, "unemployed_count", "int"),
    (9, "unemployed_percentage_to_labor", "double"),
    (10, "not_labor_count", "int"),
]
STATS_COLUMNS = [f.name for f in schemas.US_UNEMPLOYMENT_STATS.fields]
HIGH_RATE_THRESHOLD = 8.0
STATS_TABLE = "us_unemployment_stats"


def load_unemployment(lines: DataFrame, keep_footnotes: bool = False) -> DataFrame:
    """Typed yearly statistics from CSV lines ``(line_no, line)``.

    The line with the smallest ``line_no`` is the header and is skipped.
    Fields 0 to 10 are typed by position; a short line or bad number fails the
    job. ``footnotes`` is ``''`` unless ``keep_footnotes``. One row per year:
    the later line wins.
    """
    header_line = lines.select(F.min("line_no")).scalar()
    body = lines.where(F.col("line_no") > header_line)
    typed = parse_lines(body, STAT_FIELDS, line_col="line", min_fields=11)
    notes = (
        F.coalesce(F.split(body["line"], ",", -1).getItem(11), F.lit(""))
        if keep_footnotes else F.lit("")
    )
    if keep_footnotes:
        typed = typed.join(body.select("line_no", notes.alias("footnotes")), "line_no")
    else:
        typed = typed.withColumn("footnotes", notes)
    return latest_per_key(typed, ["year"], "line_no", STATS_COLUMNS)


# The CSV file's columns, by position: the eleven statistics and the notes field.
STATS_CSV = schemas.struct(
    *[(name, schemas.INT if t == "int" else schemas.DOUBLE) for _, name, t in STAT_FIELDS],
    ("notes", schemas.STRING),
)


def load_unemployment_csv(spark, path: str, keep_footnotes: bool = False) -> DataFrame:
    """Typed yearly statistics from CSV files with a header line.

    Fields are read by position; a short line or a bad number fails the job.
    One row per year: the line standing later in the file wins.
    """
    rows = with_file_order(read_csv(spark, path, STATS_CSV, header=True))
    notes = F.coalesce(F.col("notes"), F.lit("")) if keep_footnotes else F.lit("")
    rows = rows.withColumn("footnotes", notes)
    return latest_per_key(rows, ["year"], "line_no", STATS_COLUMNS)


def unemployment_rates(stats: DataFrame) -> DataFrame:
    """(year, unemployed_percentage_to_labor) in ascending year order."""
    return stats.select("year", "unemployed_percentage_to_labor").orderBy("year")


def unemployment_records(stats: DataFrame) -> DataFrame:
    """Whole records bound by name to the declared type, in ascending year order."""
    return stats.to(schemas.US_UNEMPLOYMENT_STATS).orderBy("year")


# Years whose rate is strictly above a threshold, in Spark SQL.
HIGH_UNEMPLOYMENT_YEARS_SPARK_SQL = """
SELECT year, unemployed_percentage_to_labor
FROM {stats}
WHERE unemployed_percentage_to_labor > :threshold
ORDER BY year {direction}
"""


def high_unemployment_years(stats: DataFrame, threshold: float = HIGH_RATE_THRESHOLD,
                            ascending: bool = True) -> DataFrame:
    """Years with a rate strictly above ``threshold``, ordered by year."""
    spark = stats.sparkSession
    direction = "ASC" if ascending else "DESC"
    return spark.sql(
        HIGH_UNEMPLOYMENT_YEARS_SPARK_SQL.replace("{direction}", direction),
        args={"threshold": float(threshold)},
        stats=stats,
    )


# ---------------------------------------------------------------- runners

def run_load_unemployment(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Create the stats table if absent, empty it and load the labor lines into it."""
    store = store or TableStore.for_folder(spark, folder)
    store.create_if_absent(spark, STATS_TABLE, schemas.US_UNEMPLOYMENT_STATS)
    loaded = load_unemployment(deliveries.labor_lines(spark, folder))
    store.overwrite(loaded, STATS_TABLE)
    return store.read(spark, STATS_TABLE, schemas.US_UNEMPLOYMENT_STATS)


def run_unemployment_rates(spark: SparkSession, folder: str) -> DataFrame:
    """(year, unemployed_percentage_to_labor) in ascending year order, over the deliveries
    in ``folder``."""
    return unemployment_rates(load_unemployment(deliveries.labor_lines(spark, folder)))


def run_unemployment_records(spark: SparkSession, folder: str) -> DataFrame:
    """Whole records bound by name to the declared type, in ascending year order, over the
    deliveries in ``folder``."""
    return unemployment_records(load_unemployment(deliveries.labor_lines(spark, folder)))


def run_high_unemployment_years(spark: SparkSession, folder: str) -> DataFrame:
    """Years with a rate strictly above ``threshold``, ordered by year, over the deliveries
    in ``folder``."""
    return high_unemployment_years(load_unemployment(deliveries.labor_lines(spark, folder)))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw labor lines that state what each job returns.

LOAD_UNEMPLOYMENT_DUCKDB_SQL = """
WITH body AS (
  SELECT line_no, string_split(line, ',') AS f FROM labor_lines
  WHERE line_no > (SELECT min(line_no) FROM labor_lines))
SELECT CAST(f[1] AS INTEGER) AS year, CAST(f[2] AS INTEGER) AS civil_non_institutional_count,
       CAST(f[3] AS INTEGER) AS civil_labor_count, CAST(f[4] AS DOUBLE) AS labor_population_percentage,
       CAST(f[5] AS INTEGER) AS employed_count, CAST(f[6] AS DOUBLE) AS employed_percentage,
       CAST(f[7] AS INTEGER) AS agriculture_part_count, CAST(f[8] AS INTEGER) AS non_agriculture_part_count,
       CAST(f[9] AS INTEGER) AS unemployed_count, CAST(f[10] AS DOUBLE) AS unemployed_percentage_to_labor,
       CAST(f[11] AS INTEGER) AS not_labor_count, '' AS footnotes
FROM body
QUALIFY row_number() OVER (PARTITION BY CAST(f[1] AS INTEGER) ORDER BY line_no DESC) = 1
"""

UNEMPLOYMENT_RATES_DUCKDB_SQL = f"""
SELECT year, unemployed_percentage_to_labor FROM ({LOAD_UNEMPLOYMENT_DUCKDB_SQL}) ORDER BY year
"""

UNEMPLOYMENT_RECORDS_DUCKDB_SQL = f"SELECT * FROM ({LOAD_UNEMPLOYMENT_DUCKDB_SQL}) ORDER BY year"

HIGH_UNEMPLOYMENT_YEARS_DUCKDB_SQL = f"""
SELECT year, unemployed_percentage_to_labor FROM ({LOAD_UNEMPLOYMENT_DUCKDB_SQL})
WHERE unemployed_percentage_to_labor > 8 ORDER BY year
"""
