"""The history of album records: every version they have had, where the load keeps the latest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.operators.staging import Staging
from keyloom.sources import deliveries
from keyloom.sources.parts import PartedTable, when_changed
from keyloom.sources.store import TableStore

VALUES = ["performer", "year", "country", "quality", "status"]
ALBUM_HISTORY = schemas.struct(
    ("title", schemas.STRING), ("version", schemas.INT), ("performer", schemas.STRING), ("year", schemas.INT),
    ("country", schemas.STRING), ("quality", schemas.STRING), ("status", schemas.STRING),
    ("valid_from", schemas.BIGINT), ("valid_to", schemas.BIGINT))


def album_history(lines: DataFrame) -> DataFrame:
    """Each version of each title's record, and the delivery lines between which it was valid.

    Successive lines with equal values are one version; values that return after a change
    are a new one. ``valid_to`` is the line that began the next version, null for the
    current one. Lines that share a line_no are copies. Each window holds one title's lines.
    """
    in_order = Window.partitionBy("title").orderBy("line_no")
    values = F.struct(*VALUES)
    lines = lines.select("title", "line_no", values.alias("values")).dropDuplicates(["title", "line_no"])
    starts = lines.withColumns({"earlier": F.lag("values").over(in_order), "n": F.row_number().over(in_order)}).where(
        (F.col("n") == 1) | ~F.col("values").eqNullSafe(F.col("earlier")))
    return starts.select(
        "title", F.row_number().over(in_order).alias("version"), "values.*", F.col("line_no").alias("valid_from"),
        F.lead("line_no").over(in_order).alias("valid_to"))


def stored_history(store: TableStore) -> PartedTable:
    return PartedTable(store, "album_history", ALBUM_HISTORY, ("title", "version"), placed_by=("title",))


def extend_history(spark: SparkSession, table: PartedTable, delivery: DataFrame) -> None:
    """Add a delivery's lines to the stored history; titles without a new version stay untouched.

    A stored version counts as the line that began it, so earlier deliveries aren't needed.
    """
    known = table.read(spark).select("title", F.col("valid_from").alias("line_no"), *VALUES)
    staging = Staging(spark)
    history = staging.write(album_history(known.unionByName(delivery.select("title", "line_no", *VALUES))), "history")
    changed = staging.write(table.changed_keys(spark, history), "changed")
    table.replace(spark, changed, history.join(changed, list(table.key), "left_semi"))
    staging.keep_only()


def run_album_history(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Extend the stored history of album records by the delivery in ``folder``, and return it."""
    store = store or TableStore.for_folder(spark, folder)
    table = stored_history(store)
    when_changed(spark, store, "album_history_state", deliveries.fingerprint(spark, folder, "albums"),
                 lambda: extend_history(spark, table, deliveries.albums(spark, folder)))
    return table.read(spark)


# ---------------------------------------------------------------- expected-result SQL

ALBUM_HISTORY_DUCKDB_SQL = """
WITH l AS (SELECT DISTINCT ON (title, line_no) *, (performer, year, country, quality, status) AS v
           FROM albums),
s AS (SELECT *, lag(v) OVER w AS earlier, row_number() OVER w AS n FROM l WINDOW w AS (PARTITION BY title ORDER BY line_no)),
c AS (SELECT * FROM s WHERE n = 1 OR v IS DISTINCT FROM earlier)
SELECT title, CAST(row_number() OVER w AS INTEGER) AS version, performer, year, country, quality, status,
       line_no AS valid_from, lead(line_no) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY title ORDER BY line_no)
"""
