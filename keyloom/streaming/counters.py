"""The stored counters of a stream: additive, safe to replay, and kept small.

Every micro-batch writes its increments to a folder of its own, which a replay
overwrites; totals are sums. So many small folders slow every read, and 5-second counters
of last year serve nobody. :func:`fold_counters` therefore merges all increments so far
into one base, in which counters older than a day are hourly ones.

The base is written beside the one in use. A mark then names the new base and the last
batch in it; from then on, readers take that base and only the batches after it. A run that
is cut off before the mark has changed nothing, and one cut off later has lost nothing. Batches
that a stream writes meanwhile, or late counts for folded hours, simply come on top.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom import schemas
from keyloom.functions.labels import utc_seconds_label

WINDOW_SECONDS = 5
HOUR_SECONDS = 3600
KEEP_SECONDS = 24 * HOUR_SECONDS
# Batches per folder: an hour of 5-second ones. A folder in which all are folded is emptied.
SPAN = 720

COUNTER_SCHEMA = T.StructType([
    *schemas.KEYWORD_COUNTS.fields, T.StructField("span", T.LongType()), T.StructField("batch_id", T.LongType())])
BASE_SCHEMA = schemas.struct(
    ("keyword", schemas.STRING), ("interval", schemas.STRING), ("seconds", schemas.INT), ("count", schemas.BIGINT))
MARKS_SCHEMA = schemas.struct(("covers", schemas.BIGINT), ("slot", schemas.INT))


def _marks(table: str) -> str:
    return f"{table.rstrip('/')}_marks"


def _base(table: str, slot: int) -> str:
    return f"{table.rstrip('/')}_folded/slot={slot}"


def batch_path(table: str, batch_id: int) -> str:
    """Where the increments of a batch lie."""
    return f"{table.rstrip('/')}/span={batch_id // SPAN}/batch_id={batch_id}"


def empty_counters(spark: SparkSession, table: str) -> None:
    """Empty the counter table and keep it readable."""
    spark.createDataFrame([], MARKS_SCHEMA).write.mode("overwrite").parquet(_marks(table))
    spark.createDataFrame([], schemas.KEYWORD_COUNTS).write.mode("overwrite").parquet(table)


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The latest batch that the stream with this checkpoint has committed."""
    try:
        files = spark.read.format("binaryFile").load(f"{checkpoint.rstrip('/')}/commits")
    except AnalysisException:
        return None
    return files.agg(F.max(F.regexp_extract("path", r"(\d+)$", 1).cast("long"))).first()[0]


def _latest_mark(spark: SparkSession, table: str) -> tuple[int, int | None]:
    """The last batch in the base in use (-1: there is none) and the base's slot."""
    try:
        marks = spark.read.schema(MARKS_SCHEMA).parquet(_marks(table))
    except AnalysisException:
        return -1, None
    mark = marks.agg(F.max(F.struct("covers", "slot"))).first()[0]
    return (mark["covers"], mark["slot"]) if mark else (-1, None)


def _increments(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(COUNTER_SCHEMA).parquet(table)


def stored_counters(spark: SparkSession, table: str, up_to: int | None = None) -> DataFrame:
    """(keyword, interval, seconds, count): the sums of the base and all batches after it.

    Rows may repeat a key until they are summed. Batches after ``up_to`` are left out.
    """
    covers, slot = _latest_mark(spark, table)
    new = _increments(spark, table).where(F.col("batch_id") > covers)
    if up_to is not None:
        new = new.where(F.col("batch_id") <= up_to)
    counters = new.select("keyword", "interval", F.lit(WINDOW_SECONDS).alias("seconds"), "count")
    if slot is not None:
        counters = counters.unionByName(spark.read.schema(BASE_SCHEMA).parquet(_base(table, slot)))
    return counters


def counter_totals(spark: SparkSession, table: str) -> DataFrame:
    """(keyword, interval, count) over all batches. Folded hours are named by their end. Pairs whose
    increments cancel out are left out."""
    totals = stored_counters(spark, table).groupBy("keyword", "interval").agg(
        F.sum("count").cast("long").alias("count"))
    return totals.where(F.col("count") > 0)


def _seconds(label: Column) -> Column:
    """Epoch seconds of a UTC ``yyyy-MM-dd HH:mm:ss`` label, whatever the session's time zone."""
    def part(start: int) -> Column:
        return F.substring(label, start, 2).cast("long")

    return F.unix_date(F.substring(label, 1, 10).cast("date")) * 86400 + part(12) * 3600 + part(15) * 60 + part(18)


def folded(counters: DataFrame, keep_seconds: int = KEEP_SECONDS) -> DataFrame:
    """``counters`` with one row per key, and hours that ended ``keep_seconds`` before the latest
    counter as one row per keyword.

    Counters and hours are named by their end: that of 15:00:00 belongs to the hour 15:00:00.
    """
    latest = counters.agg(F.max("interval")).first()[0]  # labels sort like their times
    end = F.ceil(_seconds(F.col("interval")) / HOUR_SECONDS) * HOUR_SECONDS
    old = (F.col("seconds") == HOUR_SECONDS) | (F.col("end") <= _seconds(F.lit(latest)) - keep_seconds)
    placed = counters.withColumn("end", end).withColumn("old", old)
    return placed.groupBy(
        "keyword", F.when(F.col("old"), utc_seconds_label("end")).otherwise(F.col("interval")).alias("interval"),
        F.when(F.col("old"), HOUR_SECONDS).otherwise(WINDOW_SECONDS).alias("seconds"),
    ).agg(F.sum("count").cast("long").alias("count")).where(F.col("count") != 0)


def fold_counters(spark: SparkSession, table: str, checkpoint: str, keep_seconds: int = KEEP_SECONDS) -> None:
    """Fold all batches that the stream with ``checkpoint`` has committed into a new base.

    A batch that is still being written, or may be replayed, waits for the next run. Without
    a new batch nothing changes. One run at a time.
    """
    last = last_committed_batch(spark, checkpoint)
    covers, slot = _latest_mark(spark, table)
    if last is not None and last > covers:
        new_slot = 1 - (slot or 0)
        base = folded(stored_counters(spark, table, up_to=last), keep_seconds)
        base.write.mode("overwrite").parquet(_base(table, new_slot))
        spark.createDataFrame([(last, new_slot)], MARKS_SCHEMA).coalesce(1).write.mode("append").parquet(_marks(table))
        covers = last
    _empty_folded_spans(spark, table, covers)


def _empty_folded_spans(spark: SparkSession, table: str, covers: int) -> None:
    """Replace the batches of each folder in which all are folded by one row that counts nothing."""
    done = _increments(spark, table).where(
        (F.col("span") < (covers + 1) // SPAN) & F.col("keyword").isNotNull()).select("span").distinct()
    for (span,) in done.collect():  # the folders filled since the last run
        nothing = spark.createDataFrame([(None, None, 0, span * SPAN)], "keyword string, interval string, count long, batch_id long")
        nothing.coalesce(1).write.partitionBy("batch_id").mode("overwrite").parquet(f"{table.rstrip('/')}/span={span}")
