"""Streaming keyword counts into an additive counter table.

Messages arrive as files in a folder and are read with Structured Streaming
(declared schema, micro-batches on a processing-time trigger). Each
micro-batch's (keyword, interval) counts are written to the counter table
(:mod:`keyloom.streaming.counters`) under their batch id, so a replay never
counts twice, and a restart from the checkpoint continues with the next batch
id. A fresh start (no committed batch in the checkpoint) empties the table first.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom import schemas
from keyloom.functions.labels import utc_seconds_label
from keyloom.plans import messages as jobs
from keyloom.sources.deliveries import delivery_path
from keyloom.sources.store import TableStore
from keyloom.streaming.counters import (
    BASE_SCHEMA, batch_path, counter_totals, empty_counters, fold_counters, last_committed_batch, stored_counters)

TRIGGER_SECONDS = 5
# Ids seen are kept on the executors' disks, with the checkpoint as their safe copy: memory
# does not limit how many there can be.
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_message_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Messages arriving as files in ``folder``, read with the declared schema."""
    reader = spark.readStream.format(fmt).schema(schemas.MESSAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(folder)
    return stream.select(*[f.name for f in schemas.MESSAGES.fields])


def delivery_stream(spark: SparkSession, folder: str, name: str = "messages",
                    fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The message stream of one delivery: ``<folder>/<name>.<fmt>``.

    A delivery written as a directory of part files is watched as that
    directory; a delivery that is a single file is picked out of ``folder`` by
    its file name.
    """
    path = delivery_path(folder, name, fmt)
    file_name = path.rsplit("/", 1)[-1]
    files = spark.read.format(fmt).schema(schemas.MESSAGES).load(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + file_name):
        return read_message_stream(spark, folder, file_name, max_files_per_trigger, fmt)
    return read_message_stream(spark, path, f"*.{fmt}", max_files_per_trigger, fmt)


def batch_counter_sink(table_path: str, counts: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``counts(batch)`` as batch ``batch_id``'s increments."""

    def write(batch: DataFrame, batch_id: int) -> None:
        increments = counts(batch).select("keyword", "interval", "count")
        increments.write.mode("overwrite").parquet(batch_path(table_path, batch_id))

    return write


def _start(stream: DataFrame, sink, checkpoint: str, trigger_seconds: int, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    conf = stream.sparkSession.conf
    before = conf.get(STATE_PROVIDER_CONF)
    conf.set(STATE_PROVIDER_CONF, DISK_STATE_PROVIDER)
    try:
        return writer.start()  # the query keeps the settings it was started with
    finally:
        conf.set(STATE_PROVIDER_CONF, before)


# What the state holds per msg_id, in the order of the aggregates of earliest_copies.
KEPT_COPY_STATE = ("struct<copy: struct<received_at: timestamp, text: string, seen_at: timestamp>, "
                   "first: timestamp, last: timestamp>")


def earliest_copies(stream: DataFrame) -> DataFrame:
    """The kept copy of each msg_id that a micro-batch brings: the earliest received, ties
    broken by text with null first. It is kept in checkpointed state.

    ``is_new`` tells whether the kept copy came with this batch, and ``seen_before`` whether an
    earlier batch had brought another one.
    """
    now = F.current_timestamp()  # the same for all rows of a micro-batch, and in its replay
    copies = stream.select("msg_id", F.struct("received_at", "text", now.alias("seen_at")).alias("copy"))
    kept = copies.groupBy("msg_id").agg(
        F.min("copy").alias("copy"), F.min("copy.seen_at").alias("first"), F.max("copy.seen_at").alias("last"))
    return kept.select("msg_id", "copy.received_at", "copy.text", (F.col("copy.seen_at") == now).alias("is_new"),
                       ((F.col("first") != now) | (F.col("last") != now)).alias("seen_before"))


def _copies_kept_after(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """(msg_id, received_at, text) as :func:`earliest_copies` kept them at the end of a batch."""
    state = spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    kept = state.select("key.msg_id", F.col("value").cast(KEPT_COPY_STATE).alias("kept"))
    return kept.select("msg_id", "kept.copy.received_at", "kept.copy.text")


def earliest_copy_sink(table_path: str, checkpoint: str, window_seconds: int):
    """A ``foreachBatch`` function that counts newly kept copies and takes back those they replace.

    Replaced copies are looked up in the state before the batch, which is read only if there are any.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("is_new")
        changes = new.select("received_at", "text", F.lit(1).alias("sign"))
        if batch_id > 0:
            new.persist()
            replaced = new.where("seen_before").select("msg_id")
            if not replaced.isEmpty():
                old = _copies_kept_after(batch.sparkSession, checkpoint, batch_id - 1).join(replaced, "msg_id")
                changes = changes.unionByName(old.select("received_at", "text", F.lit(-1).alias("sign")))
        try:
            counts = jobs.keyword_window_counts(changes, "received_at", window_seconds, weight="sign")
            counts.write.mode("overwrite").parquet(batch_path(table_path, batch_id))
        finally:
            new.unpersist()

    return write


def start_keyword_counter(
    spark: SparkSession,
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    time_col: str = "received_at",
    window_seconds: int = jobs.WINDOW_SECONDS,
    trigger_seconds: int = TRIGGER_SECONDS,
    available_now: bool = False,
    dedup_ids: bool | str = False,
) -> StreamingQuery:
    """Count keywords per window of ``time_col`` into the counter table.

    With ``time_col='created_at'`` late messages add to their earlier windows.
    With ``dedup_ids`` each msg_id is counted once, with seen ids kept in the
    checkpointed state store across batches and restarts: ``"first"`` (or
    True) counts the first delivery to arrive; ``"earliest"`` counts the
    earliest received copy (ties by text, null first) whatever the arrival
    order, retracting a copy counted before when an earlier one arrives. A
    micro-batch with such a copy reads the whole state once. Only
    ``received_at`` windows apply to ``"earliest"``.
    """
    if last_committed_batch(spark, checkpoint) is None:
        empty_counters(spark, table_path)
    if dedup_ids == "earliest":
        return _start(earliest_copies(stream), earliest_copy_sink(table_path, checkpoint, window_seconds),
                      checkpoint, trigger_seconds, available_now, output_mode="update")
    if dedup_ids:
        stream = stream.dropDuplicates(["msg_id"])
    sink = batch_counter_sink(
        table_path, lambda batch: jobs.keyword_window_counts(batch, time_col, window_seconds)
    )
    return _start(stream, sink, checkpoint, trigger_seconds, available_now)


def start_watermarked_counter(
    spark: SparkSession,
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    delay_seconds: int = jobs.WATERMARK_DELAY_SECONDS,
    window_seconds: int = jobs.WINDOW_SECONDS,
    trigger_seconds: int = TRIGGER_SECONDS,
    available_now: bool = False,
) -> StreamingQuery:
    """Event-time counts per window that close ``delay_seconds`` behind the latest
    creation time seen; messages for a closed window are dropped. Each window is
    written once, when it closes.

    Spark checks lateness against the watermark of the previous micro-batch,
    so a message is dropped once its window closed at least one batch before
    it arrives.
    """
    if last_committed_batch(spark, checkpoint) is None:
        empty_counters(spark, table_path)
    # The watermark follows every message's creation time, keywords or not.
    timed = stream.withWatermark("created_at", f"{delay_seconds} seconds")
    occ = jobs.keyword_occurrences(timed, "created_at")
    counts = occ.groupBy(F.window("ts", f"{window_seconds} seconds"), "keyword").count()

    def closed(batch: DataFrame) -> DataFrame:
        return batch.select(
            "keyword",
            utc_seconds_label(F.floor(F.unix_micros(F.col("window.end")) / 1_000_000)).alias("interval"),
            F.col("count").cast("long").alias("count"),
        )

    return _start(counts, batch_counter_sink(table_path, closed), checkpoint, trigger_seconds,
                  available_now, output_mode="append")


# ---------------------------------------------------------------- runners

def _count_delivery(spark: SparkSession, folder: str, store: TableStore | None, name: str,
                    **how) -> tuple[str, str]:
    """Run the stream over the message files of ``folder`` in 5-second micro-batches until none
    is left; the paths of its counter table ``name`` and of the checkpoint beside it.

    A rerun resumes from the checkpoint instead of counting anew.
    """
    store = store or TableStore.for_folder(spark, folder)
    table, checkpoint = store.path(name), store.path(f"_checkpoints/{name}")
    query = start_keyword_counter(spark, delivery_stream(spark, folder), table, checkpoint, **how)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table, checkpoint


def run_stream_keyword_counts(spark: SparkSession, folder: str,
                              store: TableStore | None = None) -> DataFrame:
    """Stream the messages of ``folder`` into the counter table ``keyword_counts``; its totals."""
    table, _ = _count_delivery(spark, folder, store, "keyword_counts")
    return counter_totals(spark, table)


def run_stream_keyword_counts_dedup(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Stream the messages of ``folder``, counting each message id once: its earliest copy.

    Ids seen are remembered across micro-batches and restarts.
    """
    table, _ = _count_delivery(spark, folder, store, "keyword_counts_dedup", dedup_ids="earliest")
    return counter_totals(spark, table)


def run_stream_keyword_counts_event_time(spark: SparkSession, folder: str,
                                         store: TableStore | None = None) -> DataFrame:
    """Stream the messages of ``folder`` into counters by the time they were written.

    A late message adds to the stored total of its earlier window.
    """
    table, _ = _count_delivery(spark, folder, store, "keyword_counts_event_time", time_col="created_at")
    return counter_totals(spark, table)


def run_roll_up_keyword_counters(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Stream the messages of ``folder``, then fold counters older than a day into hourly ones.

    Returns the stored counters: (keyword, interval, seconds, count).
    """
    table, checkpoint = _count_delivery(spark, folder, store, "keyword_counts_folded")
    fold_counters(spark, table, checkpoint)
    return stored_counters(spark, table).select(*BASE_SCHEMA.names)


# ---------------------------------------------------------------- expected-result SQL

ROLL_UP_KEYWORD_COUNTERS_DUCKDB_SQL = f"""
WITH c AS (SELECT keyword, interval, count, CAST(interval AS TIMESTAMP) AS t
           FROM ({jobs.STREAM_KEYWORD_COUNTS_DUCKDB_SQL})),
h AS (SELECT *, date_trunc('hour', t + INTERVAL 3599 SECOND) AS e, max(t) OVER () - INTERVAL 24 HOUR AS kept FROM c)
SELECT keyword, CASE WHEN e <= kept THEN strftime(e, '%Y-%m-%d %H:%M:%S') ELSE interval END AS interval,
       CAST(CASE WHEN e <= kept THEN 3600 ELSE 5 END AS INTEGER) AS seconds, CAST(sum(count) AS BIGINT) AS count
FROM h GROUP BY ALL
"""
