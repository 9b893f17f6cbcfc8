"""Message jobs against their expected-result SQL; stream and batch agree."""

import datetime as dt
import os

import pytest

from keyloom import schemas
from keyloom.plans import messages
from keyloom.sources.store import TableStore
from keyloom.streaming import counters
from keyloom.streaming import keywords as stream
from tests.conftest import assert_matches_sql, data_dir, duck

CASES = [
    ("run_keyword_counts_batch", "KEYWORD_COUNTS_BATCH_DUCKDB_SQL"),
    ("run_keyword_counts_event_time", "KEYWORD_COUNTS_EVENT_TIME_DUCKDB_SQL"),
    ("run_keyword_counts_sliding", "KEYWORD_COUNTS_SLIDING_DUCKDB_SQL"),
    ("run_keyword_counts_dedup", "KEYWORD_COUNTS_DEDUP_DUCKDB_SQL"),
    ("run_sentiment_per_interval", "SENTIMENT_PER_INTERVAL_DUCKDB_SQL"),
    ("run_keyword_peak_intervals", "KEYWORD_PEAK_INTERVALS_DUCKDB_SQL"),
    ("run_keyword_totals", "KEYWORD_TOTALS_DUCKDB_SQL"),
    ("run_message_token_counts", "MESSAGE_TOKEN_COUNTS_DUCKDB_SQL"),
    ("run_message_arrival_delays", "MESSAGE_ARRIVAL_DELAYS_DUCKDB_SQL"),
]


@pytest.mark.parametrize("runner,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, runner, sql, folder):
    path = data_dir(folder)
    df = getattr(messages, runner)(spark, path)
    assert_matches_sql(df, path, getattr(messages, sql))


def _t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_tokens_windows_and_folding(spark):
    # Made-up messages for the test.
    df = _messages(spark, [
        (1, _t("2024-01-01 00:00:01"), _t("2024-01-01 00:00:01"), "LOVE love love! glove :) :-)"),
        (2, _t("2024-01-01 00:00:05"), _t("2024-01-01 00:00:05"), "\tHate hate :( x"),
        (3, _t("2024-01-01 00:00:05"), _t("2024-01-01 00:00:05"), None),
    ])
    got = sorted(tuple(r) for r in messages.keyword_window_counts(df).collect())
    assert got == [("joy", "2024-01-01 00:00:05", 2), ("love", "2024-01-01 00:00:05", 2),
                   ("sadness", "2024-01-01 00:00:10", 1)]


def test_sliding_with_equal_length_and_slide_is_the_tumbling_count(spark, sf001):
    msgs = messages.deliveries.messages(spark, sf001)
    a = messages.keyword_counts_sliding(msgs, length=5, slide=5)
    b = messages.keyword_window_counts(msgs)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_watermark_drops_only_late_messages(spark):
    # Made-up messages for the test: the third arrives an hour after creation.
    df = _messages(spark, [
        (1, _t("2024-01-01 01:00:00"), _t("2024-01-01 01:00:00"), "love"),
        (2, _t("2024-01-01 01:00:20"), _t("2024-01-01 01:00:21"), "love"),
        (3, _t("2024-01-01 00:00:00"), _t("2024-01-01 01:00:30"), "love hate"),
        (4, _t("2024-01-01 00:59:58"), _t("2024-01-01 01:00:31"), "hate"),
    ])
    got = sorted(tuple(r) for r in messages.keyword_counts_watermarked(df, delay_seconds=60).collect())
    assert got == [("hate", "2024-01-01 01:00:00", 1), ("love", "2024-01-01 01:00:05", 1),
                   ("love", "2024-01-01 01:00:25", 1)]


def test_dedup_never_exceeds_batch(spark, odd):
    a = {(r.keyword, r.interval): r["count"] for r in messages.run_keyword_counts_dedup(spark, odd).collect()}
    b = {(r.keyword, r.interval): r["count"] for r in messages.run_keyword_counts_batch(spark, odd).collect()}
    assert all(v <= b[k] for k, v in a.items())


def _split_into_files(spark, folder, target, parts):
    """Write the folder's messages, in arrival order, as ``parts`` single files."""
    os.makedirs(target, exist_ok=True)
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM messages").fetchall()[0][0]
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(target, f"part{i:02d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM messages ORDER BY received_at, msg_id LIMIT {hi - lo} OFFSET {lo}) "
            f"TO '{path}' (FORMAT parquet)")
        _stamp(path, i)
    return messages.deliveries.messages(spark, folder)


def _stamp(path, i):
    """Give file ``i`` a distinct, increasing modification time: the stream reads
    new files in that order."""
    t = 1_700_000_000 + 10 * i
    os.utime(path, (t, t))


def test_stream_equals_batch_across_batches_and_restart(spark, scratch, sf0001):
    src = os.path.join(scratch, "stream_src")
    msgs = _split_into_files(spark, sf0001, src, 4)
    table, ckpt = os.path.join(scratch, "stream_table"), os.path.join(scratch, "stream_ckpt")
    first = stream.read_message_stream(spark, src, "part0[01].parquet", max_files_per_trigger=1)
    stream.start_keyword_counter(spark, first, table, ckpt, available_now=True).awaitTermination()
    # restart from the checkpoint with all files visible: only the new ones are read
    rest = stream.read_message_stream(spark, src, "part*.parquet", max_files_per_trigger=1)
    stream.start_keyword_counter(spark, rest, table, ckpt, available_now=True).awaitTermination()
    got = stream.counter_totals(spark, table)
    want = messages.keyword_window_counts(msgs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert want.count() > 0
    # a replayed batch overwrites its own increments
    batch0 = spark.read.schema(counters.COUNTER_SCHEMA).parquet(table).where("batch_id = 0")
    replay = stream.batch_counter_sink(table, lambda b: b)
    rows = batch0.select("keyword", "interval", "count").collect()
    replay(spark.createDataFrame(rows, schemas.KEYWORD_COUNTS), 0)
    again = stream.counter_totals(spark, table)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_stream_runner_matches_batch(spark, scratch, sf0001):
    store = TableStore(root=os.path.join(scratch, "stream_runner"))
    got = stream.run_stream_keyword_counts(spark, sf0001, store)
    want = messages.run_keyword_counts_batch(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # rerun resumes from the checkpoint: nothing is counted twice
    again = stream.run_stream_keyword_counts(spark, sf0001, store)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_event_time_stream_keeps_late_messages(spark, scratch, sf0001):
    src = os.path.join(scratch, "stream_src_event")
    msgs = _split_into_files(spark, sf0001, src, 3)
    table, ckpt = os.path.join(scratch, "event_table"), os.path.join(scratch, "event_ckpt")
    s = stream.read_message_stream(spark, src, "part*.parquet", max_files_per_trigger=1)
    stream.start_keyword_counter(spark, s, table, ckpt, time_col="created_at",
                                 available_now=True).awaitTermination()
    got = stream.counter_totals(spark, table)
    want = messages.keyword_window_counts(msgs, "created_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dedup_stream_counts_each_id_once(spark, scratch, sf0001):
    src = os.path.join(scratch, "stream_src_dedup")
    msgs = _split_into_files(spark, sf0001, src, 3)
    table, ckpt = os.path.join(scratch, "dedup_table"), os.path.join(scratch, "dedup_ckpt")
    s = stream.read_message_stream(spark, src, "part*.parquet", max_files_per_trigger=1)
    stream.start_keyword_counter(spark, s, table, ckpt, dedup_ids=True,
                                 available_now=True).awaitTermination()
    got = stream.counter_totals(spark, table)
    want = messages.keyword_counts_dedup(msgs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _write_messages(path, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.table({
        "msg_id": pa.array([r[0] for r in rows], pa.int64()),
        "created_at": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "received_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "text": pa.array([r[3] for r in rows], pa.string()),
    })
    pq.write_table(table, path)
    _stamp(path, int(os.path.basename(path)[4:6]))


def test_watermarked_stream_drops_messages_for_closed_windows(spark, scratch):
    src = os.path.join(scratch, "stream_src_watermark")
    os.makedirs(src, exist_ok=True)
    # Made-up messages for the test, one file per micro-batch.
    _write_messages(os.path.join(src, "part00.parquet"), [
        (1, _t("2024-01-01 01:00:01"), _t("2024-01-01 01:00:01"), "love"),
        (2, _t("2024-01-01 01:00:06"), _t("2024-01-01 01:00:06"), "love")])
    _write_messages(os.path.join(src, "part01.parquet"), [
        (3, _t("2024-01-01 01:10:00"), _t("2024-01-01 01:10:00"), "hate")])
    # Spark filters late rows with the previous batch's watermark, so one more
    # batch passes before the 01:09:00 watermark applies.
    _write_messages(os.path.join(src, "part02.parquet"), [
        (7, _t("2024-01-01 01:09:50"), _t("2024-01-01 01:10:01"), "x")])
    _write_messages(os.path.join(src, "part03.parquet"), [
        (4, _t("2024-01-01 01:00:02"), _t("2024-01-01 01:10:02"), "love"),
        (5, _t("2024-01-01 01:09:30"), _t("2024-01-01 01:10:02"), "love")])
    _write_messages(os.path.join(src, "part04.parquet"), [
        (6, _t("2024-01-01 02:00:00"), _t("2024-01-01 02:00:00"), "x")])
    table, ckpt = os.path.join(scratch, "watermark_table"), os.path.join(scratch, "watermark_ckpt")
    s = stream.read_message_stream(spark, src, "part*.parquet", max_files_per_trigger=1)
    stream.start_watermarked_counter(spark, s, table, ckpt, delay_seconds=60,
                                     available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in stream.counter_totals(spark, table).collect())
    assert got == [("hate", "2024-01-01 01:10:05", 1), ("love", "2024-01-01 01:00:05", 1),
                   ("love", "2024-01-01 01:00:10", 1), ("love", "2024-01-01 01:09:35", 1)]


def _brute_force_watermarked(rows, delay_seconds, seconds=5):
    """Expected semantics written as a plain loop over arrival batches."""
    import re
    from collections import Counter

    def micros(t):
        return int(t.timestamp()) * 1_000_000 + t.microsecond

    batches = {}
    for r in rows:
        batches.setdefault(micros(r.received_at) // (seconds * 1_000_000), []).append(r)
    seen_max, counts = None, Counter()
    fold = {":)": "joy", ":-)": "joy", ":(": "sadness", ":-(": "sadness"}
    for b in sorted(batches):
        mark = None if seen_max is None else seen_max - delay_seconds * 1_000_000
        for r in batches[b]:
            created = micros(r.created_at)
            end = (created // 1_000_000 - (created // 1_000_000) % seconds + seconds)
            if mark is not None and end * 1_000_000 <= mark:
                continue
            for tok in re.split(r"[ \t\n\r\f\x0b]+", (r.text or "").lower()) if r.text is not None else []:
                if tok in ("love", "hate", ":)", ":-)", ":(", ":-("):
                    label = dt.datetime.fromtimestamp(end, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
                    counts[(fold.get(tok, tok), label)] += 1
        latest = max(micros(r.created_at) for r in batches[b])
        seen_max = latest if seen_max is None else max(seen_max, latest)
    return sorted((k, i, c) for (k, i), c in counts.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watermarked_matches_brute_force(spark, folder):
    msgs = messages.deliveries.messages(spark, data_dir(folder))
    rows = msgs.collect()
    want = _brute_force_watermarked(rows, 600)
    got = sorted(tuple(r) for r in messages.keyword_counts_watermarked(msgs, 600).collect())
    assert got == want
    days = {r.received_at.date() for r in rows}
    assert len(days) > 1


def test_continuous_stream_with_processing_time_trigger(spark, scratch, sf0001):
    src = os.path.join(scratch, "stream_src_continuous")
    os.makedirs(src, exist_ok=True)
    staged = os.path.join(scratch, "stream_src_continuous_staged")
    msgs = _split_into_files(spark, sf0001, staged, 2)
    table, ckpt = os.path.join(scratch, "continuous_table"), os.path.join(scratch, "continuous_ckpt")
    import shutil

    shutil.copy(os.path.join(staged, "part00.parquet"), os.path.join(src, "part00.parquet"))
    _stamp(os.path.join(src, "part00.parquet"), 0)
    s = stream.read_message_stream(spark, src, "part*.parquet")
    query = stream.start_keyword_counter(spark, s, table, ckpt, trigger_seconds=1)
    try:
        query.processAllAvailable()
        shutil.copy(os.path.join(staged, "part01.parquet"), os.path.join(src, "part01.parquet"))
        _stamp(os.path.join(src, "part01.parquet"), 1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = stream.counter_totals(spark, table)
    want = messages.keyword_window_counts(msgs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_runner_reads_a_delivery_written_as_part_files(spark, scratch, sf0001):
    folder = os.path.join(scratch, "partitioned_delivery")
    messages.deliveries.messages(spark, sf0001).repartition(3).write.parquet(
        os.path.join(folder, "messages.parquet"))
    store = TableStore(root=os.path.join(scratch, "stream_runner_parts"))
    got = stream.run_stream_keyword_counts(spark, folder, store)
    want = messages.run_keyword_counts_batch(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_earliest_copy_stream_is_exact_in_any_arrival_order(spark, scratch, odd):
    src = os.path.join(scratch, "stream_src_reversed")
    os.makedirs(src, exist_ok=True)
    con = duck(odd)
    ranked = ("SELECT *, row_number() OVER (PARTITION BY msg_id "
              "ORDER BY received_at, text NULLS FIRST) AS r FROM messages")
    # later copies of a message arrive one file before its earliest copy
    for i, cond in enumerate(["r > 1", "r = 1"]):
        path = os.path.join(src, f"part{i:02d}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (r) FROM ({ranked}) WHERE {cond}) "
                    f"TO '{path}' (FORMAT parquet)")
        _stamp(path, i)
    table, ckpt = os.path.join(scratch, "earliest_table"), os.path.join(scratch, "earliest_ckpt")
    s = stream.read_message_stream(spark, src, "part*.parquet", max_files_per_trigger=1)
    stream.start_keyword_counter(spark, s, table, ckpt, dedup_ids="earliest",
                                 available_now=True).awaitTermination()
    got = stream.counter_totals(spark, table)
    want = messages.keyword_counts_dedup(messages.deliveries.messages(spark, odd))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    retracted = spark.read.schema(counters.COUNTER_SCHEMA).parquet(table).where("count < 0").count()
    assert retracted > 0


def test_earliest_copy_stream_takes_back_replaced_copies_after_a_restart(spark, scratch):
    src = os.path.join(scratch, "stream_src_replaced")
    os.makedirs(src, exist_ok=True)
    table, ckpt = os.path.join(scratch, "replaced_table"), os.path.join(scratch, "replaced_ckpt")
    early, late = _t("2024-01-01 01:00:01"), _t("2024-01-01 01:00:11")
    # Made-up messages for the test, one file per run of the stream, and the counts after it.
    runs = [
        ([(1, late, late, "love"), (2, late, late, "hate"), (3, early, early, "love :)")],
         [("hate", "15", 1), ("joy", "05", 1), ("love", "05", 1), ("love", "15", 1)]),
        ([(1, early, early, "love"), (1, late, late, "hate"), (2, late, late, None), (3, early, early, "love :)")],
         [("joy", "05", 1), ("love", "05", 2)]),
        ([(1, early, early, "hate"), (2, late, late, "a love"), (4, late, late, "love")],
         [("hate", "05", 1), ("joy", "05", 1), ("love", "05", 1), ("love", "15", 1)]),
    ]
    for i, (rows, want) in enumerate(runs):
        _write_messages(os.path.join(src, f"part{i:02d}.parquet"), rows)
        s = stream.read_message_stream(spark, src, "part*.parquet")
        query = stream.start_keyword_counter(spark, s, table, ckpt, dedup_ids="earliest", available_now=True)
        query.awaitTermination()
        got = stream.counter_totals(spark, table).collect()
        assert sorted((r.keyword, r.interval[-2:], r["count"]) for r in got) == want
        # Ids are remembered by an aggregation, without a call to Python per id.
        assert {o["operatorName"] for p in query.recentProgress for o in p["stateOperators"]} == {"stateStoreSave"}
