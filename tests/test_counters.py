"""Folding the stream's counters: nothing is lost or doubled, whenever a run stops."""

import os

import pytest

from keyloom import schemas
from keyloom.plans import messages
from keyloom.sources.store import TableStore
from keyloom.streaming import counters
from keyloom.streaming import keywords as stream
from tests.conftest import assert_matches_sql, data_dir


class Batches:
    """A counter table and the commits of its stream, written batch by batch."""

    def __init__(self, spark, folder):
        self.spark, self.table, self.checkpoint = spark, f"{folder}/counts", f"{folder}/checkpoint"
        os.makedirs(f"{self.checkpoint}/commits")
        counters.empty_counters(spark, self.table)

    def add(self, batch_id, *rows, commit=True):
        sink = stream.batch_counter_sink(self.table, lambda batch: batch)
        sink(self.spark.createDataFrame(rows, schemas.KEYWORD_COUNTS), batch_id)
        if commit:
            with open(f"{self.checkpoint}/commits/{batch_id}", "w") as f:
                f.write("v1\n{}")

    def fold(self):
        counters.fold_counters(self.spark, self.table, self.checkpoint)

    def stored(self):
        return sorted(tuple(r) for r in counters.stored_counters(self.spark, self.table).collect())

    def totals(self):
        found = counters.counter_totals(self.spark, self.table).groupBy("keyword").sum("count")
        return {r[0]: r[1] for r in found.collect()}


@pytest.fixture
def batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(counters, "SPAN", 2)
    made = Batches(spark, str(tmp_path))
    # Hours are named by their end: 15:00:00 closes one, 15:00:05 opens the next.
    made.add(0, ("love", "2024-01-01 14:00:05", 1), ("love", "2024-01-01 15:00:00", 2), ("hate", "2024-01-01 15:00:00", 1))
    made.add(1, ("love", "2024-01-01 15:00:00", 4), ("love", "2024-01-01 15:00:05", 8))
    made.add(2, ("love", "2024-01-02 15:30:00", 16))
    return made


FOLDED = [("hate", "2024-01-01 15:00:00", 3600, 1), ("love", "2024-01-01 15:00:00", 3600, 7),
          ("love", "2024-01-01 15:00:05", 5, 8), ("love", "2024-01-02 15:30:00", 5, 16)]


def test_old_hours_are_folded_and_the_stream_goes_on(batches):
    for _ in range(2):
        batches.fold()
        assert batches.stored() == FOLDED
    # The folder of the first two batches counts nothing any more.
    left = batches.spark.read.schema(counters.COUNTER_SCHEMA).parquet(batches.table)
    assert {r.batch_id for r in left.where("keyword is not null").collect()} == {2}
    # A late count for a folded hour, and one that moves the day on.
    batches.add(3, ("love", "2024-01-01 14:30:00", 32), ("hate", "2024-01-02 16:00:05", 1))
    assert batches.totals() == {"love": 63, "hate": 2}
    batches.fold()
    assert batches.stored() == [
        ("hate", "2024-01-01 15:00:00", 3600, 1), ("hate", "2024-01-02 16:00:05", 5, 1),
        ("love", "2024-01-01 15:00:00", 3600, 39), ("love", "2024-01-01 16:00:00", 3600, 8),
        ("love", "2024-01-02 15:30:00", 5, 16)]


def test_uncommitted_and_replayed_batches_count_once(batches):
    batches.add(3, ("love", "2024-01-01 14:00:05", 100), commit=False)
    batches.fold()
    assert batches.totals() == {"love": 131, "hate": 1}
    batches.add(3, ("love", "2024-01-01 14:00:05", 100))  # its replay
    batches.fold()
    assert batches.totals() == {"love": 131, "hate": 1}
    batches.add(2, ("love", "2024-01-02 15:30:00", 16))  # a replay of a folded one
    assert batches.totals() == {"love": 131, "hate": 1}


@pytest.mark.parametrize("stops_at", ["createDataFrame", "_empty_folded_spans"])
def test_a_run_that_stops_halfway_changes_no_total(batches, monkeypatch, stops_at):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        # Before the mark is written, or after it.
        m.setattr(type(batches.spark) if stops_at == "createDataFrame" else counters, stops_at, stop)
        with pytest.raises(KeyboardInterrupt):
            batches.fold()
    assert batches.totals() == {"love": 31, "hate": 1}
    batches.fold()
    assert batches.stored() == FOLDED


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registered_streams_match_sql_and_resume(spark, folder, tmp_path):
    path, store = data_dir(folder), TableStore(str(tmp_path))
    for run, sql in (
            (stream.run_roll_up_keyword_counters, stream.ROLL_UP_KEYWORD_COUNTERS_DUCKDB_SQL),
            (stream.run_stream_keyword_counts_event_time, messages.KEYWORD_COUNTS_EVENT_TIME_DUCKDB_SQL),
            (stream.run_stream_keyword_counts_dedup, messages.KEYWORD_COUNTS_DEDUP_DUCKDB_SQL)):
        for _ in range(2):
            assert_matches_sql(run(spark, path, store), path, sql)
