"""Operators on small hand-built tables, including skewed and repeated keys."""

import warnings
from types import SimpleNamespace

import pytest

from keyloom import schemas
from keyloom.operators import (
    counter_merge, key_conflicts, keyed_upsert, latest_per_key,
    partial_upsert,
)
from keyloom.operators.checkpoint import shared_warehouse
from keyloom.sources.csv import parse_lines, read_csv, read_csv_with_list_column
from keyloom.sources.store import TableStore


def test_latest_per_key_with_copies_and_a_hot_key(spark):
    rows = [("k", i, f"v{i}") for i in range(500)] + [("k", 499, "v499"), ("j", 1, None), ("j", 0, "x")]
    df = spark.createDataFrame(rows, "key STRING, line_no BIGINT, v STRING").repartition(7)
    got = sorted(tuple(r) for r in latest_per_key(df, ["key"]).collect())
    assert got == [("j", None), ("k", "v499")]


def test_keyed_upsert_new_wins_old_stays(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, v INT")
    new = spark.createDataFrame([("b", 20), ("c", 30)], "k STRING, v INT")
    got = sorted(tuple(r) for r in keyed_upsert(old, new, ["k"]).collect())
    assert got == [("a", 1), ("b", 20), ("c", 30)]


def test_partial_upsert_clears_and_inserts(spark):
    target = spark.createDataFrame([("a", "x", "keep"), ("b", "y", "keep")], "k STRING, c STRING, d STRING")
    patch = spark.createDataFrame([("a", None), ("z", "new")], "k STRING, c STRING")
    got = sorted(tuple(r) for r in partial_upsert(target, patch, ["k"], ["c"]).collect())
    assert got == [("a", None, "keep"), ("b", "y", "keep"), ("z", "new", None)]


def test_counter_merge_adds(spark):
    totals = spark.createDataFrame([("love", "t1", 2)], "keyword STRING, interval STRING, count BIGINT")
    inc = spark.createDataFrame([("love", "t1", 3), ("hate", "t1", 1)], "keyword STRING, interval STRING, count BIGINT")
    got = sorted(tuple(r) for r in counter_merge(totals, inc, ["keyword", "interval"]).collect())
    assert got == [("hate", "t1", 1), ("love", "t1", 5)]


def test_key_conflicts_ignores_resent_copies(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "x"), ("b", 2, "x"), ("c", 1, None), ("c", 3, None),
            ("c", 4, "y")]
    df = spark.createDataFrame(rows, "k STRING, line_no BIGINT, v STRING")
    got = sorted(tuple(r) for r in key_conflicts(df, ["k"], ["v"]).collect())
    assert got == [("b", 2, 1, 2), ("c", 3, 2, 4)]


def test_csv_readers(spark, scratch):
    import os
    folder = os.path.join(scratch, "csv_in")
    os.makedirs(folder, exist_ok=True)
    # Made-up CSV files for the test.
    with open(os.path.join(folder, "h.csv"), "w") as f:
        f.write("year,rate\n1950,5.5\n1951,6.0\n")
    with open(os.path.join(folder, "l.csv"), "w") as f:
        f.write("P1,\"['Rock ''n'' Roll', 'Folk, World']\"\n")
    with open(os.path.join(folder, "bad.csv"), "w") as f:
        f.write("1950,abc\n")
    ok = read_csv(spark, os.path.join(folder, "h.csv"), schemas.struct(("year", schemas.INT), ("rate", schemas.DOUBLE)), header=True)
    assert [tuple(r) for r in ok.collect()] == [(1950, 5.5), (1951, 6.0)]
    lst = read_csv_with_list_column(spark, os.path.join(folder, "l.csv"),
                                    schemas.struct(("name", schemas.STRING), ("styles", schemas.STRINGS)), "styles")
    assert lst.collect()[0].styles == ["Rock 'n' Roll", "Folk, World"]
    with pytest.raises(Exception):
        read_csv(spark, os.path.join(folder, "bad.csv"),
                 schemas.struct(("year", schemas.INT), ("rate", schemas.DOUBLE))).collect()


def test_parse_lines_types_by_position(spark):
    lines = spark.createDataFrame([(1, "7,2.5,x")], "line_no BIGINT, line STRING")
    out = parse_lines(lines, [(0, "a", "int"), (1, "b", "double")])
    assert [tuple(r) for r in out.collect()] == [(1, 7, 2.5)]


def test_store_round_trip_keeps_types_and_refreshes(spark, scratch):
    store = TableStore(root=f"{scratch}/store_round_trip")
    assert store.create_if_absent(spark, "stats", schemas.US_UNEMPLOYMENT_STATS)
    assert not store.create_if_absent(spark, "stats", schemas.US_UNEMPLOYMENT_STATS)
    assert store.read(spark, "stats", schemas.US_UNEMPLOYMENT_STATS).count() == 0
    row = (1950, 1, 2, 3.5, 4, 5.5, 6, 7, 8, 9.5, 10, "")
    store.overwrite(spark.createDataFrame([row], schemas.US_UNEMPLOYMENT_STATS), "stats")
    back = store.read(spark, "stats", schemas.US_UNEMPLOYMENT_STATS)
    assert back.schema == schemas.US_UNEMPLOYMENT_STATS and tuple(back.collect()[0]) == row
    store.register_views(spark, {"stats": schemas.US_UNEMPLOYMENT_STATS}, prefix="t_")
    assert spark.sql("SELECT count(*) FROM t_stats").collect()[0][0] == 1


def test_album_csv_lines_keep_quoted_commas_and_newlines(spark, scratch):
    import os

    from keyloom.plans import music

    path = os.path.join(scratch, "albums_csv")
    os.makedirs(path, exist_ok=True)
    # Made-up album lines for the test; the second line corrects the first.
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write('P1,"Live, Loud",1990,X,,Official\n')
        f.write('P2,"Live, Loud",1991,"",high,\\N\n')
        f.write('P3,"Two\nLines",2000,Y,low,Bootleg\n')
    loaded = music.load_albums(music.read_albums_csv(spark, path, null_value="\\N"))
    got = sorted(tuple(r) for r in loaded.collect())
    assert got == [("P2", "Live, Loud", 1991, "", "high", None), ("P3", "Two\nLines", 2000, "Y", "low", "Bootleg")]


@pytest.mark.parametrize("master,warehouse,shared", [
    ("local[4]", "file:/tmp/w", True), ("spark://host:7077", "hdfs:///w/", True), ("yarn", "s3a://b/w", True),
    ("spark://host:7077", "file:/tmp/w", False)])
def test_a_local_folder_is_no_default_on_a_cluster(master, warehouse, shared):
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=SimpleNamespace(master=master))
    with warnings.catch_warnings(record=True) as given:
        warnings.simplefilter("always")
        assert shared_warehouse(session, "x") == warehouse.rstrip("/")
    assert [("set x to a folder" in str(w.message)) for w in given] == ([] if shared else [True])
