"""Tables changed in place, the corrections made there, and the stored search index."""

import os

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom import schemas
from keyloom.plans import corrections, maintenance, music, search_index, weather
from keyloom.plans.search_index import SearchIndex
from keyloom.sources.parts import PartedTable, when_changed
from keyloom.sources.store import TableStore
from tests.conftest import assert_matches_sql, data_dir

PEOPLE = schemas.struct(("name", schemas.STRING), ("country", schemas.STRING), ("styles", schemas.STRINGS))


def files(store, table):
    """Every data file of a stored table and when it was written."""
    found = {}
    for folder, _, names in os.walk(store.path(table)):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found[os.path.relpath(path, store.path(table))] = os.stat(path).st_mtime_ns
    return found


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def people(spark, tmp_path):
    table = PartedTable(TableStore(str(tmp_path)), "people", PEOPLE, ("name",), parts=8)
    table.fill(spark.createDataFrame([(f"n{i}", "x", [None, "a", "a"]) for i in range(50)], PEOPLE))
    return table


def test_patch_rewrites_only_the_directories_concerned(spark, people):
    def patch(*changes):
        people.patch(spark, spark.createDataFrame(changes, "name string, country string"), ["country"])
        return files(people.store, "people")

    before = files(people.store, "people")
    after = patch(("n3", None), ("n4", "x"), ("new", "y"))  # n4 has this value already
    kept = {os.path.dirname(f) for f in before if after.get(f) == before[f]}
    assert 6 <= len(kept) < 8
    want = [(f"n{i}", None if i == 3 else "x", [None, "a", "a"]) for i in range(50)] + [("new", "y", None)]
    assert rows(people.read(spark)) == sorted(want, key=str)
    assert patch(("n3", None), ("n4", "x"), ("new", "y")) == after
    people.patch(spark, people.read(spark).limit(0), ["country"])
    assert files(people.store, "people") == after


def test_replace_deletes_and_can_empty_a_directory(spark, people):
    everyone = people.read(spark).select("name")
    people.replace(spark, everyone, spark.createDataFrame([("only", None, None)], PEOPLE))
    assert rows(people.read(spark)) == [("only", None, None)]
    assert people.lookup(spark, "only").count() == 1 and people.lookup(spark, "n1").count() == 0
    people.replace(spark, spark.createDataFrame([("only",)], "name string"), people.read(spark).limit(0))
    assert people.read(spark).count() == 0


def test_lookup_reads_one_directory(spark, people):
    plan = people.lookup(spark, "n7")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_part" in plan and "(key_part" in plan.split("PartitionFilters")[1]
    assert people.lookup(spark, "n7").count() == 1


def test_work_is_repeated_only_for_another_state(spark, tmp_path):
    done, store = [], TableStore(str(tmp_path))
    for state in ("a", "a", "b"):
        when_changed(spark, store, "state", state, lambda: done.append(1))
    with pytest.raises(ZeroDivisionError):
        when_changed(spark, store, "state", "c", lambda: 1 / 0)
    when_changed(spark, store, "state", "c", lambda: done.append(1))
    assert len(done) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_match_sql_and_keep_their_laws(spark, folder, tmp_path):
    path, store = data_dir(folder), TableStore(str(tmp_path))
    got = corrections.run_normalise_countries(spark, path, store)
    assert_matches_sql(got, path, corrections.NORMALISE_COUNTRIES_DUCKDB_SQL)
    stored = [corrections.stored_performers(store.child("normalised")), corrections.stored_albums(store.child("normalised"))]
    countries = music.load_countries(music.deliveries.countries(spark, path))
    assert maintenance.country_spelling_report(*(t.read(spark) for t in stored), countries).count() == 0
    before = files(store.child("normalised"), "albums")
    corrections.run_normalise_countries(spark, path, store)
    assert files(store.child("normalised"), "albums") == before

    orphans = rows(music.run_orphan_albums(spark, path))
    repaired = corrections.run_repair_album_credits(spark, path, store)
    assert_matches_sql(repaired, path, corrections.REPAIR_ALBUM_CREDITS_DUCKDB_SQL)
    albums = corrections.stored_albums(store.child("credited")).read(spark)
    left = rows(music.orphan_albums(albums, music.loaded_performers(spark, path)))
    assert left == sorted(set(orphans) - set(rows(repaired.select("title", "performer"))), key=str)
    assert albums.count() == music.loaded_albums(spark, path).count()


def test_ambiguous_credits_are_left_alone(spark):
    # Made-up albums and performers for the test.
    albums = spark.createDataFrame([(p, f"t{i}") for i, p in enumerate(
        ["ANN LEE", " Bo ", "bo", "Éva", "eva", None, "Cy", " ", "nobody"])], "performer string, title string")
    performers = spark.createDataFrame([("Ann Lee",), ("Bo",), ("BO",), ("éva",), ("Cy",), ("cy",)], "name string")
    # One match, several, none: an accent matters, an exact name needs no repair.
    assert rows(corrections.credit_repairs(albums, performers)) == [("t0", "ANN LEE", "Ann Lee"), ("t3", "Éva", "éva")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_combined_search_matches_sql(spark, folder, tmp_path):
    path = data_dir(folder)
    for _ in range(2):
        found = search_index.run_search_albums_combined(spark, path, TableStore(str(tmp_path)))
        assert_matches_sql(found, path, search_index.SEARCH_ALBUMS_COMBINED_DUCKDB_SQL)


def test_changed_documents_show_up_and_other_entries_stay(spark, tmp_path):
    # Made-up albums for the test.
    first = [("Ann Ensemble", f"t{i}", 1990 + i, "FR", None, "Official") for i in range(6)]
    albums = spark.createDataFrame(first, schemas.ALBUMS)
    performers = spark.createDataFrame([], schemas.PERFORMERS)
    index = SearchIndex(TableStore(str(tmp_path)))

    def found():
        return sorted(r.title for r in index.find_albums(spark, "Ensemble", "Official", (1990, 1993)).collect())

    index.build(albums, performers)
    assert found() == ["t0", "t1", "t2", "t3"]
    before = files(index.store, "search_entries")
    # t0 leaves the years, t1 gets another performer, t2 goes, t9 is new.
    second = [("Ann Ensemble", "t0", 2000, "FR", None, "Official"), ("Bo", "t1", 1991, "FR", None, "Official"), *first[3:],
              ("New Ensemble", "t9", 1993, None, None, "Official"), ("New ensemble", "t10", 1993, None, None, "Official")]
    changed = spark.createDataFrame(second, schemas.ALBUMS)
    for _ in range(2):
        index.refresh(spark, changed, performers)
        assert found() == ["t3", "t9"]
        fresh = search_index.search_term_index(changed, performers)
        assert rows(index.entries.read(spark)) == rows(fresh)
    after = files(index.store, "search_entries")
    assert any(after.get(f) == before[f] for f in before)
    # Entries written, documents not: the next run ends the work.
    index.entries.replace(spark, search_index.album_index(changed), search_index.album_index(albums))
    index.refresh(spark, albums, performers)
    assert found() == ["t0", "t1", "t2", "t3"]
    assert index.find_albums(spark, "Ensemble", "Official", (1993, 1990)).count() == 0


def most_files_per(df, *columns):
    counted = df.groupBy(*columns).agg(F.count_distinct(F.col("_metadata.file_path")).alias("files"))
    return counted.agg(F.max("files")).first()[0]


def test_a_slice_lies_in_two_files_at_most(spark, sf001, tmp_path):
    store = TableStore(str(tmp_path))
    # Without coalescing, every directory is dealt over several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):  # the first write, then an upsert
            maintenance.run_albums_by_country(spark, sf001, store)
            weather.run_load_weather(spark, sf001, store)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    albums = spark.read.parquet(store.path("albums_by_country"))
    assert most_files_per(albums, "country_key", "year") <= 2
    readings = spark.read.parquet(store.path("raw_weather_data"))
    assert most_files_per(readings, "weather_station", "year", "month") <= 2
    assert readings.select(F.col("_metadata.file_path")).distinct().count() >= 36
    maintenance.run_albums_for_country_year(spark, sf001, store).collect()
    before = files(store.child("sliced"), "albums_by_country")
    maintenance.run_albums_for_country_year(spark, sf001, store, "Nowhere", 1999).collect()
    assert files(store.child("sliced"), "albums_by_country") == before


def test_rows_survive_an_upsert_that_cannot_write(spark, tmp_path, monkeypatch):
    store, schema = TableStore(str(tmp_path)), T.StructType.fromDDL("id int, value string")
    store.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], schema), "things")

    def fail(*_, **__):
        raise OSError("no room")

    monkeypatch.setattr(TableStore, "_write", fail)
    with pytest.raises(OSError) as stopped:
        store.upsert(spark, spark.createDataFrame([(2, "c")], schema), "things", ["id"], schema)
    left = spark.read.parquet(stopped.value.__notes__[0].split()[-1])
    assert sorted(map(tuple, left.collect())) == [(1, "a"), (2, "c")]
