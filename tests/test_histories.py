"""Careers, album history, ranked search, trends and complete series."""

import pytest

from keyloom import schemas
from keyloom.plans import careers, history, messages, music, search, weather
from keyloom.sources.buckets import BucketedTable
from keyloom.sources.store import TableStore
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (careers.run_performer_careers, careers.PERFORMER_CAREERS_DUCKDB_SQL),
    (history.run_album_history, history.ALBUM_HISTORY_DUCKDB_SQL),
    (search.run_search_albums_ranked, search.SEARCH_ALBUMS_RANKED_DUCKDB_SQL),
    (messages.run_trending_words, messages.TRENDING_WORDS_DUCKDB_SQL),
    (weather.run_hourly_temperature_series, weather.HOURLY_TEMPERATURE_SERIES_DUCKDB_SQL)])
def test_matches_expected_sql(spark, run, sql, folder):
    path = data_dir(folder)
    assert_matches_sql(run(spark, path), path, sql)


def test_stored_sides_are_joined_without_a_shuffle(spark, tmp_path):
    store = TableStore(str(tmp_path))
    years = BucketedTable(store, "years", careers.ALBUM_YEARS, "performer", buckets=4)
    births = BucketedTable(store, "births", careers.BIRTHS, "performer", buckets=4)
    years.fill(spark.createDataFrame([("a", 1990, 2), ("a", 2000, 1), ("b", 1950, 1)], careers.ALBUM_YEARS))
    births.fill(spark.createDataFrame([("a", "1970-02"), ("b", "circa 1930"), ("c", None)], careers.BIRTHS))
    # A session that doesn't know the tables yet.
    for table in (years, births):
        spark.sql(f"DROP TABLE `{table.catalog_name}`")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = careers.performer_careers(years.read(spark), births.read(spark))
        assert sorted(map(tuple, got.collect())) == [("a", 3, 1990, 2000, 10, 20), ("b", 1, 1950, 1950, 0, None)]
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_history_grows_with_later_deliveries(spark, sf0001, tmp_path):
    lines = music.deliveries.albums(spark, sf0001)
    middle = lines.selectExpr("percentile(line_no, 0.5)").first()[0]
    table = history.stored_history(TableStore(str(tmp_path)))
    for part in (lines.where(lines.line_no <= middle), lines.where(lines.line_no > middle), lines):
        history.extend_history(spark, table, part)
    assert_matches_sql(table.read(spark), sf0001, history.ALBUM_HISTORY_DUCKDB_SQL)
    current = table.read(spark).where("valid_to is null").select(*schemas.ALBUMS.names)
    assert current.exceptAll(music.loaded_albums(spark, sf0001)).count() == 0


def test_ranked_search_without_hits(spark):
    albums = spark.createDataFrame([(None, "..", None), ("p", "Other", 1990)], "performer string, title string, year int")
    assert search.search_albums_ranked(albums, "Early").count() == 0
    got = search.search_albums_ranked(albums, "Other Early").collect()
    assert [(r["rank"], r.title) for r in got] == [(1, "Other")]
