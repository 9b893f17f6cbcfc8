"""Search jobs against their expected-result SQL and small hand-built cases."""

import pytest

from keyloom import schemas
from keyloom.plans import search
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    ("run_search_term_index", "SEARCH_TERM_INDEX_DUCKDB_SQL"),
    ("run_search_albums_by_term", "SEARCH_ALBUMS_BY_TERM_DUCKDB_SQL"),
    ("run_search_performers_by_style", "SEARCH_PERFORMERS_BY_STYLE_DUCKDB_SQL"),
    ("run_search_albums_year_range", "SEARCH_ALBUMS_YEAR_RANGE_DUCKDB_SQL"),
    ("run_search_fielded", "SEARCH_FIELDED_DUCKDB_SQL"),
]


@pytest.mark.parametrize("runner,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, runner, sql, folder):
    path = data_dir(folder)
    df = getattr(search, runner)(spark, path)
    assert_matches_sql(df, path, getattr(search, sql))


def test_terms_are_whole_and_case_sensitive(spark):
    # Made-up albums for the test.
    albums = spark.createDataFrame(
        [("a", "Live at Home", 1990, "X", None, None), ("b", "Lively", 1991, "X", None, None),
         ("c", "live wire", 1992, "X", None, None), ("d", "Live/Live", 1993, "X", None, None),
         (None, "Untitled", None, "", None, None)],
        schemas.ALBUMS,
    )
    got = sorted(r.title for r in search.search_albums_by_term(albums, "Live").collect())
    assert got == ["Live at Home", "Live/Live"]
    index = search.album_index(albums)
    assert index.where("field = 'title' AND doc_key = 'Live/Live'").count() == 1
    # null performer, null year and an empty country give no terms
    assert index.where("doc_key = 'Untitled'").collect()[0].field == "title"
    assert index.where("doc_key = 'Untitled'").count() == 1


def test_style_search(spark):
    # Made-up performers for the test.
    performers = spark.createDataFrame(
        [("p1", None, None, "Person", None, None, ["Free Jazz"]),
         ("p2", None, None, "Group", None, None, ["jazz", None]),
         ("p3", None, None, None, None, None, None),
         ("p4", None, None, None, None, None, [])],
        schemas.PERFORMERS,
    )
    got = [r.name for r in search.search_performers_by_style(performers, "Jazz").collect()]
    assert got == ["p1"]
