"""Music jobs against their expected-result SQL, plus the laws each job promises."""

import pytest

from keyloom.plans import music
from tests.conftest import assert_matches_sql

CASES = [
    ("run_load_performers", "LOAD_PERFORMERS_DUCKDB_SQL"),
    ("run_load_albums", "LOAD_ALBUMS_DUCKDB_SQL"),
    ("run_load_countries", "LOAD_COUNTRIES_DUCKDB_SQL"),
    ("run_load_music", "LOAD_MUSIC_DUCKDB_SQL"),
    ("run_performers_by_style", "PERFORMERS_BY_STYLE_DUCKDB_SQL"),
    ("run_style_distribution", "STYLE_DISTRIBUTION_DUCKDB_SQL"),
    ("run_top_styles_with_others", "TOP_STYLES_WITH_OTHERS_DUCKDB_SQL"),
    ("run_style_rank_within_type", "STYLE_RANK_WITHIN_TYPE_DUCKDB_SQL"),
    ("run_albums_by_decade_and_country", "ALBUMS_BY_DECADE_AND_COUNTRY_DUCKDB_SQL"),
    ("run_albums_by_decade_and_country_sql", "ALBUMS_BY_DECADE_AND_COUNTRY_SQL_DUCKDB_SQL"),
    ("run_albums_by_decade_and_album_country", "ALBUMS_BY_DECADE_AND_ALBUM_COUNTRY_DUCKDB_SQL"),
    ("run_albums_by_style_and_decade", "ALBUMS_BY_STYLE_AND_DECADE_DUCKDB_SQL"),
    ("run_albums_per_performer", "ALBUMS_PER_PERFORMER_DUCKDB_SQL"),
    ("run_top_performers_by_albums", "TOP_PERFORMERS_BY_ALBUMS_DUCKDB_SQL"),
    ("run_orphan_albums", "ORPHAN_ALBUMS_DUCKDB_SQL"),
    ("run_album_title_collisions", "ALBUM_TITLE_COLLISIONS_DUCKDB_SQL"),
    ("run_performer_name_conflicts", "PERFORMER_NAME_CONFLICTS_DUCKDB_SQL"),
    ("run_performers_per_style", "PERFORMERS_PER_STYLE_DUCKDB_SQL"),
    ("run_unlisted_performer_countries", "UNLISTED_PERFORMER_COUNTRIES_DUCKDB_SQL"),
]


@pytest.mark.parametrize("runner,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, runner, sql, folder):
    from tests.conftest import data_dir

    path = data_dir(folder)
    df = getattr(music, runner)(spark, path)
    assert_matches_sql(df, path, getattr(music, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sql_variant_is_the_count_above_its_threshold(spark, folder):
    from tests.conftest import data_dir

    path = data_dir(folder)
    a = music.loaded_albums(spark, path, ["performer", "year"])
    p = music.loaded_performers(spark, path, ["country"])
    full = music.albums_by_decade_and_country(a, p).where("album_count > 250")
    sql = music.albums_by_decade_and_country_sql(a, p)
    assert sql.exceptAll(full).count() == 0 and full.exceptAll(sql).count() == 0
    assert sql.count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_styles_conserve_each_types_total(spark, folder):
    from tests.conftest import data_dir

    dist = music.style_distribution(music.loaded_performers(spark, data_dir(folder), ["type", "styles"]))
    top = music.top_styles_with_others(dist)
    want = {r[0]: r[1] for r in dist.where("style <> 'Unknown'").groupBy("type").sum("count").collect()}
    got = {r[0]: r[1] for r in top.groupBy("type").sum("count").collect()}
    assert got == {t: want.get(t, 0) for t in ("artist", "group")}
