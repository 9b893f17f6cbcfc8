"""Jobs stay exact when one key holds a third of all rows."""

import os
import shutil

import duckdb
import pytest

from keyloom.plans import music
from tests.conftest import DATA_TABLES, assert_matches_sql, data_dir


@pytest.fixture(scope="module")
def skewed(scratch):
    """sf0.01 plus made-up album lines: a third of all rows credit one performer,
    and one title is delivered on thousands of lines."""
    src, out = data_dir("sf0.01"), os.path.join(scratch, "skewed")
    os.makedirs(out, exist_ok=True)
    for t in DATA_TABLES:
        if t != "albums":
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    con = duckdb.connect()
    con.execute(f"""
        COPY (
          SELECT * FROM read_parquet('{src}/albums.parquet')
          UNION ALL
          SELECT 'Various Performers', 'Hot title ' || i, 1950 + CAST(i % 60 AS INTEGER), 'Raonia',
                 'normal', 'Official', 10000000 + i
          FROM range(12000) t(i)
          UNION ALL
          SELECT 'Various Performers', 'Greatest Hits', 1990 + CAST(i % 3 AS INTEGER), NULL, NULL,
                 'Official', 20000000 + i
          FROM range(3000) t(i)
        ) TO '{out}/albums.parquet' (FORMAT parquet)""")
    return out


@pytest.mark.parametrize("runner,sql", [
    ("run_load_albums", "LOAD_ALBUMS_DUCKDB_SQL"),
    ("run_albums_by_decade_and_country", "ALBUMS_BY_DECADE_AND_COUNTRY_DUCKDB_SQL"),
    ("run_albums_by_style_and_decade", "ALBUMS_BY_STYLE_AND_DECADE_DUCKDB_SQL"),
    ("run_albums_per_performer", "ALBUMS_PER_PERFORMER_DUCKDB_SQL"),
    ("run_top_performers_by_albums", "TOP_PERFORMERS_BY_ALBUMS_DUCKDB_SQL"),
    ("run_orphan_albums", "ORPHAN_ALBUMS_DUCKDB_SQL"),
    ("run_album_title_collisions", "ALBUM_TITLE_COLLISIONS_DUCKDB_SQL"),
])
def test_hot_keys_stay_exact(spark, skewed, runner, sql):
    df = getattr(music, runner)(spark, skewed)
    assert_matches_sql(df, skewed, getattr(music, sql))


def test_hot_share_is_planted(skewed):
    con = duckdb.connect()
    share = con.execute(f"""SELECT avg(CASE WHEN performer = 'Various Performers' THEN 1 ELSE 0 END)
                            FROM read_parquet('{skewed}/albums.parquet')""").fetchall()[0][0]
    assert share > 1 / 3
