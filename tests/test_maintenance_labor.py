"""Maintenance and labor jobs against their expected-result SQL, plus their laws."""

import pytest
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.operators.upsert import partial_upsert
from keyloom.plans import labor, maintenance, music
from keyloom.sources.store import TableStore
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (maintenance, "run_clean_performers", "CLEANED_PERFORMERS_DUCKDB_SQL"),
    (maintenance, "run_distinct_death_dates", "DISTINCT_DEATH_DATES_DUCKDB_SQL"),
    (maintenance, "run_cleaning_changes", "CLEANING_CHANGES_DUCKDB_SQL"),
    (maintenance, "run_date_shapes", "DATE_SHAPES_DUCKDB_SQL"),
    (maintenance, "run_albums_by_decade_and_country_cleaned",
     "ALBUMS_BY_DECADE_AND_COUNTRY_CLEANED_DUCKDB_SQL"),
    (maintenance, "run_albums_by_country", "ALBUMS_BY_COUNTRY_DUCKDB_SQL"),
    (maintenance, "run_albums_for_country_year", "ALBUMS_FOR_COUNTRY_YEAR_DUCKDB_SQL"),
    (maintenance, "run_migrate_table", "MIGRATE_TABLE_DUCKDB_SQL"),
    (labor, "run_load_unemployment", "LOAD_UNEMPLOYMENT_DUCKDB_SQL"),
    (labor, "run_unemployment_rates", "UNEMPLOYMENT_RATES_DUCKDB_SQL"),
    (labor, "run_unemployment_records", "UNEMPLOYMENT_RECORDS_DUCKDB_SQL"),
    (labor, "run_high_unemployment_years", "HIGH_UNEMPLOYMENT_YEARS_DUCKDB_SQL"),
]


@pytest.mark.parametrize("module,runner,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, module, runner, sql, folder):
    path = data_dir(folder)
    df = getattr(module, runner)(spark, path)
    assert_matches_sql(df, path, getattr(module, sql))


def test_cleaning_is_idempotent_and_equals_its_patch(spark, sf001):
    loaded = music.loaded_performers(spark, sf001)
    once = maintenance.clean_performers(loaded)
    twice = maintenance.clean_performers(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    patched = partial_upsert(loaded, maintenance.cleaning_patch(loaded), ["name"],
                             list(maintenance.CLEANED_COLUMNS))
    assert patched.exceptAll(once).count() == 0 and once.exceptAll(patched).count() == 0
    assert once.count() == loaded.count()


def test_albums_by_country_keeps_empty_country_and_quarantine_law(spark, odd, scratch):
    store = TableStore(root=f"{scratch}/albums_by_country_law")
    albums = music.loaded_albums(spark, odd)
    quarantine = maintenance.write_albums_by_country(spark, albums, store)
    table = maintenance.read_albums_by_country(spark, store)
    assert table.union(quarantine).exceptAll(albums).count() == 0
    assert albums.exceptAll(table.union(quarantine)).count() == 0
    # an empty-string country reads back as '' (not null)
    if albums.where(F.col("country") == "").where(F.col("year").isNotNull()).count():
        assert table.where(F.col("country") == "").count() > 0
    # rerunning the upsert leaves the table unchanged
    before = sorted(map(tuple, table.collect()), key=str)
    maintenance.write_albums_by_country(spark, albums, store)
    again = maintenance.read_albums_by_country(spark, store)
    assert sorted(map(tuple, again.collect()), key=str) == before


def test_country_year_read_prunes_partitions(spark, sf001, scratch):
    store = TableStore(root=f"{scratch}/albums_by_country_prune")
    maintenance.write_albums_by_country(spark, music.loaded_albums(spark, sf001), store)
    df = maintenance.albums_for_country_year(spark, store, "Raonia", 2014)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country_key" in plan
    assert "PushedFilters: [IsNotNull(year), IsNotNull(country), EqualTo(year,2014)" in plan
    assert df.count() > 0


def test_migration_refuses_its_own_source(spark, sf001, scratch):
    store = TableStore(root=f"{scratch}/migrate_self")
    music.run_load_albums(spark, sf001, store)
    with pytest.raises(ValueError):
        maintenance.migrate_table(spark, store, store, "albums", ["title"], schemas.ALBUMS)


def test_migration_upserts_into_existing_target(spark, scratch):
    # Made-up rows for the test.
    source = TableStore(root=f"{scratch}/migrate_src")
    target = TableStore(root=f"{scratch}/migrate_dst")
    rows = [("P1", "A", 1990, "X", "high", "Official"), ("P2", "B", 2000, "Y", None, None)]
    source.overwrite(spark.createDataFrame(rows, schemas.ALBUMS), "albums")
    target.overwrite(spark.createDataFrame(
        [("old", "A", 1, "Z", None, None), ("keep", "C", 2, "Z", None, None)], schemas.ALBUMS),
        "albums")
    out = maintenance.migrate_table(spark, source, target, "albums", ["title"], schemas.ALBUMS)
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted(rows + [("keep", "C", 2, "Z", None, None)])
    again = maintenance.migrate_table(spark, source, target, "albums", ["title"], schemas.ALBUMS)
    assert sorted(tuple(r) for r in again.collect()) == got


def test_load_unemployment_fails_on_malformed_lines(spark):
    # Made-up CSV lines for the test.
    good = "1950,1,2,3.5,4,5.5,6,7,8,9.5,10,"
    for bad in ["1951,1,2,3.5", "1951,x,2,3.5,4,5.5,6,7,8,9.5,10,"]:
        lines = spark.createDataFrame([(1, "header"), (2, good), (3, bad)], schemas.LABOR_LINES)
        with pytest.raises(Exception):
            labor.load_unemployment(lines).collect()


def test_load_unemployment_later_line_wins(spark):
    # Made-up CSV lines for the test.
    lines = spark.createDataFrame(
        [(1, "h"), (2, "1950,1,2,3.5,4,5.5,6,7,8,9.5,10,1"), (3, "1950,1,2,3.5,4,5.5,6,7,8,8.0,10,")],
        schemas.LABOR_LINES,
    )
    rows = labor.load_unemployment(lines).collect()
    assert len(rows) == 1 and rows[0].unemployed_percentage_to_labor == 8.0
    assert rows[0].footnotes == ""
    assert labor.high_unemployment_years(labor.load_unemployment(lines)).count() == 0


def test_footnotes_kept_on_request(spark, scratch):
    import os

    # Made-up CSV lines for the test.
    rows = [(1, "h"), (2, "1950,1,2,3.5,4,5.5,6,7,8,9.5,10,1"), (3, "1951,1,2,3.5,4,5.5,6,7,8,9.5,10,")]
    lines = spark.createDataFrame(rows, schemas.LABOR_LINES)
    notes = {r.year: r.footnotes for r in labor.load_unemployment(lines, keep_footnotes=True).collect()}
    assert notes == {1950: "1", 1951: ""}
    path = os.path.join(scratch, "labor_csv")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "labor.csv"), "w") as f:
        f.write("\n".join(line for _, line in rows) + "\n")
    from_csv = {r.year: r.footnotes for r in labor.load_unemployment_csv(spark, path, keep_footnotes=True).collect()}
    assert from_csv == {1950: "1", 1951: ""}
    assert {r.footnotes for r in labor.load_unemployment_csv(spark, path).collect()} == {""}
