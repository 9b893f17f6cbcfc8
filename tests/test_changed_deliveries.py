"""Reports follow their deliveries, and bad CSV lines fail the job."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from keyloom.plans import labor, maintenance, messages, music, weather
from keyloom.sources.store import TableStore
from tests.conftest import assert_matches_sql, data_dir


def test_new_rows_show_in_the_next_read(spark, sf0001, tmp_path):
    folder = str(tmp_path / "delivery")
    os.makedirs(folder)
    for name in ("albums", "readings", "sky_codes"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    store = TableStore(str(tmp_path / "store"))
    read = [lambda: maintenance.run_albums_for_country_year(spark, folder, store, "Nowhere", 1999),
            lambda: weather.run_station_readings_range(spark, folder, "new:1", (2013, 1, 1, 0), (2013, 1, 2, 0))]
    assert [r().count() for r in read] == [0, 0]
    for name, values in (
        ("albums", {"title": F.lit("New"), "country": F.lit("Nowhere"), "year": F.lit(1999)}),
        ("readings", {"weather_station": F.lit("new:1"), "year": F.lit(2013), "month": F.lit(1),
                      "day": F.lit(1), "hour": F.lit(5)})):
        old = spark.read.parquet(f"{sf0001}/{name}.parquet")
        old.union(old.limit(1).withColumns(values)).write.parquet(f"{folder}/new-{name}")
        os.remove(f"{folder}/{name}.parquet")
        os.rename(f"{folder}/new-{name}", f"{folder}/{name}.parquet")
    assert [r().count() for r in read] == [1, 1]


@pytest.mark.parametrize("footnotes", [False, True])
def test_short_csv_line_fails(spark, tmp_path, footnotes):
    # A deliberately broken line, made up for the test.
    (tmp_path / "labor.csv").write_text("year,a,b,c,d,e,f,g,h,i,j,notes\n1951,1,2,3.5\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        labor.load_unemployment_csv(spark, str(tmp_path), footnotes).collect()


def test_labor_reports_run_side_by_side(spark, sf0001):
    jobs = [labor.run_load_unemployment, labor.run_unemployment_rates, labor.run_unemployment_records,
            labor.run_high_unemployment_years] * 2
    jobs.remove(labor.run_load_unemployment)  # one writer
    with ThreadPoolExecutor(7) as pool:
        counts = list(pool.map(lambda job: len(job(spark, sf0001).collect()), jobs))
    assert min(counts) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_reports_match_sql(spark, folder):
    path = data_dir(folder)
    assert_matches_sql(music.run_styles_below_top_ten(spark, path), path, music.STYLES_BELOW_TOP_TEN_DUCKDB_SQL)
    assert_matches_sql(messages.run_keyword_counts_by_hour_of_day(spark, path), path,
                       messages.KEYWORD_COUNTS_BY_HOUR_OF_DAY_DUCKDB_SQL)
