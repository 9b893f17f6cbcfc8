"""Weather jobs against their expected-result SQL, plus layout and sketch checks."""

import math

import pytest
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.plans import weather
from keyloom.sources.store import TableStore
from tests.conftest import assert_matches_sql, data_dir, duck

CASES = [
    ("run_load_weather_dimensions", "LOAD_WEATHER_DIMENSIONS_DUCKDB_SQL"),
    ("run_load_weather", "LOAD_WEATHER_DUCKDB_SQL"),
    ("run_monthly_weather_means", "MONTHLY_WEATHER_MEANS_DUCKDB_SQL"),
    ("run_daily_weather_means", "DAILY_WEATHER_MEANS_DUCKDB_SQL"),
    ("run_monthly_weather_means_by_country", "MONTHLY_WEATHER_MEANS_BY_COUNTRY_DUCKDB_SQL"),
    ("run_station_monthly_means", "STATION_MONTHLY_MEANS_DUCKDB_SQL"),
    ("run_station_monthly_extremes", "STATION_MONTHLY_EXTREMES_DUCKDB_SQL"),
    ("run_latest_readings_per_station", "LATEST_READINGS_PER_STATION_DUCKDB_SQL"),
    ("run_readings_by_sky_condition", "READINGS_BY_SKY_CONDITION_DUCKDB_SQL"),
    ("run_station_code_anomalies", "STATION_CODE_ANOMALIES_DUCKDB_SQL"),
    ("run_station_daily_coverage", "STATION_DAILY_COVERAGE_DUCKDB_SQL"),
    ("run_orphan_readings", "ORPHAN_READINGS_DUCKDB_SQL"),
    ("run_reading_key_conflicts", "READING_KEY_CONFLICTS_DUCKDB_SQL"),
    ("run_station_gap_report", "STATION_GAP_REPORT_DUCKDB_SQL"),
    ("run_station_readings_range", "STATION_READINGS_RANGE_DUCKDB_SQL"),
]


@pytest.mark.parametrize("runner,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, runner, sql, folder):
    path = data_dir(folder)
    df = getattr(weather, runner)(spark, path)
    assert_matches_sql(df, path, getattr(weather, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_quantiles_are_group_values_within_rank_tolerance(spark, folder):
    path = data_dir(folder)
    got = {(r.country_code, r.year_month): (r.median_temperature, r.p90_temperature)
           for r in weather.run_approx_monthly_temperature_quantiles(spark, path).collect()}
    con = duck(path)
    groups = con.execute(f"""
        SELECT s.country_code, printf('%d-%02d', r.year, r.month),
               list(CAST(r.temperature AS DOUBLE) ORDER BY r.temperature) FILTER (WHERE r.temperature IS NOT NULL)
        FROM ({weather.LOADED_READINGS_DUCKDB_SQL}) r
        JOIN ({weather.LOADED_STATIONS_DUCKDB_SQL}) s ON r.weather_station = s.id
        WHERE s.country_code IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert set(got) == {(c, ym) for c, ym, _ in groups}
    for c, ym, values in groups:
        values = values or []
        med, p90 = got[(c, ym)]
        if not values:
            assert med is None and p90 is None
            continue
        n = len(values)
        for q, v in ((0.5, med), (0.9, p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (c, ym, q, v)
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_monthly_law_fr_rows_equal_country_report(spark, sf001):
    by_country = weather.run_monthly_weather_means_by_country(spark, sf001).where(
        (F.col("country_code") == "FR") & F.substring("year_month", 6, 2).cast("int").between(3, 6)
    ).select("year_month", "temperature", "pressure")
    single = weather.run_monthly_weather_means(spark, sf001)
    a = sorted((r[0], round(r[1] or 0, 6), round(r[2] or 0, 6)) for r in by_country.collect())
    b = sorted((r[0], round(r[1] or 0, 6), round(r[2] or 0, 6)) for r in single.collect())
    assert a == b and len(a) > 0


def test_load_weather_upserts_without_emptying(spark, scratch, sf0001):
    store = TableStore(root=f"{scratch}/weather_upsert")
    # Made-up reading for a key absent from the delivery; it must survive the load.
    extra = spark.createDataFrame(
        [("999999:00000", 2012, 1, 1, 0, 1.0, None, None, 10, None, 11, None, None, None)],
        schemas.RAW_WEATHER_DATA)
    store.upsert(spark, extra, "raw_weather_data", weather.READING_KEY, schemas.RAW_WEATHER_DATA,
                 weather.READINGS_LAYOUT)
    out = weather.run_load_weather(spark, sf0001, store)
    assert out.where(F.col("weather_station") == "999999:00000").count() == 1
    assert out.count() == weather.loaded_weather(spark, sf0001).count() + 1


def test_truncation_toward_zero(spark):
    df = spark.createDataFrame([(290.0,), (2.7,), (-1.9,), (None,)], "x FLOAT")
    from keyloom.functions.labels import truncate_to_int
    assert [r[0] for r in df.select(truncate_to_int("x")).collect()] == [290, 2, -1, None]


def test_station_range_read_filters_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = weather.run_station_readings_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line and "weather_station" in line)
    assert "EqualTo(weather_station,010000:99999)" in pushed
    assert "GreaterThanOrEqual(year,2013)" in pushed
