"""On a cluster whose machines share a mounted warehouse folder, jobs keep their tables there."""

import datetime

import pytest

from keyloom import schemas
from keyloom.__main__ import jobs

# Job and how many rows it returns.
JOBS = [
    ("album_history", 3),
    ("albums_by_country", 2),
    ("albums_by_decade_and_country_sql", 0),
    ("albums_by_decade_and_country", 2),
    ("clean_performers", 2),
    ("albums_for_country_year", 0),
    ("stream_keyword_counts_dedup", 1),
    ("stream_keyword_counts_event_time", 1),
    ("load_albums", 2),
    ("load_countries", 2),
    ("load_music", 3),
    ("load_unemployment", 1),
    ("load_weather", 1),
    ("load_performers", 2),
    ("load_weather_dimensions", 1),
    ("migrate_table", 2),
    ("normalise_countries", 2),
    ("performer_careers", 2),
    ("performers_by_style", 3),
    ("repair_album_credits", 0),
    ("roll_up_keyword_counters", 1),
]


def write_delivery(spark, folder):
    """One small delivery of every table, made up for the test."""
    at = datetime.datetime(2020, 1, 1, 12)
    rows = {
        "performers": [("Ann", "Peru", None, "Person", "1950", None, ["Rock", "Jazz"], 1),
                       ("Ben", "peru ", None, "Group", None, None, ["Rock"], 2)],
        "albums": [("Ann", "One", 1990, "Peru", "high", None, 1), ("Ann", "One", 1991, "Peru", "high", None, 2),
                   ("Ben", "Two", 2001, "Chad", "low", None, 3)],
        "countries": [("Peru",), ("Chad",)],
        "weather_stations": [("1:1", "Lima", "PE", None, None, 1.0, 2.0, 3.0, 1)],
        "readings": [("1:1", 2012, 3, 4, 5, 20.0, 1.0, 1000.0, 90.0, 1.0, 2.0, 0.0, 0.0, 1)],
        "sky_codes": [(2, "clear")],
        "labor_lines": [(1, "year,a,b,c,d,e,f,g,h,i,j,notes"), (2, "1951,1,2,3.5,4,5.5,6,7,8,9.5,10,")],
        "messages": [(1, at, at, "love"), (1, at, at, "love")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.DELIVERIES[name][0]).coalesce(
            1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    return write_delivery(spark, tmp_path_factory.mktemp("delivery"))


@pytest.mark.parametrize("job,rows", JOBS)
def test_job_runs_with_a_mounted_warehouse(spark, delivery, monkeypatch, job, rows):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    root = spark.conf.get("keyloom.store.root")
    spark.conf.unset("keyloom.store.root")
    try:
        with pytest.warns(UserWarning, match="must share the warehouse"):
            assert jobs()[job](spark, delivery).count() == rows
    finally:
        spark.conf.set("keyloom.store.root", root)
