"""Spelling, quarantine, style-pair and rain reports on small tables with hand-written results."""

from keyloom import schemas
from keyloom.plans import maintenance, music, weather
from keyloom.sources.store import TableStore
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_country_spelling_report(spark):
    # Made-up countries for the test.
    countries = spark.createDataFrame([("Peru",), (" Peru",), ("Chad",), ("  ",)], "name string")
    performers = spark.createDataFrame([("PERU",), ("PERU",), (" Peru",), ("Peru",), (None,), (" ",)], "country string")
    albums = spark.createDataFrame([("chad\t",), ("Pérou",), ("Chad",)], "country string")
    assert _rows(maintenance.country_spelling_report(performers, albums, countries)) == [
        ("album", "chad\t", "Chad", 1), ("performer", " Peru", "Peru", 1), ("performer", "PERU", "Peru", 2)]


def test_quarantine_report(spark):
    # Made-up albums for the test; the later line of a title counts.
    schema = "line_no long, title string, country string, year int"
    delivery = spark.createDataFrame(
        [(1, "a", None, 1990), (2, "a", "Peru", None), (3, "b", None, None), (3, "b", None, None), (4, "c", "", 0)],
        schema)
    assert _rows(maintenance.quarantine_report(delivery)) == [(4, "null country", 1), (4, "null year", 2)]
    assert _rows(maintenance.quarantine_report(delivery.limit(0))) == []


def test_quarantine_reports_of_earlier_deliveries_stay(spark, scratch):
    store = TableStore(f"{scratch}/quarantine-reports")
    runs = [_rows(maintenance.run_quarantine_report(spark, data_dir(d), store)) for d in ("sf0.001", "odd", "odd")]
    stored = _rows(store.read(spark, "quarantine_report", schemas.QUARANTINE_REPORT))
    assert stored == sorted({*runs[0], *runs[1]})


def test_style_pairs(spark):
    performers = spark.createDataFrame(
        [(["Rock", "Jazz", "Rock"],), (["Jazz", None, "Rock"],), (["Jazz"],), (None,), (["rock", "Jazz"],)],
        "styles array<string>")
    assert _rows(music.style_pairs(performers)) == [("Jazz", "Rock", 2, 0.5), ("Jazz", "rock", 1, 0.25)]


def test_station_yearly_rain(spark):
    schema = "weather_station string, year int, month int, day int, hour int, one_hour_precip float"
    readings = spark.createDataFrame(
        [("s", 2012, 12, 31, 23, 4.0), ("s", 2013, 1, 1, 22, 2.0), ("s", 2013, 1, 1, 23, 1.0),
         ("s", 2013, 2, 30, 1, 50.0), ("s", 2014, 5, 1, 0, None)], schema)
    assert _rows(weather.station_yearly_rain(readings)) == [
        ("s", 2012, 4.0, 1, 4.0, "2012-12-31 23:00:00"), ("s", 2013, 3.0, 2, 6.0, "2013-01-01 22:00:00"),
        ("s", 2014, None, 0, None, None)]
