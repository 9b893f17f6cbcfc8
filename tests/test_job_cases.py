"""Jobs on small hand-built tables that plant the awkward cases."""

import pytest

from keyloom import schemas
from keyloom.plans import music, weather
from tests.conftest import data_dir, duck


def _performers(spark, rows):
    return spark.createDataFrame(rows, schemas.PERFORMERS)


def _albums(spark, rows):
    return spark.createDataFrame(rows, schemas.ALBUMS)


def test_styles_repeated_null_and_dropped_types(spark):
    # Made-up performers for the test.
    p = _performers(spark, [
        ("A", "X", None, "Person", None, None, ["Rock", "Rock"]),
        ("B", "X", None, "Group", None, None, None),
        ("C", "X", None, "Group", None, None, []),
        ("D", "X", None, "Orchestra", None, None, ["Jazz"]),
        ("E", "X", None, "person", None, None, ["Jazz"]),
        ("F", "X", None, None, None, None, ["Jazz"]),
    ])
    assert sorted(tuple(r) for r in music.performers_by_style(p).collect()) == [
        ("Jazz", "D"), ("Jazz", "E"), ("Jazz", "F"), ("Rock", "A")]
    assert [tuple(r) for r in music.style_distribution(p).collect()] == [("artist", "Rock", 2)]


def test_top_styles_tie_across_tenth_place_and_empty_type(spark):
    rows = [("group", f"s{i:02d}", 100 - i) for i in range(9)] + [("group", "tie_a", 5), ("group", "tie_b", 5),
                                                                     ("group", "Unknown", 999)]
    dist = spark.createDataFrame(rows, schemas.STYLE_COUNTS)
    got = sorted(tuple(r) for r in music.top_styles_with_others(dist).collect())
    assert ("group", 10, "tie_a", 5) in got
    assert ("group", 11, "Others", 5) in got
    assert ("artist", 11, "Others", 0) in got
    assert len(got) == 12
    few = spark.createDataFrame([("group", "a", 3), ("group", "b", 2), ("group", "c", 1)], schemas.STYLE_COUNTS)
    got = sorted(tuple(r) for r in music.top_styles_with_others(few).collect())
    assert got == [("artist", 11, "Others", 0), ("group", 1, "a", 3), ("group", 2, "b", 2),
                   ("group", 3, "c", 1), ("group", 11, "Others", 0)]


def test_decade_country_rules_and_sql_threshold(spark):
    # Made-up performers and albums for the test.
    p = _performers(spark, [
        ("A", "", None, "Person", None, None, None), ("B", None, None, "Person", None, None, None),
        ("C", "Unknown", None, "Person", None, None, None), ("D", "Z", None, "Person", None, None, None),
        ("E", "Y", None, "Person", None, None, None),
    ])
    albums = [("A", "t1", 1900, None, None, None), ("A", "t2", 1899, None, None, None),
              ("A", "t3", None, None, None, None), ("B", "t4", 1950, None, None, None),
              ("C", "t5", 1950, None, None, None), ("nobody", "t6", 1950, None, None, None)]
    albums += [("D", f"d{i}", 1995, None, None, None) for i in range(250)]
    albums += [("E", f"e{i}", 2001, None, None, None) for i in range(251)]
    a = _albums(spark, albums)
    got = sorted(tuple(r) for r in music.albums_by_decade_and_country(a, p).collect())
    assert got == [("1900-1910", "", 1), ("1990-2000", "Z", 250), ("2000-2010", "Y", 251)]
    assert [tuple(r) for r in music.albums_by_decade_and_country_sql(a, p).collect()] == [
        ("2000-2010", "Y", 251)]


def test_orphans_are_exact(spark):
    p = _performers(spark, [("Ann", None, None, None, None, None, None)])
    a = _albums(spark, [("Ann", "1", None, None, None, None), ("ann", "2", None, None, None, None),
                        ("Ann ", "3", None, None, None, None), (None, "4", None, None, None, None)])
    assert sorted(r.title for r in music.orphan_albums(a, p).collect()) == ["2", "3", "4"]


def test_sky_labels_and_pooled_means(spark):
    # Made-up readings for the test.
    rows = [
        ("s1", 2013, 3, 1, 0, 10.0, None, None, 1.0, None, 1.0, None, None, 1),
        ("s1", 2013, 3, 1, 1, 10.0, None, None, 2.7, None, 11.0, None, None, 2),
        ("s2", 2013, 3, 1, 0, 40.0, None, None, -1.9, None, None, None, None, 3),
        ("s1", 2013, 2, 1, 0, 99.0, None, None, None, None, None, None, None, 4),
        ("s1", 2013, 7, 1, 0, 99.0, None, None, None, None, None, None, None, 5),
        ("s1", 2014, 6, 1, 0, 5.0, None, 1000.0, None, None, None, None, None, 6),
        ("s1", 2014, 6, 1, 0, 7.0, None, 1001.0, None, None, None, None, None, 7),
    ]
    readings = spark.createDataFrame(rows, schemas.READINGS_DELIVERY)
    sky = spark.createDataFrame([(1, "one")], schemas.SKY_CONDITION_LOOKUP)
    loaded = weather.load_readings(readings, sky)
    codes = sorted(((r.sky_condition, r.sky_condition_text, r.wind_direction) for r in loaded.collect()
                    if r.month == 3), key=str)
    assert codes == sorted([(None, None, -1), (1, "one", 1), (11, None, 2)], key=str)
    stations = spark.createDataFrame([("s1", None, "FR", None, None, None, None, None),
                                      ("s2", None, "FR", None, None, None, None, None)],
                                     schemas.WEATHER_STATION)
    means = [tuple(r) for r in weather.monthly_weather_means(weather.latest_readings(readings), stations).collect()]
    assert means == [("2013-03", 20.0, None), ("2014-06", 7.0, 1001.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_within_bounds(spark, folder):
    path = data_dir(folder)
    approx = {r.style: r.approx_performers for r in
              music.run_approx_distinct_performers_per_style(spark, path).collect()}
    exact = dict(duck(path).execute(music.PERFORMERS_PER_STYLE_DUCKDB_SQL).fetchall())
    assert set(approx) == set(exact)
    for style, n in exact.items():
        if n < 100:
            assert approx[style] == n
        else:
            assert abs(approx[style] - n) <= 0.05 * n


def test_approx_distinct_large_groups(spark):
    rows = [(f"p{i}", ["big"] if i % 3 else ["big", "small"]) for i in range(30000)]
    p = spark.createDataFrame([(n, None, None, None, None, None, s) for n, s in rows], schemas.PERFORMERS)
    got = {r.style: r.approx_performers for r in music.approx_distinct_performers_per_style(p).collect()}
    assert abs(got["big"] - 30000) <= 1500 and abs(got["small"] - 10000) <= 500
