"""Column functions on small hand-built values, odd ones included.

All values below are made up for the tests.
"""

import datetime as dt


from keyloom.functions import (
    as_set, date_shape, decade_label, fill_blank, is_blank, pad_partial_date, parse_list_literal,
    recode, terms, tokenize, truncate_to_int, utc_hour_label, utc_timestamp_label,
    window_end_seconds, year_month_label,
)


def _one(spark, ddl, values, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_decade_label(spark):
    got = _one(spark, "y INT", [1900, 1999, 2000, None], decade_label("y"))
    assert got == ["1900-1910", "1990-2000", "2000-2010", None]


def test_fill_blank(spark):
    values = [None, "", "  ", "\t", "\n\r\x0b\x0c", " ", " ", " France ", " ", " ", "X"]
    got = _one(spark, "c STRING", values, fill_blank("c"))
    assert got == ["Unknown"] * 7 + [" France ", " ", " ", "X"]


def test_pad_partial_date(spark):
    values = ["1970", "1970-07", "1970-13", "1970-07-14", "1970-7", " 1970", "1970\n",
              "circa 1950", "", None, "19700"]
    got = _one(spark, "c STRING", values, pad_partial_date("c"))
    assert got == ["1970-01-01", "1970-07-01", "1970-13-01", "1970-07-14", "1970-7", " 1970",
                   "1970\n", "circa 1950", "", None, "19700"]


def test_date_shape(spark):
    values = [None, " ", "1970", "1970-07", "1970-07-14", "1970\n", "1970-7", "circa 1950"]
    got = _one(spark, "c STRING", values, date_shape("c"))
    assert got == ["null", "blank", "year", "year_month", "full_date", "other", "other", "other"]


def test_is_blank_never_null(spark):
    got = _one(spark, "c STRING", [None, "", "a"], is_blank("c"))
    assert got == [True, True, False]


def test_tokenize(spark):
    got = _one(spark, "c STRING", [" LOVE love!\tglove\r\n:)  :-(", "a b", None, ""], tokenize("c"))
    assert got == [["love", "love!", "glove", ":)", ":-("], ["a b"], None, []]


def test_terms_keep_case_and_split_punctuation(spark):
    got = _one(spark, "c STRING", ["Rock 'n' Roll", "Café-Noir 2", "Ὀδυσσεύς", None], terms("c"))
    assert got == [["Rock", "n", "Roll"], ["Café", "Noir", "2"], ["Ὀδυσσεύς"], None]


def test_parse_list_literal(spark):
    # Made-up CSV list field for the test.
    got = _one(spark, "c STRING", ["['Rock ''n'' Roll', 'Folk, World']", "[]", None],
               parse_list_literal("c"))
    assert got == [["Rock 'n' Roll", "Folk, World"], [], None]


def test_as_set(spark):
    got = _one(spark, "c ARRAY<STRING>", [["b", "a", "b"], None, []], as_set("c"))
    assert got == [["a", "b"], [], []]


def test_recode(spark):
    mapping = {"Person": "artist", "Group": "group"}
    assert _one(spark, "c STRING", ["Person", "Group", "person", None], recode("c", mapping, "Unknown")) == [
        "artist", "group", "Unknown", "Unknown"]
    assert _one(spark, "c STRING", [":)", "love"], recode("c", {":)": "joy"}, keep_unmapped=True)) == [
        "joy", "love"]


def test_truncate_to_int(spark):
    assert _one(spark, "x FLOAT", [290.0, 2.7, -1.9, None], truncate_to_int("x")) == [290, 2, -1, None]


def test_year_month_label(spark):
    df = spark.createDataFrame([(2014, 3), (2014, 12), (None, 3)], "y INT, m INT")
    assert [r[0] for r in df.select(year_month_label("y", "m")).collect()] == ["2014-03", "2014-12", None]


def test_utc_labels_ignore_session_time_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t TIMESTAMP")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(utc_timestamp_label("t"), utc_hour_label("t"),
                        window_end_seconds("t", 5)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == "2024-01-01 23:59:59"
    assert row[1] == "2024-01-01 23:00:00"
    assert row[2] == int(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc).timestamp())


def test_window_boundary_opens_next_window(spark):
    ts = dt.datetime(2024, 1, 1, 0, 0, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t TIMESTAMP")
    end = df.select(window_end_seconds("t", 5)).collect()[0][0]
    assert end == int(dt.datetime(2024, 1, 1, 0, 0, 10, tzinfo=dt.timezone.utc).timestamp())


def test_utc_labels_before_the_epoch(spark):
    ts = dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t TIMESTAMP")
    row = df.select(utc_timestamp_label("t"), utc_hour_label("t"), window_end_seconds("t", 5)).collect()[0]
    assert row[0] == "1969-12-31 23:59:59"
    assert row[1] == "1969-12-31 23:00:00"
    assert row[2] == 0
