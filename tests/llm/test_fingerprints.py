"""Fingerprints: equal texts agree, and likeness estimates the similarity of shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from keyloom.llm.fingerprints import BINS, Fingerprinter, likeness, with_fingerprints


def test_likeness_estimates_jaccard_similarity(spark):
    random.seed(6)
    words = [f"w{i}" for i in range(3000)]
    pairs = []
    for size in (8, 30, 200, 2000):
        for changed in (0, size // 8, size // 4, size):
            for _ in range(25):
                text = random.choices(words, k=size)
                other = text[:size - changed] + random.choices(words, k=changed)
                pairs.append((" ".join(text), " ".join(other)))
    # Columns named like the new ones are replaced, all others stay.
    rows = spark.createDataFrame([(a, b, i, "old") for i, (a, b) in enumerate(pairs)],
                                 "a string, b string, id long, fa string")
    got = with_fingerprints(rows, {"a": "fa", "b": "fb"}).withColumn("likeness", likeness("fa", "fb"))
    assert got.columns == ["id", "fa", "fb", "likeness"]
    printer, errors = Fingerprinter(), []
    for row in got.collect():
        a, b = (set(printer.shingles(t).tolist()) for t in pairs[row.id])
        errors.append(row.likeness - len(a & b) / len(a | b))
        assert len(row.fa) == BINS
        if a == b:
            assert row.fa == row.fb and row.likeness == 1
    assert abs(sum(errors)) / len(errors) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.045


@pytest.mark.parametrize("a,b,alike", [
    (None, "", 1), ("", " \n", 1), ("", "word", 0), ("one", "ONE ", 1), ("one two", "two one", 0),
    ("x " * 300_000, "x " * 5, 1)])
def test_odd_texts(spark, a, b, alike):
    rows = spark.createDataFrame([(a, b)], "a string, b string")
    row = with_fingerprints(rows, {"a": "a", "b": "b"}).select(likeness("a", "b").alias("likeness")).first()
    assert row.likeness == pytest.approx(alike, abs=0.15)


def test_empty_tables_and_null_fingerprints(spark):
    none = spark.createDataFrame([], "a string")
    assert with_fingerprints(none, {"a": "f"}).select(likeness("f", "f")).count() == 0
    one = spark.createDataFrame([("0" * BINS,)], "f string")
    assert one.select(likeness("f", F.lit(None).cast("string")).alias("likeness")).first().likeness is None
