"""Grading the toxicity of texts by cumulative-link ordinal regression.

Labels only say toxic or not. Toxic training texts are therefore split into two
grades by how many telling words they hold, which gives the ordered grades 0 (clean), 1 (toxic) and 2 (severely toxic). One weight per feature is
shared by all grades; thresholds alone tell them apart.

Features are words and the beginnings of words, so that inflected forms count.
All features that mark toxic texts far beyond chance are used.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.tables import read_table
from keyloom.llm.tokens import small_batches

# Training texts per label, taken evenly by a hash of their ids.
TRAINING_ROWS = 4000
# Standard deviations by which a feature must exceed its expected toxic texts.
LEAST_SIGNIFICANCE = 6.0
# Texts of at least this expected severity count as toxic.
TOXIC_SEVERITY = 0.5

PREFIXES = (4, 5, 6)
words_of = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> list[str]:
    """A word and its beginnings, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature and the rising thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def scorer(self):
        """A function from a text to its expected grade."""
        known: dict[str, list[str]] = {}

        def severity(text: str | None) -> float:
            counts: dict[str, int] = {}
            for word in words_of((text or "").lower()):
                found = known.get(word)
                if found is None:
                    if len(known) >= 500_000:
                        known.clear()
                    found = known[word] = [f for f in word_features(word) if f in self.weights]
                for feature in found:
                    counts[feature] = counts.get(feature, 0) + 1
            at = sum(self.weights[f] * math.log1p(n) for f, n in counts.items())
            return sum(1 / (1 + math.exp(min(500.0, t - at))) for t in self.thresholds)

        return severity


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                n_features: int, steps: int = 800, rate: float = 0.1,
                decay: float = 2e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the cumulative-link likelihood of ``grades``.

    The features are sparse: ``values`` at (``rows``, ``columns``). P(grade > k)
    is the logistic function of the weighted sum minus threshold k. Thresholds
    stay in order because their gaps are kept positive.
    """
    levels = int(grades.max())
    params = np.concatenate([np.zeros(n_features), [2.0], np.full(levels - 1, 0.5)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    n = len(grades)
    each = np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = params[:n_features], np.exp(np.minimum(params[n_features + 1:], 20))
        thresholds = params[n_features] + np.concatenate([[0.0], gaps.cumsum()])
        at = np.bincount(rows, values * weights[columns], n)
        above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - at[:, None], -50, 50)))
        bounds = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        slopes = bounds * (1 - bounds)
        chance = np.maximum(bounds[each, grades] - bounds[each, grades + 1], 1e-12)
        lower, upper = slopes[each, grades] / chance, slopes[each, grades + 1] / chance
        by_sum = -(lower - upper) / n
        by_threshold = np.array([
            (lower[grades == k + 1].sum() - upper[grades == k].sum()) / n for k in range(levels)])
        gradient = np.concatenate([
            np.bincount(columns, values * by_sum[rows], n_features) + decay * weights,
            [by_threshold.sum()],
            [by_threshold[k:].sum() * gaps[k - 1] for k in range(1, levels)]])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    gaps = np.exp(np.minimum(params[n_features + 1:], 20))
    return params[:n_features], params[n_features] + np.concatenate([[0.0], gaps.cumsum()])


def training_rows(labels: DataFrame, rows_per_label: int) -> DataFrame:
    """doc_id and toxic of ``rows_per_label`` rows of either label, at most."""
    usable = labels.where("doc_id is not null").select("doc_id", "toxic").distinct()
    # A sorted limit keeps only that many rows of each task before they meet.
    clean, toxic = (usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
                    for label in (0, 1))
    return clean.union(toxic)


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS) -> SeverityModel:
    """Fit a model on at most ``rows_per_label`` toxic and as many clean texts.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored). Without
    texts of both kinds the model finds nothing toxic.
    """
    chosen = training_rows(labels, rows_per_label)
    # At most 2 * rows_per_label pairs of numbers.
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [list({f for w in set(words_of((t or "").lower())) for f in word_features(w)})
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["toxic", "features"])

    features = texts.select("toxic", "text").mapInArrow(
        list_features, "toxic int, features array<string>")
    totals = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    nothing = SeverityModel({}, (50.0, 51.0))
    if len(totals) < 2:
        return nothing
    share = totals[1] / (totals[0] + totals[1])
    counted = features.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic_texts"))
    surplus = (F.col("toxic_texts") - F.col("texts") * share) / F.sqrt(
        F.col("texts") * share * (1 - share))
    # The training texts bound their number.
    telling = counted.where(surplus >= LEAST_SIGNIFICANCE)
    index = {r["feature"]: i for i, r in enumerate(telling.select("feature").orderBy("feature").collect())}
    if not index:
        return nothing

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of((text or "").lower())
                found = [[index[f] for f in word_features(w) if f in index] for w in words]
                columns, counts = np.unique([i for f in found for i in f], return_counts=True)
                out.append((toxic, sum(map(bool, found)), columns.astype(int).tolist(), counts.tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                names=["toxic", "telling", "columns", "counts"])

    sample = texts.select("toxic", "text").mapInArrow(
        count_features, "toxic int, telling long, columns array<int>, counts array<int>").toPandas()
    toxic, telling = sample["toxic"].to_numpy(), sample["telling"].to_numpy()
    severe = telling > np.median(telling[toxic == 1])
    grades = np.where(toxic == 1, 1 + severe, 0)
    if grades.max() < 2:
        grades = toxic
    sizes = sample["columns"].map(len).to_numpy()
    weights, thresholds = fit_ordinal(
        np.repeat(np.arange(len(sample)), sizes),
        np.concatenate(sample["columns"].to_list()).astype(np.int64),
        np.log1p(np.concatenate(sample["counts"].to_list()).astype(float)), grades, len(index))
    return SeverityModel({f: float(weights[i]) for f, i in index.items()},
                         tuple(float(t) for t in thresholds))


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with its expected ``severity``, from 0 (clean) to 2, in a column of that name.

    Whole texts are scored; an empty or null text is clean. A column of ``docs``
    that is called severity already is replaced.
    """
    kept = docs.drop("severity")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        severity = model.scorer()
        for batch in small_batches(batches):
            scores = pa.array(map(severity, batch.column("text").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, scores], names=[*batch.schema.names, "severity"])

    return kept.mapInArrow(grade, kept.withColumn("severity", F.lit(0.0)).schema)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"))
    return score(docs, model).select(
        "doc_id", "severity", (F.col("severity") >= TOXIC_SEVERITY).alias("toxic"))
