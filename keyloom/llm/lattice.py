"""Near-duplicate embeddings through cells of the E8 lattice.

Unit vectors are projected at random on eight dimensions, several times. In each
projection a vector falls into the cell of its nearest E8 lattice point. It is
compared with the vectors of its own cell and of the nearest neighbouring
cells, and a pair is linked when its true cosine reaches the threshold.

Equal vectors are compared once: one of them stands for all.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.components import connected_components
from keyloom.llm.neighbours import usable
from keyloom.llm.tables import read_table
from keyloom.operators.staging import Staging

MIN_COSINE = 0.93
TABLES = 8
# Neighbouring cells that a vector is also compared with, in each table.
PROBES = 12
# Lattice units per unit of projected length: vectors at MIN_COSINE lie about one apart.
SCALE = 1.0


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 lattice point of each row, as integers.

    E8 is the union of D8 (integers with an even sum) and D8 shifted by one half.
    """

    def nearest_d8(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        off = x - near
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(near.sum(axis=1) % 2)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = nearest_d8(points), nearest_d8(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.rint(2 * np.where(closer[:, None], half, whole)).astype(np.int64)


def shortest_e8() -> np.ndarray:
    """Twice the 240 shortest vectors of E8, the steps to the neighbouring cells."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (-2, 2) for b in (-2, 2)]
    steps = np.zeros((len(pairs), 8), dtype=np.int64)
    for row, (i, j, a, b) in enumerate(pairs):
        steps[row, i], steps[row, j] = a, b
    signs = 1 - 2 * (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.concatenate([steps, signs[signs.prod(axis=1) == 1]])


def cells(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE,
          seed: int = 1) -> np.ndarray:
    """Keys of shape (rows, tables, 1 + probes): each vector's own cell first, then its neighbours."""
    random = np.random.default_rng(seed)
    directions = random.normal(size=(tables, vectors.shape[1], 8))
    mix = random.integers(1, 1 << 62, size=8, dtype=np.int64) | 1
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = shortest_e8()
    keys = np.empty((len(vectors), tables, 1 + probes), dtype=np.int64)
    for table in range(tables):
        points = unit @ directions[table] * scale
        own = nearest_e8(points)
        # |p - (c + s)|^2 = |p - c|^2 - 2 (p - c) s + 2 for every shortest step s.
        nearest = np.argsort(-(points - own / 2) @ steps.T, axis=1, kind="stable")[:, :probes]
        keys[:, table, 0] = own @ mix
        keys[:, table, 1:] = (own[:, None, :] + steps[nearest]) @ mix
    return keys


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists without nulls as rows of a matrix, without a Python object per number."""
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths != lengths[0]).any():
        raise ValueError("vectors differ in length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link equally labelled vectors whose cosine is at least ``min_cosine``.

    ``vectors`` has vec_id (unique), embedding and label. Returns a row per vector:
    ``n_links`` (other vectors linked to it), ``component_id`` (the smallest id
    reachable by links) and ``kept`` (true for that smallest one). Vectors that
    are null, zero or not finite, and those without a label, link with nothing.
    """
    staging = Staging(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label"),
        F.when(usable("embedding"), F.col("embedding").cast("array<double>")).alias("embedding"))
    whole = rows.where("label is not null and embedding is not null")
    classes = staging.write(
        whole.groupBy("label", "embedding").agg(F.min("vec_id").alias("class"), F.count("*").alias("size")),
        "classes")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = cells(matrix(batch.column(2)))
            n, tables, each = keys.shape
            rows = pa.array(np.repeat(np.arange(n), tables * each))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(rows), batch.column(1).take(rows),
                pa.array(np.tile(np.repeat(np.arange(tables), each), n).astype(np.int32)),
                pa.array(keys.reshape(-1)), pa.array(np.tile(np.arange(each) == 0, n * tables))],
                names=["class", "label", "table", "cell", "own"])

    label = classes.schema["label"].dataType.simpleString()
    placed = staging.write(
        classes.select("class", "label", "embedding").mapInArrow(
            place, f"class long, label {label}, table int, cell long, own boolean"), "cells")
    own = placed.where("own").select("label", "table", "cell", F.col("class").alias("x"))
    near = placed.select("label", "table", "cell", F.col("class").alias("y"))
    pairs = own.join(near, ["label", "table", "cell"]).where("x <> y").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    ends = [classes.select(F.col("class").alias(c), F.col("embedding").alias(f"v{c}"),
                           F.col("size").alias(f"n{c}")) for c in "ab"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = matrix(batch.column("va")), matrix(batch.column("vb"))
            cosine = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            yield batch.select(["a", "b", "na", "nb"]).filter(pa.array(cosine >= min_cosine))

    links = staging.write(
        pairs.join(ends[0], "a").join(ends[1], "b").select("a", "b", "na", "nb", "va", "vb").mapInArrow(
            measure, "a long, b long, na long, nb long"), "links")
    staging.drop("cells")
    others = links.select(F.col("a").alias("class"), F.col("nb").alias("n")).union(
        links.select("b", "na")).groupBy("class").agg(F.sum("n").alias("others"))
    groups = connected_components(links, staging).withColumnRenamed("node", "class")
    known = classes.join(others, "class", "left").join(groups, "class", "left").select(
        "label", "embedding", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"))
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def run_linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
