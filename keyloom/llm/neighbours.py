"""Nearest neighbours through a kd-tree over low-dimensional stable projections.

Vectors are projected on a few Gaussian directions. The squared projected
distance of two points, over their squared true distance, follows a chi-square
law. A query visits the tree's leaves by projected distance and measures the
true distance of what they hold. It stops when a point as near as its k-th best
would, by that law, almost surely have turned up already.

Rows are indexed in blocks of bounded size, and every query visits every block. The
queries, too, are dealt over blocks of bounded size.
"""

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import read_table

DIMENSIONS = 8
LEAF_ROWS = 128
BLOCK_ROWS = 16_384
# Chance that a point nearer than the k-th best has been seen when a search stops.
CONFIDENCE = 0.99


def chi_square_chance(x: float, freedom: int) -> float:
    """P(chi-square <= x) for an even number of degrees of freedom."""
    term = total = 1.0
    for i in range(1, freedom // 2):
        term *= x / 2 / i
        total += term
    return 1 - math.exp(-x / 2) * total


class ProjectionTree:
    """A kd-tree over the stable projections of ``vectors`` (one row each)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dimensions: int = DIMENSIONS, seed: int = 1):
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], dimensions))
        points = vectors @ self.directions
        # A node is (lowest corner, highest corner, left child, right child, rows).
        self.nodes: list[tuple] = []

        def build(rows: np.ndarray) -> int:
            low, high = points[rows].min(axis=0), points[rows].max(axis=0)
            place = len(self.nodes)
            self.nodes.append((low, high, -1, -1, rows))
            if len(rows) > LEAF_ROWS:
                rows = rows[np.argsort(points[rows, (high - low).argmax()], kind="stable")]
                half = len(rows) // 2
                self.nodes[place] = (low, high, build(rows[:half]), build(rows[half:]), None)
            return place

        self.ids, self.vectors = ids, vectors
        build(np.arange(len(ids)))

    def search(self, query: np.ndarray, own_id: int, k: int,
               confidence: float = CONFIDENCE) -> list[tuple[float, int]]:
        """The ``k`` nearest (distance, id) found, nearest first, without ``own_id``."""
        point = query @ self.directions
        best: list[tuple[float, int]] = []

        def bound(node: int) -> float:
            low, high = self.nodes[node][:2]
            return float((np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum())

        waiting = [(bound(0), 0)]
        while waiting:
            nearest, node = heapq.heappop(waiting)
            if len(best) == k and (best[-1][0] == 0 and nearest > 0 or best[-1][0] > 0 and chi_square_chance(
                    nearest / best[-1][0] ** 2, len(point)) >= confidence):
                break
            _, _, left, right, rows = self.nodes[node]
            if rows is None:
                for child in (left, right):
                    heapq.heappush(waiting, (bound(child), child))
                continue
            rows = rows[self.ids[rows] != own_id]
            distances = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            near = np.lexsort((self.ids[rows], distances))[:k]
            best = sorted([*best, *zip(distances[near].tolist(), self.ids[rows[near]].tolist())])[:k]
        return best


def usable(vector: str | Column) -> Column:
    """True for a vector that is not null, empty or zero and has only finite components."""
    limit = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, itself excluded.

    Both have vec_id and embedding, of one dimension. Returns query_id, rank (from 1),
    vec_id and the Euclidean distance as ``score``; ties go to the smaller id.
    Vectors that are null, zero or not finite take no part. A vec_id that occurs
    twice counts as two candidates.
    """
    rows = vectors.where(usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = queries.where(usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))

    def dealt(df: DataFrame, blocks: int, own: str, other_blocks: int, other: str) -> DataFrame:
        """``df`` with each row's own block, once for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    blocks, query_blocks = (max(1, math.ceil(df.count() / block_rows)) for df in (rows, asked))
    placed = dealt(rows, blocks, "block", query_blocks, "query_block")
    asked = dealt(asked, query_blocks, "query_block", blocks, "block")

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            tree = ProjectionTree(block["vec_id"].to_numpy(), np.stack(block["embedding"].to_numpy()))
            for query_id, vector in zip(asked["vec_id"], asked["embedding"]):
                found += [(query_id, i, d) for d, i in tree.search(np.asarray(vector), query_id, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = placed.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
