"""Connected components of a large graph, by spreading the smallest id along links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.staging import Staging


def connected_components(links: DataFrame, staging: Staging, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of every node in ``links``.

    ``links`` has two long columns ``a`` and ``b``, in any order, without nulls. Every
    pass takes over the smallest component among the neighbours and then that
    component's own component, so chains halve. Minima are taken before
    rows are shuffled, so a node with very many links is no burden for one task.
    """
    edges = staging.write(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), f"{name}-edges")
    found = staging.write(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        .select("node", F.least("node", "near").alias("component")), f"{name}-0")
    step = 0
    while True:
        near = edges.join(found.withColumnRenamed("node", "b"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = found.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jumps = found.select(F.col("node").alias("component"), F.col("component").alias("root"))
        step += 1
        moved = staging.write(
            nearer.join(jumps, "component").select("node", "old", F.col("root").alias("component")),
            f"{name}-{step}")
        staging.drop(f"{name}-{step - 1}")
        found = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            staging.drop(f"{name}-edges")
            return found
