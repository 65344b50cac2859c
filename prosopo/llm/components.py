"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prosopo.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``(node, component)``, named by its smallest node.

    ``links`` has two columns of comparable ids. Direction, repeats and links of a node to
    itself don't matter; nulls are ignored. Every pass hangs each node on its smallest
    neighbour, follows these parents to their ends by doubling, and joins what remains.
    A node with very many links is pre-aggregated before the shuffle.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    edges = stored(links.union(links.select("b", "a")).filter("a <> b").distinct(), "edges")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))  # empty unless replaced below
    first = True
    while not edges.isEmpty():
        parents = _follow(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                          .select("node", F.least("node", "b").alias("parent")))
        moved = parents.withColumnRenamed("node", "component")
        found = parents.withColumnRenamed("parent", "component") if first else stored(
            found.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component")),
            "components")
        first = False
        edges = stored(edges.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
                       .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
                       .filter("pa <> pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "edges")
    return found


def _follow(parents: DataFrame) -> DataFrame:
    """Replace every parent by the end of its chain."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = stored(parents.join(up, "parent").select(
            "node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")), "parents")
        done = parents.filter("moved").isEmpty()
        parents = parents.select("node", "parent")
        if done:
            return parents
