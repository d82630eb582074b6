"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.text import staged


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    Large stars look at all neighbours and move the larger ones; small stars
    look at the smaller neighbours and move those and the node itself.
    """
    if larger_only:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select("a", "b")  # a > b
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("centre"), F.least("a", "least").alias("least"))
    moved = sides.join(least, F.col("a") == F.col("centre"))
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``, the component being its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and edges with a null end do not matter, though a node that has no edge to
    another node is left out. Large-star and small-star rounds alternate until
    nothing moves, which takes about the logarithm of the longest chain. The
    edges never grow in number, and each round is written to the shared folder.
    """
    first, second = edges.columns
    ends = edges.select(F.col(first).alias("x"), F.col(second).alias("y")).where("x <> y")
    links = staged(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "components")
    before = None
    while True:
        links = staged(_stars(_stars(links, True), False), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
