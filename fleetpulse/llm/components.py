"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each id in ``links`` (a, b); component is its smallest id.

    Alternates two steps until nothing changes: every neighbour above a vertex
    is tied to the smallest id around it, then every neighbour below. The
    number of rounds grows with the logarithm of a component's width. Each
    round is stored, so a lost executor costs at most one. No links give no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    edges = stored(edges.where("u < v").distinct(), "component-edges")
    before = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _tied(both, both.where("v > u"))
        edges = stored(_tied(edges, edges, keep=True), "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("u").distinct().select(F.col("u").alias("id"), F.col("u").alias("component"))
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).union(roots)


def _tied(around: DataFrame, moved: DataFrame, keep: bool = False) -> DataFrame:
    """Edges (u, v) from the smallest id around each vertex to its ``moved`` neighbours."""
    if keep:  # neighbours below a vertex: turn the edges over
        around = around.select(F.col("v").alias("u"), F.col("u").alias("v"))
        moved = around
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    out = moved.join(least, "u").select(F.col("least").alias("u"), "v")
    if keep:
        out = out.union(least.select(F.col("least").alias("u"), F.col("u").alias("v")))
    return out.where("u < v").distinct()
