"""Connected components of a graph too large for one machine, by alternating star rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import ensure_checkpoint_dir


def _stars(edges: DataFrame, up: bool) -> DataFrame:
    """Tie the larger (``up``) or smaller neighbours of every node to its smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("least"))
    near = both.where(F.col("near") > F.col("node") if up else F.col("near") < F.col("node"))
    tied = near.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    if not up:
        tied = tied.union(least.select("node", "least"))
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges``, whose two columns are node ids.

    The component is its smallest node id. Each round rewrites the edges towards stars and
    writes them to the shared checkpoint folder; the rounds grow with the logarithm of the
    nodes. An empty graph gives no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges, before = edges.toDF("a", "b").where("a != b").distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")
            ).distinct()
        edges, before = _stars(_stars(edges, up=True), up=False).checkpoint(), state
