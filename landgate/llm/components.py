"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landgate.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; the root is the smallest node it can reach.

    ``links`` has two columns of one orderable type. Each round points every node's
    larger neighbours, then its smaller ones, to its smallest neighbour, which halves
    distances; it ends when nothing moves. Self-links and nulls are ignored.
    """
    a, b = links.columns[:2]
    edges = _ordered(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).dropna())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("low"))
        large = both.join(materialize(low), "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = materialize(_ordered(large))
        low = materialize(large.groupBy("node").agg(F.min("root").alias("low")))
        small = large.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = materialize(_ordered(small.unionByName(low.withColumnRenamed("low", "root"))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("node > root").distinct()
