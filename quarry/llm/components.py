"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import written


def _star(pairs: DataFrame) -> DataFrame:
    """``node, low``: the smallest neighbour of every left node."""
    return pairs.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node reachable from every linked node but that smallest one.

    ``links`` has two integer columns.  Every round hangs neighbours on the
    smallest node known to them, first those above a node, then those below;
    no node's neighbours are ever gathered in one place.  The number of rounds
    grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                    .where("node != other").distinct(), "links")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == before:
            return edges.withColumnRenamed("other", "label")
        before = seen
        both = edges.union(edges.select("other", "node"))
        low = _star(both).select("node", F.least("node", "low").alias("low"))
        upper = both.join(low, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        upper = upper.distinct()
        least = _star(upper)
        lower = upper.join(least, "node").where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = written(lower.union(least.select("node", F.col("low").alias("other"))).distinct(), "links")
