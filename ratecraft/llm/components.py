"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import materialise


def components(links: DataFrame) -> DataFrame:
    """Smallest linked document of each document in ``links`` (columns ``a`` and ``b``, any direction).

    Returns ``doc`` and ``component`` for documents that are not the smallest of their component.
    Alternates two steps until nothing changes: every document passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. That takes about as many turns as the
    logarithm of the longest chain.
    """
    edges = materialise(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before:
            return edges.select(F.col("u").alias("doc"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        outward = (both.filter("v > u").join(lowest, "u")
                   .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        lowest = outward.groupBy("u").agg(F.min("v").alias("low"))
        inward = outward.join(lowest, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialise(inward.union(lowest).distinct(), "links")
