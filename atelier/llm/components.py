"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.ranking import materialize


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each node at the smallest one it knows: the larger neighbours, or the smaller and itself."""
    both = links if not larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # In ``both``, b is a neighbour of a; for the small star a is the larger end.
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    out = both.join(smallest, "a")
    if larger_only:
        out = out.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = out.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b"))
        )
    return out.where("a <> b").distinct()


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links`` (a, b).

    Every pass writes its links, so a lost executor repeats one pass at most.
    The number of passes grows with the logarithm of the longest path.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        links = materialize(_stars(_stars(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)")))
        now = tuple(now.first())
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
