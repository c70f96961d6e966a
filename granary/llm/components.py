"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.storage import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node of the links ``(a, b)`` its ``root``, the smallest node it is connected with.

    Roots themselves are left out, and so are nodes without a link to another.
    In turns, every node links its larger neighbours and then its smaller ones to
    the smallest it knows, until each component is a star around its root.
    The number of turns grows with the logarithm of the longest path.  Minima
    are aggregated before they are joined back, so a node with very many
    neighbours never has to be in one task.
    """
    links = stored(_links(links.select("a", "b")), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _links(both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        # Here every link runs from the larger node to the smaller one.
        low = _smallest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        links = stored(_links(small), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
