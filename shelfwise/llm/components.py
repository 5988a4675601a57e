"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import keep


def connect(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest id it can reach, for every id that has a link.

    Two steps alternate until nothing changes: every node links its larger
    neighbours to its smallest one, and then its smaller neighbours and itself.
    Chains shorten by half each time, and a star is done at once. Each round is
    written, so its plan stays small and lost executors cost one round at most.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    edges = links.filter(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct()
    edges = keep(edges, "component_links")
    state = None
    while True:
        before, state = state, tuple(edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("u", "v"), F.lit(1 << 31)))).head())
        if state == before or not state[0]:
            break
        last = edges
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m"))
        edges = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()
        edges = keep(edges, "component_links", instead_of=last)
        smallest = edges.groupBy("u").agg(F.min("v").alias("_m"))
        moved = edges.join(smallest, "u").filter("v != _m").select(F.col("v").alias("u"), F.col("_m").alias("v"))
        last = edges
        edges = keep(moved.unionByName(smallest.select("u", F.col("_m").alias("v"))).distinct(), "component_links", instead_of=last)
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)
