"""Connected components of a link table that may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.sources.scratch import written_once


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with the smallest b of each a, or a itself if that is smaller."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
    return pairs.join(smallest, F.col("a") == F.col("of")).select("a", "b", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of the links ``a``, ``b``.

    Alternating stars: each node tells its larger neighbours, then its smaller
    ones, of the smallest node it knows, until each component is a star around
    its smallest member. The number of steps grows with the logarithm of the
    component's size, a node's neighbours are only ever aggregated, and each
    step is written to shared storage. Links to itself and repeated links are
    harmless; NULL ends are ignored.
    """
    edges = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written_once(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        known = _to_smallest(larger.where("a <> b").distinct())
        smaller = known.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = written_once(smaller.where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def local_components(pairs: list[tuple[int, int]] | object, size: int) -> list[int]:
    """The smallest member of each of ``size`` nodes' components, for the links of one task."""
    parent = list(range(size))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(int(a)), root(int(b))
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [root(x) for x in range(size)]
