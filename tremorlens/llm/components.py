"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of the edges ``(a, b)``, the smallest node it is linked to.

    Returns ``(node, root)`` for every node that is not its own root.
    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond"): each rewires every node to the
    smallest neighbour, and the edges shrink to one star per component in a
    number of steps logarithmic in the graph's size. Minima are combined
    before the shuffle, so a node with very many links is no bottleneck. The
    steps' joins are never broadcast: that would collect minima on the driver in every step.
    """
    links = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before, now = None, _signature(links)
    while before != now:
        links = stored(_small_star(_large_star(links)), "links")
        before, now = now, _signature(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).hint("merge")
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(least.hint("merge"), "u").where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least).distinct())
