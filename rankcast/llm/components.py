"""Connected components of a graph held in a DataFrame, with built-in functions only.

Two star operations alternate until nothing moves. The large star links every neighbour above a
node to the smallest node around it; the small star does so for the neighbours below. Both keep
the components as they are, and together they turn each into one star around its smallest node
in a number of passes that grows with the logarithm of its size. The smallest neighbour comes
from a combining aggregation and is joined back, so a node with very many neighbours never has
to be held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.storage import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("hi", "lo").union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    around = both.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("least"))
    least = F.least("at", "least")
    above = edges.select(F.col("lo").alias("at"), F.col("hi").alias("node"))
    return above.join(around, "at").select(F.col("node").alias("hi"), least.alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = edges.repartition("hi")  # both uses share this shuffle
    below = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(below, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")).filter("hi <> lo")
    return moved.union(below.select("hi", F.col("least").alias("lo"))).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or has one edge, to a centre below it."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up")).union(edges.select(F.col("lo").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("leaf")).filter("ups > 1 or (ups = 1 and leaf = 0)").isEmpty()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has a link to another: columns ``node`` and ``component``.

    ``links`` has one undirected link a row, of any type that has an order. A component is named by its
    smallest node. Links with a null end and links from a node to itself are ignored; repeated
    links count once. Without links the result is empty.
    """
    edges = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).filter(
        F.col("hi").isNotNull() & F.col("lo").isNotNull()
    )
    edges = checkpointed(edges.distinct())
    while not _all_stars(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
