"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import staged


def _state(links: DataFrame) -> tuple:
    """An order-free checksum of a table of links."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) >> 20"))).first())


def _smallest(links: DataFrame) -> DataFrame:
    """Per node ``a`` its smallest neighbour, stored so that the join back can split a hot node."""
    return staged(links.groupBy("a").agg(F.min("b").alias("least")), "components")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b, long); root is the component's smallest node.

    Every round attaches each node's larger neighbours to its smallest neighbour, then each
    node's smaller neighbours to the smallest of them, until the links no longer change. The
    number of links never grows and rounds grow with the logarithm of the longest chain. Links
    stay in tables on the shared folder; only a checksum reaches the driver. Links with a null
    end and from a node to itself are ignored.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = staged(ordered.distinct(), "components")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = staged(larger.distinct(), "components")
        least = _smallest(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), "components")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
