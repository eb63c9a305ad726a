"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.staging import staged


def connected(links: DataFrame) -> DataFrame:
    """Label each node that has a link with the smallest node it can reach.

    ``links`` holds long columns ``a`` and ``b``; direction, repeats, nulls and self links do not
    matter.  Returns ``node`` and ``component``, one row per node with a link to another.  Links are
    rewired towards small nodes, in turn from both ends, until each component is a star around its
    smallest node; the number of rounds grows with the logarithm of the longest path.
    """
    edges = staged(_ordered(links), "links")
    while _has_paths(edges):
        edges = staged(_from_larger(_from_smaller(edges)), "links")
    centres = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(centres)


def _has_paths(edges: DataFrame) -> bool:
    """Whether any node is not yet in a star: it has two smaller neighbours, or a smaller and a larger one."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("up")), F.struct(F.col("b").alias("node"), F.lit(1).alias("up"))))
    nodes = edges.select(ends.alias("e")).groupBy("e.node").agg(F.count("*").alias("n"), F.sum("e.up").alias("up"))
    return nodes.agg(F.max((F.col("up") > 0) & (F.col("n") > 1))).first()[0] is True


def _ordered(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _from_smaller(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    least = edges.select(ends.alias("e")).groupBy("e.a").agg(F.min("e.b").alias("least"))
    return edges.join(least, "a").select(F.least("a", "least").alias("a"), "b").filter("a <> b")


def _from_larger(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    pairs = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
    return _ordered(edges.join(least, "b").select(pairs.alias("e")).select("e.a", "e.b"))
