"""Connected components of a graph held as a table of links.

``connected`` contracts every component to a star around its smallest node.  A
round lets each node adopt its parent's parent, then points all its parents at
the smallest of them; the longest path shrinks by a constant factor, so rounds
grow with its logarithm and the loop ends when nothing changes.  Minima are
combined map-side and the joins split skewed keys at run time, so a node with
very many links is no bottleneck.  Each round's links are checkpointed in the
shared checkpoint folder: the lineage stays one round deep and a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.session import ensure_checkpoint_dir


def _contracted(links: DataFrame) -> DataFrame:
    """One round over links (child, parent) with parent < child."""
    grand = links.groupBy(F.col("child").alias("parent")).agg(F.min("parent").alias("grand"))
    lifted = links.join(grand, "parent", "left").select(
        "child", F.coalesce("grand", "parent").alias("parent"))
    lowest = lifted.groupBy("child").agg(F.min("parent").alias("low"))
    others = lifted.join(lowest, "child").filter(F.col("parent") > F.col("low")).select(
        F.col("parent").alias("child"), F.col("low").alias("parent"))
    return lowest.withColumnRenamed("low", "parent").unionByName(others).distinct()


def _state(links: DataFrame) -> tuple:
    """A digest of the set of links, equal for equal sets."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first())


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: (node, group_id).

    Links with a null end and links from a node to itself connect nothing, and a
    node that has no other link is absent from the result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct().checkpoint()
    before, state = None, _state(links)
    while state != before:
        links = _contracted(links).checkpoint()
        before, state = state, _state(links)
    roots = links.select("parent").distinct()
    return links.select(F.col("child").alias("node"), F.col("parent").alias("group_id")).unionByName(
        roots.select(F.col("parent").alias("node"), F.col("parent").alias("group_id")))


def components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Group nodes that share keys, directly or through others: every node with its group's smallest node."""
    edges = edges.select(F.col(node).alias("n"), F.col(key).alias("k"))
    first = edges.groupBy("k").agg(F.min("n").alias("first"))
    groups = connected(edges.join(first, "k"), "n", "first")
    return edges.select("n").distinct().join(groups, F.col("n") == F.col("node"), "left").select(
        F.col("n").alias(node), F.coalesce("group_id", "n").alias("group_id"))
