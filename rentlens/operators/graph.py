"""Connected components of graphs of any size and shape.

``component_labels`` rewrites the edge list until every component is a star
around its smallest node. A round first points each node's larger neighbours,
then its smaller ones, at the smallest node in sight; the longest chain shrinks
by a constant factor each time, so a chain of a million nodes takes some twenty
rounds, and the loop ends only when the edges no longer change.

Minima are aggregated before the shuffle, so a node with a huge number of edges
is no bottleneck. Every round is cut from its lineage in the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_larger(edges: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to the smallest node among itself and its neighbours."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    smallest = smallest.select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Join every node and its smaller neighbours to the smallest of them; edges run from large to small."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(smallest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(smallest).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node of the component, for every node but that smallest one.

    ``edges`` has columns ``a`` and ``b`` of one type; direction, repeats, loops
    and edges with a NULL end don't matter. Needs a checkpoint folder on the
    session.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.toDF("node", "label")
        state = now
        edges = _point_smaller(_point_larger(edges)).checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """(left, right, label) for every distinct edge; ``label`` is the component's smallest left.

    ``edges`` has columns ``left`` and ``right``, two separate sets of nodes.
    Needs a checkpoint folder on the session.
    """
    e = edges.select("left", "right").distinct().checkpoint()
    first = e.groupBy("right").agg(F.min("left").alias("b"))
    labels = component_labels(e.join(first, "right").select(F.col("left").alias("a"), "b"))
    labelled = e.join(labels, F.col("left") == F.col("node"), "left")
    return labelled.select("left", "right", F.coalesce("label", "left").alias("label"))
