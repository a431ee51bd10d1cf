"""Connected components of a bipartite graph of nodes and shared attributes.

Two nodes are linked when they share an attribute value. At first every node is a component of
its own, labelled by itself. Each round, every attribute value takes the smallest label among its
components, and every component as a whole joins the one with the smallest label among its values
(two grouped minimums and one equi-join, all combinable on the map side, with no pair of nodes
ever materialized). As a component also follows the one it joins to where that one goes, a long
chain of links converges in a number of rounds that grows with the logarithm of its length. Links
are kept between components and values, without values that lie in one component only, so they
get fewer each round; when none is left, all components are whole.

Each round's tables are stored in the shared working folder and read again, so the plan stays
short and Spark knows their size. A checkpoint would keep the size estimate of the plan behind it,
and as joins multiply estimates, that number would outgrow the driver's memory within some rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwise.session import stored

SALTS = 16


def components_by_shared_value(nodes: DataFrame, links: DataFrame, node: str, value: str) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    nodes: one column ``node`` (distinct). links: (node, value) pairs, distinct, no nulls.
    Returns (node, component).
    """
    labels = stored(nodes.select(F.col(node), F.col(node).alias("component")), "component-labels")
    pairs = links.select(F.col(node).alias("component"), F.col(value).alias("_value"))
    pairs = pairs.join(labels.select("component").hint("merge"), "component", "left_semi")
    while True:
        ends = pairs.groupBy("_value").agg(F.min("component").alias("_lowest"), F.max("component").alias("_highest"))
        shared = ends.filter("_lowest < _highest").select("_value", "_lowest")
        pairs = stored(pairs.join(shared.hint("merge"), "_value"), "component-links")
        if pairs.isEmpty():
            return labels
        joined = pairs.groupBy("component").agg(F.min("_lowest").alias("_joined")).filter("_joined < component")
        joined = stored(joined, "component-moves")
        onward = _moved(joined.select(F.col("component").alias("_from"), F.col("_joined").alias("component")), joined)
        moves = stored(onward.select(F.col("_from").alias("component"), F.col("component").alias("_joined")), "component-moves")
        labels = stored(_moved(labels, moves), "component-labels")
        pairs = _moved(pairs.select("component", "_value"), moves).distinct()


def _moved(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """The rows, with each component replaced by the one that it joined; salts spread the rows of a large component.

    Merge joins, since compressed files that seem small enough to broadcast can hold very many components.
    """
    moves = moves.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), F.lit(SALTS)))
    found = salted.join(moves.hint("merge"), ["component", "_salt"], "left").withColumn("component", F.coalesce("_joined", "component"))
    return found.select(rows.columns)
