"""Connected components, and the listener communities of the user-artist follow graph.

Users are linked to the artists they follow, and a community is a connected
component of that graph.  Components are found by contraction: every round
merges neighbouring nodes and goes on with the links between merged nodes, so
a giant component shrinks from round to round instead of gathering in one task.
Each round is checkpointed to the shared folder, which cuts the lineage: a lost
executor recomputes one round, not all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's checkpoint folder."""
    return df.checkpoint()


def component_labels(edges: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``): one row ``node``, ``label`` per node.

    Nodes of one component share a label, itself one of its nodes; an edge from a
    node to itself links nothing.  Each round gives every node an order by a fresh
    hash, merges it into its first neighbour (or itself) in that order, and goes on
    with the links between merged nodes.  ``keep`` stores a round's table where all
    executors can read it.
    """
    links = edges.where("a <> b").select("a", "b")
    links = keep(links.union(links.select("b", "a")).distinct())
    labels, level = links.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")), 0
    while not links.isEmpty():
        by_hash = {c: F.struct(F.xxhash64(c, F.lit(level)).alias("hash"), F.col(c).alias("node")) for c in "ab"}
        first = links.groupBy("a").agg(F.min(by_hash["b"]).alias("first"))
        merged = keep(first.select("a", F.least(by_hash["a"], "first")["node"].alias("into")))
        labels = labels.join(merged.select(F.col("a").alias("label"), "into"), "label", "left").select(
            "node", F.coalesce("into", "label").alias("label")
        )
        one_end = links.join(merged, "a").select(F.col("into").alias("x"), F.col("b").alias("a"))
        links = keep(
            one_end.join(merged, "a").select(F.col("x").alias("a"), F.col("into").alias("b")).where("a <> b").distinct()
        )
        level += 1
    return labels


def follow_edges(follows: DataFrame) -> DataFrame:
    """``user_id, artist_id``: distinct follow links, empty list pieces ignored."""
    return (
        follows.select("user_id", F.explode("follows").alias("artist_id"))
        .filter(F.col("artist_id") != "")
        .distinct()
    )


def listener_communities(follows: DataFrame) -> DataFrame:
    """``user_id, community, community_size`` for every user following at least one artist.

    ``community`` is the smallest user id of the component.
    """
    links = follow_edges(follows).select(
        F.concat(F.lit("u"), "user_id").alias("a"), F.concat(F.lit("a"), "artist_id").alias("b")
    )
    users = (
        component_labels(links)
        .filter(F.col("node").startswith("u"))
        .select(F.expr("substring(node, 2)").alias("user_id"), "label")
        .checkpoint()
    )
    # Stored before the join, so that Spark can split the users of a giant community.
    communities = (
        users.groupBy("label")
        .agg(F.min("user_id").alias("community"), F.count(F.lit(1)).alias("community_size"))
        .checkpoint()
    )
    return users.join(communities, "label").select("user_id", "community", "community_size")
