"""Connected components by alternating large-star and small-star steps.

Groups that link many members (all cards with one name, all artists of one
edit) are given as star edges to the group's smallest member rather than as
all pairs, which keeps the edge count linear in the members. Every round
replaces the edges by an equivalent set that lies closer to one star per
component, so long chains need few rounds. The loop ends only when the edges
are stars; there is no cap on rounds. Each round is written to the shared
checkpoint folder, which keeps lineage short: a lost executor redoes one round.
Files of edges are small for their rows, so the joins are merge joins by hint:
as broadcasts they would fill the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.session import materialize, work_dir


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """(src, dst) linking each member of a group to the group's smallest member."""
    m = members.where(F.col(group).isNotNull()).select(group, node).distinct()
    root = m.groupBy(group).agg(F.min(node).alias("dst"))
    return m.join(root, group).select(F.col(node).alias("src"), "dst").where(F.col("src") != F.col("dst"))


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = edges.unionByName(_reversed(edges))
    lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return _downward(both.where(F.col("dst") > F.col("src")).join(lowest.hint("merge"), "src")
                     .select(F.col("dst").alias("src"), F.col("low").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    return _downward(edges.join(lowest.hint("merge"), "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                     .unionByName(lowest.select("src", F.col("low").alias("dst"))))


def _are_stars(edges: DataFrame) -> bool:
    """True if every node either has exactly one edge downwards or only edges from above."""
    roles = (edges.select(F.col("src").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
             .unionByName(edges.select(F.col("dst").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
             .groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")))
    return roles.where(F.col("down") + F.col("up") > 1).limit(1).count() == 0


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge and isn't its component's smallest node."""
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    stars = materialize(_downward(edges), f"{folder}/0")
    step = 0
    while not _are_stars(stars):
        step += 1
        stars = materialize(_small_star(_large_star(stars)), f"{folder}/{step}")
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size): component = smallest node of its component."""
    roots = component_roots(edges)
    labels = nodes.select("node").distinct().join(roots, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
