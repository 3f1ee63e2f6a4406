"""Connected components of an edge table, by contracting it to stars.

Two steps alternate. Each node first hands the smallest node it touches to its
larger neighbours, then to its smaller ones. Both keep the components as they
are and never add edges; they end when every component is a star around its
smallest node, after a number of rounds that grows with the logarithm of the
largest component. A round is two joins on aggregated minima. A node with very
many neighbours costs one aggregated row per task, and adaptive execution
splits its part of the join. Each round is written to the shared folder, which
cuts the lineage, and the round before it is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.session import discard, materialize


def star_edges(groups: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    This connects each group with as many edges as it has members, never all
    pairs; the minimum is a partial aggregation, so a huge group is cheap.
    """
    mins = groups.groupBy(group_col).agg(F.min(member_col).alias("_min"))
    return (
        groups.join(mins, group_col)
        .select(F.col("_min").alias("src"), F.col(member_col).alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _hand_over(edges: DataFrame) -> DataFrame:
    """One round over edges (big, small), big > small."""
    both = edges.unionByName(edges.select(F.col("small").alias("big"), F.col("big").alias("small")))
    least = both.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    # Larger neighbours of a node now point to the smallest node around it.
    large = edges.join(least, F.col("small") == F.col("node")).select("big", F.col("least").alias("small")).distinct()
    # So do its smaller neighbours, and the node itself.
    least = large.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("least"))
    moved = large.join(least, F.col("big") == F.col("node")).select(F.col("small").alias("big"), F.col("least").alias("small"))
    own = least.select(F.col("node").alias("big"), F.col("least").alias("small"))
    return moved.filter("big <> small").unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns src, dst); component = smallest node.

    Edges with a null end are ignored; a node that only has an edge to itself is its own component.
    """
    known = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    known = materialize(known.select(F.greatest("src", "dst").alias("big"), F.least("src", "dst").alias("small")).distinct())
    digest = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("big", "small").cast("decimal(20,0)")))
    stars, before = materialize(known.filter("big <> small")), None
    while (now := stars.select(digest).first()[0]) != before:
        rest, stars, before = stars, materialize(_hand_over(stars)), now
        discard(rest)
    loops = known.filter("big = small").select(F.col("small").alias("node"), F.col("small").alias("component"))
    members = stars.select(F.col("big").alias("node"), F.col("small").alias("component"))
    return members.unionByName(stars.select(F.col("small").alias("node"), F.col("small").alias("component"))).unionByName(
        loops
    ).groupBy("node").agg(F.min("component").alias("component"))
