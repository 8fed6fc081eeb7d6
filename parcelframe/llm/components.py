"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones) to its smallest one."""
    if larger:
        # Both ends of a link are neighbours of each other; the link table is read once for that.
        near = edges.select(F.explode(F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
    else:
        near = edges
    hubs = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    links = near.where("b > a" if larger else "true").join(hubs, "a").select(F.col("b").alias("x"), "m")
    if not larger:
        links = links.unionByName(hubs.select(F.col("a").alias("x"), "m"))
    return links.where("x <> m").select(
        F.greatest("x", "m").alias("a"), F.least("x", "m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; loops and nulls are left
    out, and repeated links count once.  Returns ``node, component`` for every node with a
    link to another node.  Alternating star steps shorten all paths to a star around the
    smallest node in a number of steps that grows with the logarithm of the path lengths.
    Every step is written to the shared folder, so a lost executor costs one step at most.
    """
    current = materialize(
        edges.select("a", "b").where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    # The links form stars once no node is linked to two smaller ones or stands in between.
    while not _are_stars(current):
        current = materialize(_star(materialize(_star(current, larger=True), "links"), larger=False), "links")
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    hubs = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(hubs)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either the smaller end of all its links or the larger end of one."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or (up = 1 and down = 1)").isEmpty()


def merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of ``members`` (``node, component``) after more ``edges`` between nodes.

    Only links between components are followed, so the work grows with the new links.
    """
    ends = edges
    for end in "ab":
        known = members.select(F.col("node").alias(end), F.col("component").alias("_of"))
        ends = ends.join(known, end, "left").withColumn(f"_{end}", F.coalesce("_of", end)).drop("_of")
    joined = connected_components(ends.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    into = joined.select(F.col("node").alias("component"), F.col("component").alias("_into"))
    moved = members.join(into, "component", "left").select("node", F.coalesce("_into", "component").alias("component"))
    # Nodes without links so far are components of their own, named after themselves.
    new = joined.join(members.select("node"), "node", "left_anti")
    return materialize(moved.unionByName(new), "members")
