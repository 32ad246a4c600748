"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) to (node, root): root is the smallest node of the component. Nodes without links don't appear.

    Alternates two steps that keep components and shorten paths: each node's
    larger neighbours, then its smaller ones, are linked with the smallest
    node it knows. It ends when nothing moves, after a number of rounds about
    logarithmic in the graph's size. Minima are aggregated before any join,
    and each round is written, so no lineage builds up.
    """
    edges = materialize(links.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                                   F.col("m").alias("v")).where(F.col("u") != F.col("v")).distinct())
        edges = materialize(smaller, "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
