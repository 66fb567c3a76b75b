"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrace.llm.shared import join_groups, settle


def components(links: DataFrame) -> DataFrame:
    """The root of every linked node: columns node and root, the smallest node of its component.

    ``links`` has two columns of node numbers; order, repeats and self-links don't matter.
    Alternates two steps that hang a node's neighbours on the smallest of them, the larger
    neighbours first and then the smaller, until every component is a star.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = settle(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    before = None
    while before != (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 998_244_353)).first()):
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = join_groups(both, lowest, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = join_groups(edges, lowest, ["a"]).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = settle(hung.distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
