"""Connected components of a graph given as a table of edges.

Rounds of large-star and small-star steps re-hang every node below the
smallest neighbour known so far until each component is one star around its
smallest node.  The edge list never grows, and a chain of n nodes takes
about log n rounds.  Both steps are an aggregation with map-side combining
and an equi-join, which adaptive execution can split where one node has very
many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scratch import new_run_folder


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a table in the shared working folder, and a fingerprint
    of its rows by which a round that changed nothing is recognised."""
    path = f"{new_run_folder(edges.sparkSession, 'components')}/edges"
    edges.write.parquet(path)
    table = edges.sparkSession.read.schema("hi long, lo long").parquet(path)
    mark = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
    return table, tuple(mark)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): for every node with a smaller node in reach, the
    smallest one.  Nodes that are absent are the smallest of their own
    component.  Edges with a null end are ignored."""
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    links, mark = _written(edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                           .distinct())
    while mark[0]:
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(
            links.select(F.col("lo").alias("node"), F.col("hi").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("root")).select(
            "node", F.least("node", "root").alias("root"))
        large = (both.join(lowest, "node").where(F.col("near") > F.col("node"))
                 .select(F.col("near").alias("hi"), F.col("root").alias("lo")).distinct())
        below = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (large.join(below, "hi").where(F.col("lo") != F.col("root"))
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                 .unionByName(below.select("hi", F.col("root").alias("lo"))).distinct())
        links, new = _written(small)
        if new == mark:
            break
        mark = new
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
