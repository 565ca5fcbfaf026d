"""Member groups linked through shared orders (connected components).

Only orders with two or more members link anyone.  Each of them links its
members to the smallest one, so an order costs one edge per member and never
a pair of members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.components import connected_components


def member_links(lines: DataFrame) -> DataFrame:
    """(member_id, first_member): the members of each shared order and the
    smallest of them."""
    known = lines.where(F.col("member_id").isNotNull() & F.col("order_id").isNotNull())
    shared = (known.groupBy("order_id").agg(F.min("member_id").alias("first_member"), F.max("member_id").alias("last"))
              .where(F.col("first_member") < F.col("last")).select("order_id", "first_member"))
    return known.join(shared, "order_id").select("member_id", "first_member").distinct()


def shared_order_member_groups(lines: DataFrame) -> DataFrame:
    """Members in groups of two or more, with the group's smallest member
    id and its size."""
    reached = connected_components(member_links(lines), "member_id", "first_member")
    firsts = reached.select(F.col("component").alias("node"), "component").distinct()
    labels = reached.unionByName(firsts).select(F.col("node").alias("member_id"), F.col("component").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    return labels.join(sizes, "group_id").select("member_id", "group_id", "members")
