"""Sales figures at every level of a set of dimensions.

Units and amounts of coarser levels are sums over finer ones, but distinct
members and orders are not.  Instead of repeating each line once per level,
lines are folded first: amounts per combination of values, and for each order
and each member the set of combinations it occurs in.  Such a set counts once
for every different value it shows at a level.  Orders with the same set are
counted together, and most orders share theirs with many others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import campaign_of, is_effective, is_reportable
from tillroll.rules import DEFAULT_RULES, Rules

DIMENSIONS = ("solar_year", "campaign", "distributor_name", "product_line")
FIGURES = ("members", "orders", "units", "amount")


def _levels(dimensions: Sequence[str]) -> list[Callable[[Column], Column]]:
    """For each level, what a combination shows there."""
    def shown(chosen: tuple[str, ...]) -> Callable[[Column], Column]:
        return lambda cell: F.struct(F.lit(",".join(chosen)).alias("grouped_by"), *[
            (cell[d] if d in chosen else F.when(F.lit(False), cell[d])).alias(d) for d in dimensions])

    return [shown(s) for n in range(len(dimensions) + 1) for s in combinations(dimensions, n)]


def sales_dashboard_cube(lines: DataFrame, rules: Rules = DEFAULT_RULES, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Distinct members and orders, units and amount of effective reportable
    lines for every subset of ``dimensions``.  ``grouped_by`` names the subset,
    so an unknown value isn't mistaken for all values."""
    rows = (lines.where(is_reportable(rules.excluded_distributors) & is_effective())
            .withColumn("campaign", campaign_of("date_id", rules)))
    cell, levels = F.struct(*dimensions), _levels(dimensions)

    def distinct(key: str) -> DataFrame:
        sets = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_set(cell)).alias("cells"))
        # Each level by itself, since the time to find different structs grows with their square.
        shown = F.flatten(F.array(*[F.array_distinct(F.transform("cells", level)) for level in levels]))
        return (sets.groupBy("cells").agg(F.count(F.lit(1)).alias("n"))
                .select(F.explode(shown).alias("level"), "n").groupBy("level").agg(F.sum("n").alias("n")))

    sums = (rows.groupBy(cell.alias("cell")).agg(F.sum("sales_qty").alias("units"), F.sum("rrp_amount").alias("amount"))
            .select(F.explode(F.array(*[level(F.col("cell")) for level in levels])).alias("level"), "units", "amount"))
    parts = (distinct("member_id").withColumnRenamed("n", "members")
             .unionByName(distinct("order_id").withColumnRenamed("n", "orders"), allowMissingColumns=True)
             .unionByName(sums, allowMissingColumns=True))
    return parts.groupBy("level").agg(*[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in FIGURES]).select(
        "level.*", "members", "orders", "units", F.col("amount").cast("decimal(28,2)").alias("amount"))
