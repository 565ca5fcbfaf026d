"""The loyalty tier a member held on a day, from periods that may overlap.

A period covers its first and last day; one without a last day never ends.
Where several cover a day, the one that began last counts, then the one that
ends last, then the greatest tier.  A member's different periods are folded
into one array, so looking up a day is an expression on a row and no join
multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import is_reportable
from tillroll.operators.members import tier_remap
from tillroll.rules import DEFAULT_RULES, Rules

#: Stands for the end of a period that never ends.
NEVER = dt.date(9999, 12, 31)


def tier_periods(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(member_id, periods) per member; repeated rows count once."""
    period = F.struct("valid_from", F.coalesce("valid_to", F.lit(NEVER)).alias("valid_to"), F.col("tier_code").isNotNull().alias("named"),
                      "tier_code", tier_remap("tier_code", rules).alias("tier"))
    return (history.where("valid_to is null or valid_to >= valid_from")
            .groupBy(F.col("member_detail_id").alias("member_id")).agg(F.collect_set(period).alias("periods")))


def period_on(day: Column, periods: str = "periods") -> Column:
    """The period that decides the tier on a day; null if none covers it."""
    return F.array_max(F.filter(periods, lambda p: (p["valid_from"] <= day) & (p["valid_to"] >= day)))


def line_tier_at_sale(lines: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reportable lines with the tier their member held on the sale date.

    Tiers are looked up once per member and date.  The lines then meet them by
    both, so the lines of a shared account spread over its dates; those of
    non-members need no lookup and don't move."""
    rows = lines.where(is_reportable(rules.excluded_distributors)).select(
        "order_id", "sku_id", "member_id", "date_id", "sales_qty", "rrp_amount")
    members = rows.where(F.col("member_id").isNotNull())
    tiers = (members.select("member_id", "date_id").distinct().join(tier_periods(history, rules), "member_id")
             .select("member_id", "date_id", period_on(F.col("date_id"))["tier"].alias("tier_at_sale")))
    return (members.join(tiers, ["member_id", "date_id"], "left")
            .select(*rows.columns, "tier_at_sale")
            .unionByName(rows.where(F.col("member_id").isNull()).withColumn("tier_at_sale", F.lit("non_member"))))


def member_tier_migration(history: DataFrame, as_of: dt.date = DEFAULT_RULES.as_of_date,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Members per pair of tiers on the first and the last day of each year
    that ended before ``as_of``."""
    began = F.year(F.array_min(F.transform("periods", lambda p: p["valid_from"])))
    last = F.lit(as_of.year - 1)
    years = tier_periods(history, rules).where(began <= last).select("periods", F.explode(F.sequence(began, last)).alias("year"))
    ends = years.select("year", period_on(F.make_date("year", F.lit(1), F.lit(1))).alias("start"),
                        period_on(F.make_date("year", F.lit(12), F.lit(31))).alias("end"))
    return (ends.where("start is not null or end is not null")
            .groupBy("year", F.col("start.tier").alias("start_tier"), F.col("end.tier").alias("end_tier"))
            .agg(F.count(F.lit(1)).alias("members")))
