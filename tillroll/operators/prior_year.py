"""Prior-year purchase flags.

Each flag asks whether the same member has purchase lines in the calendar
year before a sale's year.  All of them come from the folded purchase
history (``tillroll.operators.history``) keyed by (member, year + 1), then
one equi-join; no correlated subquery and no range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import yes_no
from tillroll.operators.history import member_year_from_history, purchase_history, same_line_from_history
from tillroll.rules import DEFAULT_RULES


def attach_prior_year_flags(df: DataFrame, same_line: DataFrame, member_year: DataFrame) -> DataFrame:
    """Add the four prior-year flags to rows with member_id, sale_year and
    product_line; rows of non-members get 'N'."""
    out = (df.join(same_line, ["member_id", "sale_year", "product_line"], "left")
             .join(member_year, ["member_id", "sale_year"], "left"))
    return (out.withColumn("same_line_last_year", yes_no(F.col("_same_line")))
               .withColumn("adult_last_year", yes_no(F.col("_adult_ly")))
               .withColumn("kids_last_year", yes_no(F.col("_kids_ly")))
               .withColumn("core_last_year", yes_no(F.col("_core_ly")))
               .drop("_same_line", "_adult_ly", "_kids_ly", "_core_ly"))


def prior_year_line_flags(lines: DataFrame, reportable: DataFrame) -> DataFrame:
    """Same-line-last-year flag per distinct reportable (member, year, line)."""
    keys = (reportable.where(F.col("member_id").isNotNull())
            .select("member_id", F.year("date_id").alias("sale_year"), "product_line").distinct())
    same_line = same_line_from_history(purchase_history(lines))
    return (keys.join(same_line, ["member_id", "sale_year", "product_line"], "left")
            .select("member_id", "sale_year", "product_line",
                    yes_no(F.col("_same_line")).alias("same_line_last_year")))


def prior_year_member_flags(lines: DataFrame, reportable: DataFrame, adult: DataFrame,
                            core_lines: Sequence[str] = DEFAULT_RULES.core_lines) -> DataFrame:
    """Adult, kids and core-line flags per distinct reportable (member, year)."""
    keys = (reportable.where(F.col("member_id").isNotNull())
            .select("member_id", F.year("date_id").alias("sale_year")).distinct())
    summary = member_year_from_history(purchase_history(lines, adult, core_lines), adult)
    return (keys.join(summary, ["member_id", "sale_year"], "left")
            .select("member_id", "sale_year",
                    yes_no(F.col("_adult_ly")).alias("adult_last_year"),
                    yes_no(F.col("_kids_ly")).alias("kids_last_year"),
                    yes_no(F.col("_core_ly")).alias("core_last_year")))
