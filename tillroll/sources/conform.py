"""Conform jobs: check raw tables row by row, quarantine the failures with
the name of the first failed check, and write the conformed tables.

Passing and quarantined rows together are exactly the input: nothing is
deduplicated, added or dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import member_id_from_text
from tillroll.sources.sinks import full_refresh

ORDER_CHECKS = ("blank_order_id", "bad_rrp_flag", "calendar_mismatch")
MEMBER_CHECKS = ("empty_id", "non_digit_id", "out_of_range_id")


def order_detail_failure(lines: DataFrame) -> F.Column:
    """Name of the first failed check of an order line, or null."""
    blank = F.coalesce(F.trim("order_id") == "", F.lit(True))
    bad_flag = ~F.coalesce(F.col("is_rrp_sale").isin(0, 1), F.lit(False))
    mismatch = ~F.coalesce((F.col("solar_year") == F.year("date_id"))
                           & (F.col("solar_month") == F.month("date_id")), F.lit(False))
    return (F.when(blank, F.lit(ORDER_CHECKS[0]))
             .when(bad_flag, F.lit(ORDER_CHECKS[1]))
             .when(mismatch, F.lit(ORDER_CHECKS[2])))


def check_order_detail(lines: DataFrame) -> DataFrame:
    """Order lines with a ``failed_check`` column (null when the row passes)."""
    return lines.withColumn("failed_check", order_detail_failure(lines))


def conform_order_detail(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conformed rows with the input columns, quarantined rows with reason)."""
    checked = check_order_detail(lines)
    good = checked.where(F.col("failed_check").isNull()).select(*lines.columns)
    bad = checked.where(F.col("failed_check").isNotNull())
    return good, bad


def member_id_failure() -> F.Column:
    t = F.trim("member_detail_id")
    return (F.when(F.coalesce(t == "", F.lit(True)), F.lit(MEMBER_CHECKS[0]))
             .when(~t.rlike(r"^[0-9]+\z"), F.lit(MEMBER_CHECKS[1]))
             .when(member_id_from_text("member_detail_id").isNull(), F.lit(MEMBER_CHECKS[2])))


MEMBER_COLUMNS = ("member_id", "gender", "birthday", "beneficiary_birthday", "has_kid",
                  "tier_code", "beneficiary_type", "register_time")


def conform_member_detail(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(member rows with a 64-bit member_id, quarantined rows with reason)."""
    checked = (members.withColumn("failed_check", member_id_failure())
                      .withColumn("member_id", member_id_from_text("member_detail_id")))
    good = checked.where(F.col("failed_check").isNull()).select(*MEMBER_COLUMNS)
    bad = checked.where(F.col("failed_check").isNotNull()).select(*members.columns, "failed_check")
    return good, bad


def write_conformed(good: DataFrame, bad: DataFrame, root: str) -> tuple[str, str]:
    """Write the conformed table and its quarantine as new versions under
    ``root``/conformed and ``root``/quarantine."""
    return (full_refresh(good, f"{root.rstrip('/')}/conformed"),
            full_refresh(bad, f"{root.rstrip('/')}/quarantine"))
