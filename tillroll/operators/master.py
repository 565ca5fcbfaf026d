"""One record per member out of all tables that know something about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dated(value: str, time: str, rank: int, known: Column | None = None) -> Column:
    """A candidate for a member's value, so that the greatest is the one to
    take: from the table of higher rank, then the latest (without time last),
    then the greatest value.  Null for an unknown value."""
    usable = F.col(value).isNotNull() if known is None else F.col(value).isNotNull() & known
    at = F.col(time).cast("timestamp_ntz")
    return F.when(usable, F.struct(F.lit(rank).alias("rank"), at.isNotNull().alias("timed"), at.alias("at"),
                                   F.col(value).alias("value")))


def member_master(conformed: DataFrame, birthdays: DataFrame, tiers: DataFrame, lines: DataFrame) -> DataFrame:
    """Gender, birthday, child flag, tier and joining date of every member in any
    of the tables; ``conformed`` is the member table with 64-bit ids.

    The member table comes first; birthday and tier histories fill what it
    lacks.  The joining date is the earliest on order lines, else that of the
    first registration.  All tables are folded in one aggregation, so an account
    with very many order lines sends one row per task."""
    declared = conformed.select(
        "member_id", _dated("gender", "register_time", 1).alias("gender"), _dated("birthday", "register_time", 1).alias("birthday"),
        _dated("has_kid", "register_time", 1).alias("has_kid"), _dated("tier_code", "register_time", 1).alias("tier_code"),
        "register_time")
    own = F.coalesce((F.col("person_type") == 1) & (F.col("birthday_status") != 0), F.lit(False))
    recorded = birthdays.select(F.col("member_detail_id").alias("member_id"),
                                _dated("birthday", "create_time", 0, own).alias("birthday"))
    held = tiers.select(F.col("member_detail_id").alias("member_id"), _dated("tier_code", "valid_from", 0).alias("tier_code"))
    known = declared
    for part in (recorded, held, lines.select("member_id", "join_date")):
        known = known.unionByName(part, allowMissingColumns=True)
    latest = [F.max(c)["value"].alias(c) for c in ("gender", "birthday", "has_kid", "tier_code")]
    return (known.where("member_id is not null").groupBy("member_id")
            .agg(*latest, F.coalesce(F.min("join_date"), F.min("register_time").cast("date")).alias("join_date")))
