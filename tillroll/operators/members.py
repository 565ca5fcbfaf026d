"""Member operators: id conforming, child records, shopper segments, the
member profile and the reporting table's member columns.

Per-member choices (the preferred child record, the shopper segment) are
aggregations, not windows: partial aggregation folds a member's rows on the
map side, so a shared account holding millions of lines costs one row per
task instead of one oversized window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import kid_age_band, member_age_band, member_id_from_text, years_between
from tillroll.operators.history import purchase_history, segment_from_history
from tillroll.rules import DEFAULT_RULES, Rules


def conform_member_ids(members: DataFrame) -> DataFrame:
    """Member rows with a 64-bit ``member_id`` read from the text id; rows
    whose id is not all digits (or overflows) are dropped."""
    return (members.withColumn("member_id", member_id_from_text("member_detail_id"))
                   .where(F.col("member_id").isNotNull()))


def member_has_child(members: DataFrame, history: DataFrame) -> DataFrame:
    """'has kid' when the member declared a child or has any child record,
    whatever its status; else 'no kid'.  One row per member row."""
    kids = (history.where(F.col("person_type") == 2)
            .select(F.col("member_detail_id").alias("member_id"), F.lit(True).alias("_kid"))
            .distinct())
    return (conform_member_ids(members).select("member_id", "has_kid")
            .join(kids, "member_id", "left")
            .select("member_id",
                    F.when((F.col("has_kid") == 1) | F.col("_kid").isNotNull(), F.lit("has kid"))
                     .otherwise(F.lit("no kid")).alias("has_child")))


def preferred_child_record(history: DataFrame, as_of: dt.date = DEFAULT_RULES.as_of_date,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One child record per member: status 2 first, then the latest creation
    time, then the latest birthday (nulls last), then the highest status.
    Adds the child's age in whole run years and its band."""
    candidates = history.where((F.col("person_type") == 2)
                               & F.col("birthday_status").isNotNull()
                               & (F.col("birthday_status") != 0))
    # Max of a struct is a top-1 per group that folds on the map side; the
    # not-null flags put null times and birthdays last.
    best = F.max(F.struct(
        (F.col("birthday_status") == 2).alias("s2"),
        F.col("create_time").isNotNull().alias("has_t"),
        F.col("create_time").alias("t"),
        F.col("birthday").isNotNull().alias("has_b"),
        F.col("birthday").alias("b"),
        F.col("birthday_status").alias("s"),
    )).alias("best")
    chosen = candidates.groupBy(F.col("member_detail_id").alias("member_id")).agg(best)
    kid_age = years_between(as_of, "best.b")
    return chosen.select(
        "member_id",
        F.col("best.b").alias("birthday"),
        F.col("best.s").alias("birthday_status"),
        kid_age.alias("kid_age"),
        kid_age_band(kid_age, rules).alias("kid_age_band"),
    )


def shopper_segment(lines: DataFrame, adult: DataFrame) -> DataFrame:
    """Kids-only, adult-only or both, per buying member, from all their
    purchase lines (every distributor and date)."""
    return segment_from_history(purchase_history(lines, adult))


def tier_remap(tier: str = "tier_code", rules: Rules = DEFAULT_RULES) -> F.Column:
    """Merge mapped tiers (exact text); others pass through unchanged."""
    expr = None
    for src, dst in rules.tier_mapping:
        cond = F.col(tier) == src
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return F.col(tier) if expr is None else expr.otherwise(F.col(tier))


def gender_label(code: str = "gender") -> F.Column:
    return (F.when(F.col(code) == 1, F.lit("male"))
             .when(F.col(code) == 2, F.lit("female"))
             .when(F.col(code) == 0, F.lit("gender_unknown")))


def member_demographics(members: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gender, age, age band, tier and birthday-on-file flag per member row."""
    age = years_between(rules.as_of_date, "birthday")
    return conform_member_ids(members).select(
        "member_id", "has_kid",
        gender_label().alias("gender"),
        age.alias("age"),
        member_age_band(age, rules).alias("age_band"),
        tier_remap("tier_code", rules).alias("tier"),
        F.when(F.col("beneficiary_birthday").isNotNull(), F.lit("Y")).otherwise(F.lit("N"))
         .alias("birthday_on_file"),
    )


def member_attributes(members: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Demographics and child flag, one row per member row."""
    kids = (history.where(F.col("person_type") == 2)
            .select(F.col("member_detail_id").alias("member_id"), F.lit(True).alias("_kid"))
            .distinct())
    has_child = (F.when((F.col("has_kid") == 1) | F.col("_kid").isNotNull(), F.lit("has kid"))
                  .otherwise(F.lit("no kid")))
    return (member_demographics(members, rules).join(kids, "member_id", "left")
            .select("member_id", "gender", "age", "age_band", has_child.alias("has_child"), "tier", "birthday_on_file"))


def member_profile(members: DataFrame, history: DataFrame, segments: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One profile row per member row; the segment is null without purchases."""
    return (member_attributes(members, history, rules).join(segments, "member_id", "left")
            .select("member_id", "gender", "age", "age_band", "has_child", "shopper_segment", "tier", "birthday_on_file"))


def masked_member_columns(df: DataFrame) -> DataFrame:
    """Replace profile columns by 'non_member' on non-member rows and fill
    the defaults of members without a profile or child record."""
    non_member = F.col("member_id").isNull()

    def mask(c: str) -> F.Column:
        return F.when(non_member, F.lit("non_member")).otherwise(F.col(c).cast("string")).alias(c)

    replaced = {"gender", "age", "has_child", "shopper_segment", "tier",
                "age_band", "birthday_on_file", "kid_age_band"}
    return df.select(
        *[c for c in df.columns if c not in replaced],
        mask("gender"), mask("age"), mask("has_child"),
        F.coalesce("kid_age_band", F.lit("unknown")).alias("kid_age_band"),
        mask("shopper_segment"),
        F.coalesce("age_band", F.lit("age_unknown")).alias("age_band"),
        F.coalesce("birthday_on_file", F.lit("N")).alias("birthday_on_file"),
        mask("tier"),
    )


def mart_member_columns(lines: DataFrame, profile: DataFrame, child: DataFrame) -> DataFrame:
    """Member columns of the reporting table per distinct buyer on the given
    lines (null included), fanned out by repeated profile rows."""
    buyers = lines.select("member_id").distinct()
    joined = (buyers.join(profile, "member_id", "left")
                    .join(child.select("member_id", "kid_age_band"), "member_id", "left"))
    return masked_member_columns(joined).select(
        "member_id", "gender", "age", "has_child", "kid_age_band", "shopper_segment",
        "age_band", "birthday_on_file", "tier")


def new_since_launch(launch_col: str = "launch_day", rules: Rules = DEFAULT_RULES) -> F.Column:
    """'new_member' when the buyer joined on or after the product's launch
    through a matching signup channel; non-members are 'non_member'."""
    new = (F.col("join_date") >= F.col(launch_col)) & F.col("reg_channel").contains(rules.signup_channel_token)
    return (F.when(F.col("member_id").isNull(), F.lit("non_member"))
             .when(F.coalesce(new, F.lit(False)), F.lit("new_member"))
             .otherwise(F.lit("existing_member")))


def new_this_year(rules: Rules = DEFAULT_RULES) -> F.Column:
    """Decode the upstream year-to-date status; other texts give null."""
    s = F.col("ytd_member_status")
    return (F.when(F.col("member_id").isNull(), F.lit("non_member"))
             .when(s == rules.ytd_new_status, F.lit("new_member"))
             .when(s == rules.ytd_existing_status, F.lit("existing_member")))


def line_member_status(lines: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """New-versus-existing labels per line, by launch and by year-to-date
    status.  Lines fan out by repeated catalogue rows."""
    launch = products.select("sku_id", F.coalesce("on_street_date", "launch_date").alias("launch_day"))
    return (lines.join(launch, "sku_id", "left")
            .select("order_id", "sku_id", "member_id", "date_id",
                    new_since_launch("launch_day", rules).alias("new_since_launch"),
                    new_this_year(rules).alias("new_this_year")))


def member_tier_age_matrix(members: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct members per loyalty tier and age band."""
    return (member_demographics(members, rules)
            .groupBy("tier", "age_band")
            .agg(F.countDistinct("member_id").alias("members")))


def member_id_spelling_conflicts(members: DataFrame) -> DataFrame:
    """Member ids listed more than once, with how many spellings and tiers."""
    return (conform_member_ids(members).groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("member_detail_id").alias("spellings"),
                 F.countDistinct("tier_code").alias("tiers"))
            .where(F.col("rows") >= 2))
