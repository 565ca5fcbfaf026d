"""Purchase-sequence operators: events, lifetime and year-to-date ranks,
first-versus-repeat labels, gaps between purchases and first purchases.

A purchase event is a distinct (member, order, payment time) over purchase
lines.  Ranks are dense ranks of the payment time within the member (and
within the payment year), computed with ``dense_ranks_within`` so that a
shared account holding a large share of all orders is split across tasks
by payment day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import campaign_of, is_purchase
from tillroll.functions.skew import dense_ranks_within
from tillroll.rules import DEFAULT_RULES, Rules


def member_purchase_lines(lines: DataFrame) -> DataFrame:
    """Purchase lines of members."""
    return lines.where(is_purchase() & F.col("member_id").isNotNull())


def purchase_events(lines: DataFrame) -> DataFrame:
    """Distinct (member_id, order_id, paid_at) over members' purchase lines."""
    return member_purchase_lines(lines).select("member_id", "order_id", "paid_at").distinct()


def order_ranks(events: DataFrame) -> DataFrame:
    """Lifetime and year-to-date dense ranks of each event's payment time.

    Equal times share a rank without gaps.  A null payment time ranks after
    all of the member's times; for the year-to-date rank the null year is a
    group of its own, so it ranks 1 there.  Both follow from ordering by
    (time is null, time), bucketed by (time is null, day), in one pass.
    """
    unknown = F.col("paid_at").isNull()
    keyed = events.select("member_id", "order_id", "paid_at",
                          F.struct(unknown.alias("u"), F.col("paid_at").alias("t")).alias("_order"))
    # The year is part of the bucket, not a column of the events, so that both
    # steps of the ranking read the same columns and share one shuffle.
    ranked = dense_ranks_within(
        keyed, ["member_id"], "_order", {"order_rank": [], "order_rank_ytd": ["_bucket.y"]},
        bucket=F.struct(unknown.alias("u"), F.to_date("paid_at").alias("d"), F.year("paid_at").alias("y")))
    return ranked.select("member_id", "order_id", "paid_at", "order_rank", "order_rank_ytd")


def lifetime_stage(rank: str = "order_rank") -> F.Column:
    return (F.when(F.col("member_id").isNull(), F.lit("non_member"))
             .when(F.col(rank) == 1, F.lit("lifetime_initial"))
             .when(F.col(rank) >= 2, F.lit("lifetime_repurchase")))


def ytd_stage(rank: str = "order_rank_ytd") -> F.Column:
    return (F.when(F.col("member_id").isNull(), F.lit("non_member"))
             .when(F.col(rank) == 1, F.lit("ytd_initial"))
             .when(F.col(rank) >= 2, F.lit("ytd_repurchase")))


def purchase_sequence(lines: DataFrame) -> DataFrame:
    """Every purchase event with both ranks and both stage labels."""
    return order_ranks(purchase_events(lines)).select(
        "member_id", "order_id", "paid_at", "order_rank", "order_rank_ytd",
        lifetime_stage().alias("stage"), ytd_stage().alias("stage_ytd"))


def attach_order_sequence(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the ranks to lines by member, order and payment time.  Lines of
    non-members, or with a null payment time, get null ranks; a
    non-effective line inherits the rank of its event."""
    r = ranks.where(F.col("paid_at").isNotNull()).select(
        "member_id", "order_id", "paid_at", "order_rank", "order_rank_ytd")
    return lines.join(r, ["member_id", "order_id", "paid_at"], "left")


def member_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Days between each member's consecutive distinct purchase dates.

    The window runs over distinct (member, date) pairs, which fold on the
    map side; a member holds at most one row per calendar day however many
    lines the account has, so even a shared account is a small partition.
    """
    dates = member_purchase_lines(lines).select("member_id", F.col("date_id").alias("purchase_date")).distinct()
    prev = F.lag("purchase_date").over(Window.partitionBy("member_id").orderBy("purchase_date"))
    return (dates.withColumn("prev_date", prev)
            .select("member_id", "purchase_date", "prev_date",
                    F.datediff("purchase_date", "prev_date").alias("gap_days")))


def first_order_product_line(lines: DataFrame) -> DataFrame:
    """Each member's first purchase date and the line with the most units
    on it (ties to the smallest text; null when no line is known).

    Units fold by member, date and line, and the smallest (date, no line,
    most units, line) of a member is the answer: one scan, and both
    steps combine on the map side."""
    units = (member_purchase_lines(lines).groupBy("member_id", "date_id", "product_line")
             .agg(F.sum("sales_qty").alias("units")))
    first = F.min(F.struct(F.col("date_id").isNull().alias("undated"), "date_id",
                           F.col("product_line").isNull().alias("unnamed"),
                           F.coalesce(-F.col("units"), F.lit(2 ** 62)).alias("fewest"), "product_line"))
    return (units.groupBy("member_id").agg(first.alias("first"))
            .select("member_id", F.col("first.date_id").alias("first_date"),
                    F.col("first.product_line").alias("first_line")))


def member_rfm(lines: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary value per member before ``as_of``."""
    buys = member_purchase_lines(lines).where(F.col("date_id") < F.lit(as_of))
    return (buys.groupBy("member_id")
            .agg(F.max("date_id").alias("last_date"),
                 F.countDistinct("order_id").alias("orders"),
                 F.sum("rrp_amount").alias("amount"))
            .select("member_id", "last_date",
                    F.datediff(F.lit(as_of), "last_date").alias("recency_days"),
                    "orders", "amount"))


def member_cohort_retention(lines: DataFrame) -> DataFrame:
    """Active members per first-purchase month and months since."""
    months = (member_purchase_lines(lines)
              .select("member_id", F.trunc("date_id", "month").alias("month")).distinct())
    cohort = months.groupBy("member_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    return (months.join(cohort, "member_id")
            .groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_members"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_members", "cohort_size"))


def first_purchase_times(lines: DataFrame) -> DataFrame:
    """Each member's earliest payment time over purchase lines."""
    return (member_purchase_lines(lines).where(F.col("paid_at").isNotNull())
            .groupBy("member_id").agg(F.min("paid_at").alias("first_paid_at")))


def store_member_acquisition(lines: DataFrame) -> DataFrame:
    """Members per store and year whose first purchase was made there."""
    buys = member_purchase_lines(lines).where(F.col("paid_at").isNotNull())
    first = first_purchase_times(lines)
    acquired = (buys.select("member_id", "paid_at", "store_code")
                .join(first.withColumnRenamed("first_paid_at", "paid_at"), ["member_id", "paid_at"])
                .select("member_id", "store_code", F.year("paid_at").alias("first_year")).distinct())
    return acquired.groupBy("store_code", "first_year").agg(F.count(F.lit(1)).alias("new_members"))


def campaign_repurchase_rate(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First purchases versus repurchases per campaign of purchase date."""
    buys = member_purchase_lines(lines).where(F.col("paid_at").isNotNull())
    events = (buys.groupBy("member_id", "order_id", "paid_at")
              .agg(F.min("date_id").alias("purchase_date")))
    # Joined on (member, first time) rather than member alone, so a shared
    # account's many events do not meet in one task.
    first = (events.groupBy("member_id").agg(F.min("paid_at").alias("paid_at"))
             .withColumn("_initial", F.lit(1)))
    labelled = (events.join(first, ["member_id", "paid_at"], "left")
                .select(campaign_of("purchase_date", rules).alias("campaign"),
                        F.coalesce("_initial", F.lit(0)).alias("_initial")))
    return (labelled.groupBy("campaign")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("_initial").cast("bigint").alias("initial"))
            .select("campaign", "purchases", "initial",
                    (F.col("purchases") - F.col("initial")).alias("repurchases"),
                    ((F.col("purchases") - F.col("initial")) / F.col("purchases"))
                    .cast("double").alias("repurchase_share")))
