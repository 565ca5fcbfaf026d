"""Who and what is active when: the member base month by month, and days on
which a store sent nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.purchases import member_purchase_lines


def member_base_movement(lines: DataFrame, window_months: int = 12) -> DataFrame:
    """Active, new, won-back and lapsed members per calendar month.

    A purchase keeps a member active for ``window_months`` months, its own
    included.  A member's purchase months are merged into stretches without a
    break; each stretch adds one where it starts and takes one off after its
    end, so the active members of a month are a running sum over months."""
    number = (F.year("date_id") * 12 + F.month("date_id") - 1).cast("int")
    months = member_purchase_lines(lines).select("member_id", number.alias("m")).distinct()
    in_order = Window.partitionBy("member_id").orderBy("m")
    near = (months.withColumn("before", F.lag("m").over(in_order)).withColumn("after", F.lead("m").over(in_order)))
    starts = F.when(F.col("before").isNull(), F.struct(F.col("m").alias("m"), F.lit("new").alias("kind"))).when(
        F.col("m") - F.col("before") > window_months, F.struct("m", F.lit("back").alias("kind")))
    ends = F.when(F.col("after").isNull() | (F.col("after") - F.col("m") > window_months),
                  F.struct((F.col("m") + window_months).alias("m"), F.lit("lapsed").alias("kind")))
    changes = (near.select(F.explode(F.array_compact(F.array(starts, ends))).alias("c")).groupBy("c.m")
               .agg(*[F.count_if(F.col("c.kind") == k).alias(k) for k in ("new", "back", "lapsed")]))
    span = months.agg(F.min("m").alias("first"), F.max("m").alias("last"))
    every = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("m"))
    filled = every.join(changes, "m", "left").select("m", *[F.coalesce(k, F.lit(0)).alias(k) for k in ("new", "back", "lapsed")])
    # One row per month of the calendar.
    so_far = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        F.sum(F.col("new") + F.col("back") - F.col("lapsed")).over(so_far).alias("active_members"),
        F.col("new").alias("new_members"), F.col("back").alias("won_back"), "lapsed")


def store_silent_periods(lines: DataFrame) -> DataFrame:
    """Unbroken runs of days without any line of a store, from its first day
    to the last day of the whole table.  A run that reaches the latter is
    ongoing."""
    days = lines.select("store_code", "date_id").distinct()
    last = lines.agg(F.max("date_id")).scalar()
    following = F.lead("date_id").over(Window.partitionBy("store_code").orderBy("date_id"))
    return (days.withColumn("next", following)
            .select("store_code", F.date_add("date_id", 1).alias("silent_from"),
                    F.coalesce(F.date_sub("next", 1), last).alias("silent_to"), F.col("next").isNull().alias("ongoing"))
            .where("silent_from <= silent_to")
            .select("store_code", "silent_from", "silent_to",
                    (F.datediff("silent_to", "silent_from") + 1).alias("days"), "ongoing"))
