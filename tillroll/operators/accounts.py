"""Loyalty accounts that several people seem to use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.purchases import member_purchase_lines


def _seconds(time: str) -> Column:
    """Seconds since 1970 of a time without zone, fractions kept."""
    return (F.datediff(F.col(time).cast("date"), F.lit("1970-01-01").cast("date")).cast("decimal(12,0)") * 86_400
            + F.hour(time) * 3600 + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), time))


def shared_account_alerts(lines: DataFrame, stores: DataFrame, minutes: int = 60) -> DataFrame:
    """Members with purchases in two cities at most ``minutes`` apart.

    Time is cut into spans of that length.  Two purchases in one span are near
    enough; of the spans before and after, only the last and the first time per
    set of cities matter.  Each purchase therefore meets at most three short
    lists of cities, however many purchases an account has."""
    cities = (stores.where("city_cn is not null").groupBy("store_code")
              .agg(F.sort_array(F.collect_set("city_cn")).alias("cities")))
    bought = (member_purchase_lines(lines).where("paid_at is not null")
              .select("member_id", "order_id", "store_code", "paid_at").distinct()
              .join(cities, "store_code", "left").withColumn("at", _seconds("paid_at"))
              .withColumn("span", F.floor(F.col("at") / (minutes * 60)).cast("long")))
    seen = (bought.where("cities is not null").groupBy("member_id", "span", "cities")
            .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    around = (seen.withColumn("span", F.explode(F.sequence(F.col("span") - 1, F.col("span") + 1)))
              .groupBy("member_id", "span").agg(F.collect_list(F.struct("cities", "first", "last")).alias("near")))
    length = minutes * 60
    conflict = F.exists("near", lambda x: ~F.arrays_overlap(x["cities"], F.col("cities"))
                        & (x["last"] >= F.col("at") - length) & (x["first"] <= F.col("at") + length))
    judged = bought.join(around, ["member_id", "span"], "left").select(
        "member_id", "paid_at", F.coalesce(conflict, F.lit(False)).alias("conflict"))
    when = F.when(F.col("conflict"), F.col("paid_at"))
    return (judged.groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_if("conflict").alias("conflicting_purchases"),
                 F.min(when).alias("first_conflict_at"), F.max(when).alias("last_conflict_at"))
            .where("conflicting_purchases > 0"))
