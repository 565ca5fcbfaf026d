"""Products to offer to members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.products import product_min_age
from tillroll.operators.purchases import member_purchase_lines


def birthday_offer_list(children: DataFrame, lines: DataFrame, products: DataFrame, assortment: DataFrame,
                        as_of: dt.date, days: int = 30, offers: int = 3) -> DataFrame:
    """Members whose child (``children``: member_id, birthday) has a birthday
    within ``days`` days from ``as_of``, each with the products that most
    members bought for a child of the new age.

    Products the member has bought, retired ones, those outside the catalogue
    and those for older children are left out.  The products of an age form one
    ranked list, no longer than the catalogue, of which each member takes the
    first ones left."""
    born = children.where("birthday is not null").select("member_id", "birthday")
    years = F.lit(as_of.year) - F.year("birthday")
    this_year = F.add_months("birthday", years * 12)  # 29 February becomes 28 in common years
    past = (this_year < F.lit(as_of)).cast("int")
    soon = (born.select("member_id", F.add_months("birthday", (years + past) * 12).alias("birthday_on"),
                        (years + past).alias("new_age"))
            .where((F.col("new_age") > 0) & (F.col("birthday_on") < F.date_add(F.lit(as_of), days))))
    bought = member_purchase_lines(lines).where("sku_id is not null")
    offered = (product_min_age(products).where("sku_id is not null").groupBy("sku_id").agg(F.max("min_age").alias("min_age"))
               .join(assortment.where("product_status = 'retired'").select("sku_id"), "sku_id", "left_anti"))
    popular = (bought.select("member_id", "sku_id", F.year("date_id").alias("year")).distinct().join(born, "member_id")
               .groupBy((F.col("year") - F.year("birthday")).alias("new_age"), "sku_id")
               .agg(F.count_distinct("member_id").alias("buyers"))
               .join(offered, "sku_id").where("new_age > 0 and (min_age is null or min_age <= new_age)")
               .groupBy("new_age").agg(F.sort_array(F.collect_list(
                   F.struct((-F.col("buyers")).alias("order"), "sku_id", "buyers"))).alias("ranked")))
    owned = bought.join(soon, "member_id", "left_semi").groupBy("member_id").agg(F.collect_set("sku_id").alias("owned"))
    left = F.filter("ranked", lambda x: ~F.array_contains(F.coalesce("owned", F.array().cast("array<bigint>")), x["sku_id"]))
    return (soon.join(owned, "member_id", "left").join(popular, "new_age")
            .select("member_id", "birthday_on", "new_age", F.posexplode(F.slice(left, 1, offers)).alias("nth", "offer"))
            .select("member_id", "birthday_on", "new_age", (F.col("nth") + 1).alias("rank"), "offer.sku_id", "offer.buyers"))
