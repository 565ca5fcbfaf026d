"""What stores sell: growth of comparable stores, and gaps in their range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import is_purchase
from tillroll.operators.reports import AMOUNT


def comparable_store_sales(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly purchase amount of stores that also traded a year earlier, next
    to their amount then.

    A store counts in a month if it has purchases in both months and was open
    on the first day of the earlier one; stores without an opening date never
    do.  Each store month is aggregated once and then serves as this year's
    figure of its own month and as last year's of the month a year later."""
    amount = F.coalesce(F.sum("rrp_amount"), F.lit(0)).cast(AMOUNT)
    monthly = (lines.where(is_purchase()).groupBy("store_code", F.trunc("date_id", "month").alias("sold_in"))
               .agg(amount.alias("sold")))
    uses = F.array(F.struct(F.col("sold_in").alias("month"), F.col("sold").alias("now"), F.lit(None).cast(AMOUNT).alias("before")),
                   F.struct(F.add_months("sold_in", 12).alias("month"), F.lit(None).cast(AMOUNT).alias("now"),
                            F.col("sold").alias("before")))
    both = (monthly.select("store_code", F.explode(uses).alias("u")).groupBy("store_code", "u.month")
            .agg(F.max("u.now").alias("now"), F.max("u.before").alias("before"))
            .where("now is not null and before is not null"))
    opened = stores.groupBy("store_code").agg(F.min("open_date").alias("opened"))
    return (both.join(opened, "store_code").where(F.col("opened") <= F.add_months("month", -12))
            .groupBy("month").agg(F.count(F.lit(1)).alias("stores"), F.sum("now").cast(AMOUNT).alias("amount"),
                                  F.sum("before").cast(AMOUNT).alias("prior_amount"))
            .withColumn("growth", F.when(F.col("prior_amount") != 0, F.col("amount").cast("double")
                                         / F.col("prior_amount").cast("double") - 1)))


def store_assortment_gaps(lines: DataFrame, geography: DataFrame, assortment: DataFrame, first: dt.date,
                          last: dt.date) -> DataFrame:
    """Products that a store doesn't sell but at least half of its peers do.

    Peers are the other selling stores that share a city tier with it in
    ``geography``.  Stores with the same tiers have the same peers, themselves
    aside, so sellers are counted per set of tiers and product; only products
    that half of such a set sells meet its stores."""
    sold = (lines.where(is_purchase() & F.col("date_id").between(first, last) & F.col("sku_id").isNotNull())
            .groupBy("store_code", "sku_id").agg(F.sum("sales_qty").alias("units"), F.max("sales_qty").alias("most"))
            .where("most > 0").select("store_code", "sku_id", "units"))
    tiers = (geography.where("city_tier is not null").groupBy("store_code")
             .agg(F.sort_array(F.collect_set("city_tier")).alias("tiers")))
    selling = sold.select("store_code").distinct().join(tiers, "store_code")
    sizes = selling.groupBy("tiers").agg(F.count(F.lit(1)).alias("stores"))
    each_tier = sizes.select("tiers", "stores", F.explode("tiers").alias("tier"))
    related = (each_tier.select("tiers", "tier").join(each_tier.select(F.col("tiers").alias("others"), "stores", "tier"), "tier")
               .select("tiers", "others", "stores").distinct())
    peers = related.groupBy("tiers").agg((F.sum("stores") - 1).alias("peers"))
    sellers = (sold.join(selling, "store_code").groupBy(F.col("tiers").alias("others"), "sku_id")
               .agg(F.count(F.lit(1)).alias("sellers"), F.sum("units").alias("units")))
    retired = assortment.where("product_status = 'retired'").select("sku_id")
    usual = (sellers.join(related, "others").groupBy("tiers", "sku_id")
             .agg(F.sum("sellers").alias("selling_peers"), F.sum("units").alias("peer_units"))
             .join(peers, "tiers").where("2 * selling_peers >= peers").join(retired, "sku_id", "left_anti"))
    return (usual.join(selling, "tiers").join(sold.select("store_code", "sku_id"), ["store_code", "sku_id"], "left_anti")
            .select("store_code", "sku_id", "peers", "selling_peers", "peer_units"))
