"""Dashboard reports over purchase lines.

Every report aggregates before it joins: lines are folded per member, SKU or
store on the map side first, so lookups meet one row per key instead of the
raw fact, and a hot key never lands in one task with all of its rows.
Windows only run over such aggregates (weeks of a year, days of a store,
SKUs of a campaign), whose size is bounded by the calendar or catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import campaign_of, is_list_price_sale, is_purchase, price_band_of
from tillroll.operators.members import new_this_year
from tillroll.rules import DEFAULT_RULES, Rules

AMOUNT = T.DecimalType(28, 2)


def purchases(lines: DataFrame) -> DataFrame:
    return lines.where(is_purchase())


def campaign_sales_summary(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines, units, amount, members and orders per campaign and year."""
    return (purchases(lines).withColumn("campaign", campaign_of("date_id", rules))
            .groupBy("campaign", "solar_year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("sales_qty").alias("units"),
                 F.sum("rrp_amount").alias("amount"),
                 F.countDistinct("member_id").alias("members"),
                 F.countDistinct("order_id").alias("orders")))


def member_new_vs_existing_sales(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Yearly purchases by the buyer's year-to-date status."""
    return (purchases(lines).withColumn("status", new_this_year(rules))
            .groupBy("solar_year", "status")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("rrp_amount").alias("amount"),
                 F.countDistinct("member_id").alias("members")))


def price_band_line_mix(lines: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Units and amount per catalogue line and price band; each line counts
    once per catalogue row of its SKU."""
    per_sku = (purchases(lines).where(F.col("sku_id").isNotNull()).groupBy("sku_id")
               .agg(F.sum("sales_qty").alias("_units"), F.sum("rrp_amount").alias("_amount")))
    cat = products.select("sku_id", "product_line", price_band_of("rsp", rules.price_cuts).alias("price_band"))
    return (per_sku.join(cat, "sku_id")
            .groupBy("product_line", "price_band")
            .agg(F.sum("_units").alias("units"), F.sum("_amount").cast(AMOUNT).alias("amount")))


def shopper_segment_mix(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Members, amount and units per shopper segment."""
    per_member = (purchases(lines).where(F.col("member_id").isNotNull()).groupBy("member_id")
                  .agg(F.sum("rrp_amount").alias("_amount"), F.sum("sales_qty").alias("_units")))
    return (per_member.join(segments, "member_id")
            .groupBy("shopper_segment")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.sum("_amount").cast(AMOUNT).alias("amount"),
                 F.sum("_units").alias("units")))


def distributor_sales_share(lines: DataFrame) -> DataFrame:
    """Each distributor's share of the year's purchase amount."""
    per = purchases(lines).groupBy("solar_year", "distributor_name").agg(F.sum("rrp_amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("solar_year"))
    return per.select("solar_year", "distributor_name", "amount",
                      F.when(total != 0, F.col("amount").cast("double") / total.cast("double")).alias("share"))


def product_line_yoy(lines: DataFrame) -> DataFrame:
    """Each line's yearly amount against the year before."""
    per = purchases(lines).groupBy("product_line", "solar_year").agg(F.sum("rrp_amount").alias("amount"))
    prev = per.select(F.col("product_line").alias("_line"), (F.col("solar_year") + 1).alias("_year"),
                      F.col("amount").alias("prior_amount"))
    cond = F.col("product_line").eqNullSafe(F.col("_line")) & (F.col("solar_year") == F.col("_year"))
    growth = F.when(F.col("prior_amount") != 0, F.col("amount").cast("double") / F.col("prior_amount").cast("double") - 1)
    return (per.join(prev, cond, "left")
            .select("product_line", "solar_year", "amount", "prior_amount", growth.alias("growth")))


def fiscal_week_sales(lines: DataFrame) -> DataFrame:
    """Purchases per retail week with the fiscal year-to-date amount."""
    per = (purchases(lines).groupBy("fiscal_year", "fiscal_week")
           .agg(F.sum("rrp_amount").alias("amount"), F.sum("sales_qty").alias("units"),
                F.countDistinct("order_id").alias("orders")))
    w = (Window.partitionBy("fiscal_year").orderBy("fiscal_week")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.withColumn("ytd_amount", F.sum("amount").over(w).cast(AMOUNT))


def store_rolling_sales(lines: DataFrame, days: int = 28) -> DataFrame:
    """Daily purchase amount per store and its trailing ``days``-day total."""
    per = purchases(lines).groupBy("store_code", "date_id").agg(F.sum("rrp_amount").alias("day_amount"))
    w = (Window.partitionBy("store_code").orderBy(F.unix_date("date_id"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return per.withColumn("rolling_amount", F.sum("day_amount").over(w).cast(AMOUNT))


def top_skus_per_campaign(lines: DataFrame, rules: Rules = DEFAULT_RULES, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the most units per campaign (ties: smaller id)."""
    per = (purchases(lines).where(F.col("sku_id").isNotNull())
           .withColumn("campaign", campaign_of("date_id", rules))
           .groupBy("campaign", "sku_id").agg(F.sum("sales_qty").alias("units")))
    w = Window.partitionBy("campaign").orderBy(F.col("units").desc(), F.col("sku_id").asc())
    return (per.withColumn("sku_rank", F.row_number().over(w))
            .where(F.col("sku_rank") <= k)
            .select("campaign", "sku_rank", "sku_id", "units"))


def sku_repeat_purchase_rate(lines: DataFrame) -> DataFrame:
    """Member buyers per SKU and how many bought it in two or more orders."""
    per = (purchases(lines).where(F.col("member_id").isNotNull() & F.col("sku_id").isNotNull())
           .groupBy("sku_id", "member_id").agg(F.countDistinct("order_id").alias("_orders")))
    return (per.groupBy("sku_id")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.sum((F.col("_orders") >= 2).cast("long")).alias("repeat_buyers"))
            .withColumn("repeat_rate", (F.col("repeat_buyers") / F.col("buyers")).cast("double")))


def returns_by_sku(lines: DataFrame) -> DataFrame:
    """Returned against sold units per SKU with any return."""
    q = F.col("sales_qty").cast("long")
    per = (lines.where(is_list_price_sale() & F.col("sku_id").isNotNull()).groupBy("sku_id")
           .agg(F.sum(F.when(q < 0, -q).otherwise(F.lit(0).cast("long"))).alias("returned_units"),
                F.sum(F.when(q > 0, q).otherwise(F.lit(0).cast("long"))).alias("sold_units"),
                F.max((q < 0).cast("int")).alias("_has_return")))
    return (per.where(F.col("_has_return") == 1)
            .select("sku_id", "returned_units", "sold_units",
                    F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
                     .cast("double").alias("return_rate")))


def kid_age_band_line_sales(lines: DataFrame, child: DataFrame) -> DataFrame:
    """Units and members per child age band and product line."""
    per = (purchases(lines).where(F.col("member_id").isNotNull())
           .groupBy("member_id", "product_line").agg(F.sum("sales_qty").alias("_units")))
    bands = child.select("member_id", "kid_age_band")
    return (per.join(bands, "member_id", "left")
            .withColumn("kid_age_band", F.coalesce("kid_age_band", F.lit("unknown")))
            .groupBy("kid_age_band", "product_line")
            .agg(F.sum("_units").alias("units"), F.count(F.lit(1)).alias("members")))


def launch_window_sales(lines: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Sales of each SKU in its first ``days`` days after store launch."""
    launch = (products.groupBy("sku_id")
              .agg(F.min(F.coalesce("on_street_date", "launch_date")).alias("launch_day"))
              .where(F.col("launch_day").isNotNull()))
    in_window = (purchases(lines).join(launch, "sku_id")
                 .where(F.col("date_id").between(F.col("launch_day"), F.date_add("launch_day", days - 1))))
    per = (in_window.groupBy("sku_id")
           .agg(F.count(F.lit(1)).alias("_lines"), F.sum("sales_qty").alias("_units"),
                F.sum("rrp_amount").alias("_amount"), F.countDistinct("member_id").alias("_members")))
    return (launch.join(per, "sku_id", "left")
            .select("sku_id", "launch_day",
                    F.coalesce("_lines", F.lit(0).cast("long")).alias("lines"),
                    F.coalesce("_units", F.lit(0).cast("long")).alias("units"),
                    F.coalesce("_amount", F.lit(0).cast(AMOUNT)).alias("amount"),
                    F.coalesce("_members", F.lit(0).cast("long")).alias("members")))


def member_store_loyalty(lines: DataFrame) -> DataFrame:
    """Each member's home store and the share of their lines bought there."""
    per = (purchases(lines).where(F.col("member_id").isNotNull())
           .groupBy("member_id", "store_code").agg(F.count(F.lit(1)).alias("_n")))
    totals = (per.groupBy("member_id")
              .agg(F.sum("_n").alias("_total"), F.count(F.lit(1)).alias("stores"), F.max("_n").alias("_top")))
    home = (per.join(totals, "member_id").where(F.col("_n") == F.col("_top"))
            .groupBy("member_id", "stores", "_total", "_top").agg(F.min("store_code").alias("home_store")))
    return home.select("member_id", "home_store", "stores",
                       (F.col("_top") / F.col("_total")).cast("double").alias("home_share"))


def sku_price_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs sold at a unit price different from every catalogue price."""
    prices = (products.groupBy("sku_id")
              .agg(F.collect_set("rsp").alias("_prices")))
    sold = (lines.where(is_list_price_sale() & F.col("sku_id").isNotNull() & F.col("unit_rrp").isNotNull())
            .join(prices, "sku_id"))
    drift = ~F.array_contains("_prices", F.col("unit_rrp"))
    per = (sold.groupBy("sku_id")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum(drift.cast("long")).alias("drift_lines"),
                F.min(F.when(drift, F.col("unit_rrp"))).alias("min_unit_rrp"),
                F.max(F.when(drift, F.col("unit_rrp"))).alias("max_unit_rrp")))
    return per.where(F.col("drift_lines") >= 1)


def campaign_stage_mix(mart: DataFrame) -> DataFrame:
    """Rows, units and list-price amount of the reporting table per campaign,
    sale year and purchase stage (lifetime and year-to-date): how much of a
    campaign's business came from first purchases and how much from repeats."""
    return (mart.groupBy("campaign", "solar_year", "stage", "stage_ytd")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("sales_qty").cast("long").alias("units"),
                 F.sum("rrp_amount").alias("amount")))


def member_segment_line_mix(mart: DataFrame) -> DataFrame:
    """Members' rows, units and list-price amount in the reporting table per
    shopper segment, child age band and catalogue product line."""
    return (mart.where(F.col("member_id").isNotNull())
            .groupBy("shopper_segment", "kid_age_band", "catalog_line")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("sales_qty").cast("long").alias("units"),
                 F.sum("rrp_amount").alias("amount")))
