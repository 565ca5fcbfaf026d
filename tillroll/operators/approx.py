"""Approximate reports: cheap at any scale, with stated error bounds.

* distinct buyers per campaign and year: HyperLogLog++ sketches merged in
  partial aggregation (``approx_count_distinct``);
* order-value quantiles per store: Greenwald-Khanna summaries
  (``percentile_approx``), each result being one of the observed values;
* heavy-hitter SKUs: the per-SKU totals fold into one row per SKU on the
  map side, so they are computed exactly and filtered by share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import campaign_of, is_purchase
from tillroll.rules import DEFAULT_RULES, Rules


def approx_campaign_member_reach(lines: DataFrame, rules: Rules = DEFAULT_RULES,
                                 relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buying members per campaign and year."""
    return (lines.where(is_purchase())
            .withColumn("campaign", campaign_of("date_id", rules))
            .groupBy("campaign", "solar_year")
            .agg(F.approx_count_distinct("member_id", rsd=relative_error).cast("double")
                 .alias("members_estimate")))


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order value per store; the rank
    error is at most ``1 / accuracy`` of the store's order count."""
    orders = (lines.where(is_purchase())
              .groupBy("store_code", "order_id")
              .agg(F.sum("rrp_amount").cast("double").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("store_code")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("store_code", "orders",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_skus(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs holding at least ``min_share`` of all units sold."""
    per = (lines.where(is_purchase() & F.col("sku_id").isNotNull())
           .groupBy("sku_id").agg(F.sum("sales_qty").alias("units")))
    total = per.agg(F.coalesce(F.sum("units"), F.lit(0))).scalar()
    return (per.where(F.col("units") >= F.lit(min_share) * total)
            .select("sku_id", F.col("units").cast("double").alias("units_estimate")))
