"""Report, data-quality, approximate, graph and model jobs over the tables of
one location: ``job(spark, location) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import accounts, activity, approx, baskets, cube, geography, graph, members, models, offers
from tillroll.operators import purchases, quality, recommend, reports, stores, tiers, uplift
from tillroll.operators.products import adult_sku_set
from tillroll.plans.mart import sales_mart_from
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.tables import Sources

RFM_AS_OF = dt.date(2025, 7, 1)
PROPENSITY_CUTOFF = dt.date(2024, 7, 1)


def _segments(src: Sources, rules: Rules) -> DataFrame:
    return members.shopper_segment(src.order_detail, adult_sku_set(src.product_info, rules.adult_min_age))


def campaign_sales_summary(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.campaign_sales_summary(Sources(spark, location).order_detail, rules)


def campaign_repurchase_rate(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return purchases.campaign_repurchase_rate(Sources(spark, location).order_detail, rules)


def member_new_vs_existing_sales(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reports.member_new_vs_existing_sales(Sources(spark, location).order_detail, rules)


def price_band_line_mix(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return reports.price_band_line_mix(src.order_detail, src.product_info, rules)


def shopper_segment_mix(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return reports.shopper_segment_mix(src.order_detail, _segments(src, rules))


def distributor_sales_share(spark: SparkSession, location: str) -> DataFrame:
    return reports.distributor_sales_share(Sources(spark, location).order_detail)


def product_line_yoy(spark: SparkSession, location: str) -> DataFrame:
    return reports.product_line_yoy(Sources(spark, location).order_detail)


def fiscal_week_sales(spark: SparkSession, location: str) -> DataFrame:
    return reports.fiscal_week_sales(Sources(spark, location).order_detail)


def store_rolling_sales(spark: SparkSession, location: str, days: int = 28) -> DataFrame:
    return reports.store_rolling_sales(Sources(spark, location).order_detail, days)


def top_skus_per_campaign(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES,
                          k: int = 10) -> DataFrame:
    return reports.top_skus_per_campaign(Sources(spark, location).order_detail, rules, k)


def sku_repeat_purchase_rate(spark: SparkSession, location: str) -> DataFrame:
    return reports.sku_repeat_purchase_rate(Sources(spark, location).order_detail)


def returns_by_sku(spark: SparkSession, location: str) -> DataFrame:
    return reports.returns_by_sku(Sources(spark, location).order_detail)


def kid_age_band_line_sales(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    child = members.preferred_child_record(src.birthday_history, rules.as_of_date, rules)
    return reports.kid_age_band_line_sales(src.order_detail, child)


def launch_window_sales(spark: SparkSession, location: str, days: int = 30) -> DataFrame:
    src = Sources(spark, location)
    return reports.launch_window_sales(src.order_detail, src.product_info, days)


def member_store_loyalty(spark: SparkSession, location: str) -> DataFrame:
    return reports.member_store_loyalty(Sources(spark, location).order_detail)


def sku_price_drift(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return reports.sku_price_drift(src.order_detail, src.product_info)


def member_rfm(spark: SparkSession, location: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    return purchases.member_rfm(Sources(spark, location).order_detail, as_of)


def member_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return purchases.member_cohort_retention(Sources(spark, location).order_detail)


def member_purchase_gaps(spark: SparkSession, location: str) -> DataFrame:
    return purchases.member_purchase_gaps(Sources(spark, location).order_detail)


def first_order_product_line(spark: SparkSession, location: str) -> DataFrame:
    return purchases.first_order_product_line(Sources(spark, location).order_detail)


def store_member_acquisition(spark: SparkSession, location: str) -> DataFrame:
    return purchases.store_member_acquisition(Sources(spark, location).order_detail)


def basket_size_distribution(spark: SparkSession, location: str) -> DataFrame:
    return baskets.basket_size_distribution(Sources(spark, location).order_detail)


def cross_line_affinity(spark: SparkSession, location: str) -> DataFrame:
    return baskets.cross_line_affinity(Sources(spark, location).order_detail)


def city_tier_sales(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return geography.city_tier_sales(src.order_detail, src.store_info, src.city_tiers)


def store_sales_rank_by_city(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return geography.store_sales_rank_by_city(src.order_detail, src.store_info)


def order_detail_quality_profile(spark: SparkSession, location: str) -> DataFrame:
    return quality.column_profile(Sources(spark, location).order_detail)


def orphan_reference_report(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return quality.orphan_reference_report(src.order_detail, src.product_info, src.store_info,
                                           src.member_detail)


def lookup_key_conflicts(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return quality.lookup_key_conflicts({
        "product_info": (src.product_info, "sku_id"),
        "store_info": (src.store_info, "store_code"),
        "city_types": (src.city_types, "city_chn"),
        "city_tiers": (src.city_tiers, "city_chn"),
        "assortment_status": (src.assortment_status, "sku_id"),
    })


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.late_arrival_report(Sources(spark, location).order_detail)


def shared_order_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.shared_order_report(Sources(spark, location).order_detail)


def approx_campaign_member_reach(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return approx.approx_campaign_member_reach(Sources(spark, location).order_detail, rules)


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_order_value_quantiles(Sources(spark, location).order_detail)


def approx_top_skus(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_top_skus(Sources(spark, location).order_detail)


def shared_order_member_groups(spark: SparkSession, location: str) -> DataFrame:
    return graph.shared_order_member_groups(Sources(spark, location).order_detail)


def member_rfm_kmeans(spark: SparkSession, location: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    return models.member_rfm_kmeans(Sources(spark, location).order_detail, as_of)


def member_repurchase_propensity(spark: SparkSession, location: str,
                                 cutoff: dt.date = PROPENSITY_CUTOFF) -> DataFrame:
    return models.member_repurchase_propensity(Sources(spark, location).order_detail, cutoff)


def weekly_line_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    return models.weekly_line_demand_forecast(Sources(spark, location).order_detail)


def campaign_stage_mix(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First-purchase versus repeat business per campaign and year, read off
    the reporting table."""
    return reports.campaign_stage_mix(sales_mart_from(Sources(spark, location), rules))


def member_segment_line_mix(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Members' business per shopper segment, child age band and catalogue
    line, read off the reporting table."""
    return reports.member_segment_line_mix(sales_mart_from(Sources(spark, location), rules))


def line_tier_at_sale(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reportable lines with the tier their member held on the sale date."""
    src = Sources(spark, location)
    return tiers.line_tier_at_sale(src.order_detail, src.member_tier_history, rules)


def member_tier_migration(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Members per tier at the start and at the end of each finished year."""
    return tiers.member_tier_migration(Sources(spark, location).member_tier_history, rules.as_of_date, rules)


def member_base_movement(spark: SparkSession, location: str, window_months: int = 12) -> DataFrame:
    """Active, new, won-back and lapsed members per month."""
    return activity.member_base_movement(Sources(spark, location).order_detail, window_months)


def store_silent_periods(spark: SparkSession, location: str) -> DataFrame:
    """Runs of days on which a store sent no order lines."""
    return activity.store_silent_periods(Sources(spark, location).order_detail)


def sales_dashboard_cube(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Members, orders, units and amount at every level of the dashboard."""
    return cube.sales_dashboard_cube(Sources(spark, location).order_detail, rules)


def member_product_recommendations(spark: SparkSession, location: str, before: dt.date = PROPENSITY_CUTOFF) -> DataFrame:
    """Ten products per past buyer that they haven't bought before the cut-off."""
    return recommend.recommend_products(Sources(spark, location).order_detail, before)


def comparable_store_sales(spark: SparkSession, location: str) -> DataFrame:
    """Monthly growth over the year before of stores trading in both."""
    src = Sources(spark, location)
    return stores.comparable_store_sales(src.order_detail, src.store_info)


def store_assortment_gaps(spark: SparkSession, location: str, first: dt.date = dt.date(2024, 7, 1),
                          last: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Products that most stores in similar cities sell but a store doesn't."""
    src = Sources(spark, location)
    where = geography.store_geography(src.store_info, src.city_types, src.city_tiers)
    return stores.store_assortment_gaps(src.order_detail, where, src.assortment_status, first, last)


def shared_account_alerts(spark: SparkSession, location: str, minutes: int = 60) -> DataFrame:
    """Members who pay in two cities within an hour."""
    src = Sources(spark, location)
    return accounts.shared_account_alerts(src.order_detail, src.store_info, minutes)


def birthday_offer_list(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES,
                        as_of: dt.date = dt.date(2025, 9, 1), days: int = 30) -> DataFrame:
    """Three products for each member whose child soon has a birthday."""
    src = Sources(spark, location)
    children = members.preferred_child_record(src.birthday_history, rules.as_of_date, rules)
    return offers.birthday_offer_list(children, src.order_detail, src.product_info, src.assortment_status, as_of, days)


def campaign_incremental_sales(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What each campaign sold per product line beyond ordinary days."""
    return uplift.campaign_incremental_sales(Sources(spark, location).order_detail, rules)
