"""Jobs that build the reporting table and its parts from the tables of one
location: ``job(spark, location) -> DataFrame``.

Each job reads the sources it needs with their declared schemas and calls
the operators; jobs that publish a table write it under the lasting folder of
``tillroll.functions.scratch.home``, in a folder per input location, and
return the rows of the version they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.scratch import home
from tillroll.operators import baskets, geography, master, members, prior_year, products, purchases, sales
from tillroll.plans.mart import MART_COLUMNS, sales_mart_from
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.catalog import publish_table
from tillroll.sources.conform import conform_member_detail, conform_order_detail, write_conformed
from tillroll.sources.sinks import full_refresh
from tillroll.sources.tables import Sources


def _reportable(src: Sources, rules: Rules) -> DataFrame:
    return sales.reportable_lines(src.order_detail, rules.excluded_distributors)


def _adult(src: Sources, rules: Rules) -> DataFrame:
    return products.adult_sku_set(src.product_info, rules.adult_min_age)


def table_root(spark: SparkSession, location: str, name: str) -> str:
    """Root folder of the table published from the sources at a location."""
    return f"{home(spark)}/tables/{name}/{hashlib.sha1(location.rstrip('/').encode()).hexdigest()[:12]}"


def reportable_lines(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sale lines of the reporting table, all columns."""
    return _reportable(Sources(spark, location), rules)


def effective_purchase_lines(spark: SparkSession, location: str, members_only: bool = False) -> DataFrame:
    """Lines that count as purchases, all columns."""
    return sales.effective_lines(Sources(spark, location).order_detail, members_only)


def campaign_calendar(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Campaign label per distinct sale date."""
    return sales.campaign_calendar(Sources(spark, location).order_detail, rules)


def order_detail_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Order lines with exact repeats removed."""
    return sales.distinct_lines(Sources(spark, location).order_detail)


def product_min_age(spark: SparkSession, location: str) -> DataFrame:
    return products.product_min_age(Sources(spark, location).product_info)


def adult_sku_set(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _adult(Sources(spark, location), rules)


def product_dimension(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return products.product_dimension(Sources(spark, location).product_info, rules)


def sku_audience(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return products.sku_audience(src.order_detail, _adult(src, rules))


def mart_product_columns(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return products.mart_product_columns(_reportable(src, rules), src.product_info,
                                         src.assortment_status, _adult(src, rules), rules)


def catalogue_duplicate_skus(spark: SparkSession, location: str) -> DataFrame:
    return products.catalogue_duplicate_skus(Sources(spark, location).product_info)


def member_shopper_segment(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return members.shopper_segment(src.order_detail, _adult(src, rules))


def member_has_child(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return members.member_has_child(src.member_detail, src.birthday_history)


def preferred_child_record(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return members.preferred_child_record(Sources(spark, location).birthday_history, rules.as_of_date, rules)


def _profile(src: Sources, rules: Rules) -> DataFrame:
    segments = members.shopper_segment(src.order_detail, _adult(src, rules))
    return members.member_profile(src.member_detail, src.birthday_history, segments, rules)


def member_profile(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _profile(Sources(spark, location), rules)


def mart_member_columns(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    child = members.preferred_child_record(src.birthday_history, rules.as_of_date, rules)
    return members.mart_member_columns(_reportable(src, rules), _profile(src, rules), child)


def line_member_status(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return members.line_member_status(_reportable(src, rules), src.product_info, rules)


def member_tier_age_matrix(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return members.member_tier_age_matrix(Sources(spark, location).member_detail, rules)


def member_id_spelling_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return members.member_id_spelling_conflicts(Sources(spark, location).member_detail)


def purchase_sequence(spark: SparkSession, location: str) -> DataFrame:
    return purchases.purchase_sequence(Sources(spark, location).order_detail)


def order_quantity_totals(spark: SparkSession, location: str) -> DataFrame:
    return baskets.order_quantity_totals(Sources(spark, location).order_detail)


def multi_unit_orders(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return baskets.multi_unit_orders(src.order_detail, _reportable(src, rules), rules.multi_unit_min)


def basket_flags(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return baskets.basket_flags(src.order_detail, _reportable(src, rules))


def prior_year_line_flags(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return prior_year.prior_year_line_flags(src.order_detail, _reportable(src, rules))


def prior_year_member_flags(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    src = Sources(spark, location)
    return prior_year.prior_year_member_flags(src.order_detail, _reportable(src, rules),
                                              _adult(src, rules), rules.core_lines)


def store_geography(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return geography.store_geography(src.store_info, src.city_types, src.city_tiers)


def loyalty_mart_lines(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the reporting table's row set with calendar, campaign,
    membership and run stamp by full refresh; return the committed rows."""
    rows = sales.mart_line_rows(Sources(spark, location).order_detail, rules)
    return spark.read.parquet(full_refresh(rows, table_root(spark, location, "loyalty_mart_lines")))


def loyalty_mart_refresh(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the 54-column reporting table by full refresh, partitioned by
    sale year; return the committed rows."""
    mart = sales_mart_from(Sources(spark, location), rules)
    version = full_refresh(mart, table_root(spark, location, "loyalty_mart"), partition_by=["solar_year"])
    return spark.read.parquet(version).select(*MART_COLUMNS)


def loyalty_mart_publish(spark: SparkSession, location: str, table: str = "loyalty_mart", root: str | None = None,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the reporting table as ``table``, with its files under ``root``,
    and compare it with the source: lines, units and amount per sale year.

    The table may hold more lines than the source, since repeated lookup keys
    and orders of several members repeat lines, but never fewer."""
    src = Sources(spark, location)
    # Sorted files let readers skip row groups by date.
    published = publish_table(sales_mart_from(src, rules).sortWithinPartitions("date_id"), table, root)
    return sales.yearly_reconciliation(_reportable(src, rules), published)


def loyalty_mart(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The 54-column reporting table as a lazy plan (nothing written)."""
    return sales_mart_from(Sources(spark, location), rules)


def order_detail_conform(spark: SparkSession, location: str) -> DataFrame:
    """Check raw order lines, quarantine failures, publish the conformed
    table; return the conformed rows."""
    good, bad = conform_order_detail(Sources(spark, location).order_detail)
    conformed, _ = write_conformed(good, bad, table_root(spark, location, "order_detail"))
    return spark.read.parquet(conformed)


def member_detail_conform(spark: SparkSession, location: str) -> DataFrame:
    """Conform member ids to 64-bit integers, quarantine unusable ids,
    publish the member table; return the conformed rows."""
    good, bad = conform_member_detail(Sources(spark, location).member_detail)
    conformed, _ = write_conformed(good, bad, table_root(spark, location, "member_detail"))
    return spark.read.parquet(conformed)


def member_master(spark: SparkSession, location: str) -> DataFrame:
    """Merge what all tables know about each member, quarantine member rows
    with unusable ids, publish the records; return them."""
    src = Sources(spark, location)
    good, bad = conform_member_detail(src.member_detail)
    records = master.member_master(good, src.birthday_history, src.member_tier_history, src.order_detail)
    written, _ = write_conformed(records, bad, table_root(spark, location, "member_master"))
    return spark.read.parquet(written)
