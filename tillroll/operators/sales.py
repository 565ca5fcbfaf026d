"""Row selections and per-line labels over the order-line fact.

Two selections matter everywhere:

* reportable lines -- the rows of the reporting table (list-price sales of a
  known, non-excluded distributor);
* purchase lines -- the rows that count as purchases (effective list-price
  sales, any distributor).

The distributor exclusion only chooses output rows.  Ranks, segments, totals
and flags are computed over the unfiltered history, so callers pass the
whole fact table to them and apply ``reportable_lines`` last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import campaign_of, is_list_price_sale, is_purchase, is_reportable
from tillroll.rules import DEFAULT_RULES, Rules

# Fact columns the reporting table carries through unchanged.
LINE_ATTRIBUTES = (
    "date_id", "solar_year", "solar_month", "fiscal_year", "fiscal_month", "fiscal_week",
    "distributor_name", "store_code", "store_name", "is_effective", "member_id", "order_id",
    "sku_id", "sales_qty", "rrp_amount", "join_date",
)


def reportable_lines(lines: DataFrame,
                     excluded: Iterable[str] = DEFAULT_RULES.excluded_distributors) -> DataFrame:
    """Lines that appear in the reporting table; repeats stay repeated."""
    return lines.where(is_reportable(excluded))


def effective_lines(lines: DataFrame, members_only: bool = False) -> DataFrame:
    """Lines that count as purchases, optionally only those of members."""
    cond = is_purchase()
    if members_only:
        cond = cond & F.col("member_id").isNotNull()
    return lines.where(cond)


def list_price_lines(lines: DataFrame) -> DataFrame:
    """All list-price sales, effective or not."""
    return lines.where(is_list_price_sale())


def with_campaign(df: DataFrame, rules: Rules = DEFAULT_RULES, date_col: str = "date_id",
                  out: str = "campaign") -> DataFrame:
    return df.withColumn(out, campaign_of(date_col, rules))


def campaign_calendar(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per distinct sale date with its campaign."""
    return with_campaign(lines.select("date_id").distinct(), rules)


def membership_label(member_id: str = "member_id"):
    return F.when(F.col(member_id).isNull(), F.lit("non_member")).otherwise(F.lit("member"))


def load_audit_stamp(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stamp rows with the run date as yyyyMMdd text and the run time."""
    return (df.withColumn("batch_date", F.lit(as_of.strftime("%Y%m%d")))
              .withColumn("loaded_at", F.lit(as_of).cast("timestamp_ntz")))


def mart_line_rows(lines: DataFrame, rules: Rules = DEFAULT_RULES,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """The reporting table's row set with calendar, campaign, membership
    label and run stamp."""
    as_of = as_of or rules.as_of
    rows = reportable_lines(lines, rules.excluded_distributors).select(
        "date_id", "solar_year", "solar_month", "fiscal_year", "fiscal_month", "fiscal_week",
        campaign_of("date_id", rules).alias("campaign"),
        "distributor_name", "store_code", "store_name",
        membership_label().alias("membership"),
        "is_effective", "member_id", "order_id", "sku_id", "sales_qty", "rrp_amount", "join_date",
    )
    return load_audit_stamp(rows, as_of)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct order line, all columns compared, nulls equal."""
    return lines.distinct()


def yearly_reconciliation(source: DataFrame, table: DataFrame) -> DataFrame:
    """Lines, units and list-price amount per sale year of source lines and of
    a table made from them, side by side."""
    sides = {"source": source, "table": table}
    figures = [f"{side}_{f}" for side in sides for f in ("lines", "units", "amount")]
    parts = [df.groupBy("solar_year").agg(F.count(F.lit(1)).alias(f"{side}_lines"), F.sum("sales_qty").alias(f"{side}_units"),
                                          F.sum("rrp_amount").alias(f"{side}_amount")) for side, df in sides.items()]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.groupBy("solar_year").agg(*[
        F.coalesce(F.sum(f), F.lit(0)).cast("decimal(28,2)" if f.endswith("amount") else "bigint").alias(f) for f in figures])
