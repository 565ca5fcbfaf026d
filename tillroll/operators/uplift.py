"""What campaigns sold beyond ordinary days."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import is_purchase
from tillroll.operators.reports import AMOUNT
from tillroll.rules import DEFAULT_RULES, Rules

CALENDAR = "campaign string, starts_on date, ends_on date, date_id date, weight double"


def campaign_days(rules: Rules = DEFAULT_RULES, days_before: int = 90) -> list[tuple]:
    """The days of each campaign period (weight null) and the ordinary days
    among the ``days_before`` before it.  An ordinary day weighs as many days
    of the period as it stands for: those of its weekday, shared by all
    ordinary days of that weekday."""
    periods = [(name, dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for name, a, b in rules.campaigns]
    out = []
    for name, start, end in periods:
        during = [start + dt.timedelta(i) for i in range((end - start).days + 1)]
        earlier = [start - dt.timedelta(i) for i in range(1, days_before + 1)]
        ordinary = [d for d in earlier if not any(a <= d <= b for _, a, b in periods)]
        wanted, found = Counter(d.weekday() for d in during), Counter(d.weekday() for d in ordinary)
        out += [(name, start, end, d, None) for d in during]
        out += [(name, start, end, d, wanted[d.weekday()] / found[d.weekday()]) for d in ordinary]
    return out


def campaign_incremental_sales(lines: DataFrame, rules: Rules = DEFAULT_RULES, days_before: int = 90) -> DataFrame:
    """Purchase amount per campaign period and product line, what ordinary days
    of the same weekdays would have brought, and the difference.

    Only periods that the table covers together with the days before them
    count.  Lines are summed per day and product line before they meet the
    calendar."""
    daily = (lines.where(is_purchase()).groupBy("date_id", "product_line")
             .agg(F.coalesce(F.sum("rrp_amount"), F.lit(0)).cast(AMOUNT).alias("sold")))
    calendar = lines.sparkSession.createDataFrame(campaign_days(rules, days_before), CALENDAR)
    covered = calendar.where((F.date_sub("starts_on", days_before) >= lines.agg(F.min("date_id")).scalar())
                             & (F.col("ends_on") <= lines.agg(F.max("date_id")).scalar()))
    amount = F.sum(F.when(F.col("weight").isNull(), F.col("sold")))
    return (daily.join(covered, "date_id").groupBy("campaign", "starts_on", "product_line")
            .agg(F.coalesce(amount, F.lit(0)).cast(AMOUNT).alias("amount"),
                 F.coalesce(F.sum(F.col("sold").cast("double") * F.col("weight")), F.lit(0.0)).alias("expected_amount"))
            .withColumn("incremental_amount", F.col("amount").cast("double") - F.col("expected_amount")))
