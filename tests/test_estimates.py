"""Jobs whose result is an estimate or a model, checked against exact or
brute-force computations over the same tables, or on held-out outcomes."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from builders import table
from pyspark.sql import functions as F

from tillroll.functions.expressions import campaign_of, is_purchase
from tillroll.operators import approx, models
from tillroll.sources.tables import Sources


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return Sources(spark, f"{data_dir}/sf0.01").order_detail


def test_member_reach_within_error_of_exact(lines):
    est = {(r.campaign, r.solar_year): r.members_estimate
           for r in approx.approx_campaign_member_reach(lines).collect()}
    exact = {(r.campaign, r.solar_year): r.n for r in
             lines.where(is_purchase()).groupBy(campaign_of("date_id").alias("campaign"), "solar_year")
             .agg(F.countDistinct("member_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= max(1.0, 0.04 * n), (key, est[key], n)


def test_order_value_quantiles_are_observed_values_within_rank_error(lines):
    got = {r.store_code: r for r in approx.approx_order_value_quantiles(lines).collect()}
    values = defaultdict(list)
    for r in (lines.where(is_purchase()).groupBy("store_code", "order_id")
              .agg(F.sum("rrp_amount").cast("double").alias("v")).collect()):
        values[r.store_code].append(r.v)
    assert set(got) == set(values)
    for store, vs in values.items():
        vs = sorted(v for v in vs if v is not None)
        row = got[store]
        assert row.orders == len(values[store])
        if not vs:
            continue
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert est in vs
            target = max(1, math.ceil(q * len(vs)))
            lo = vs.index(est) + 1
            hi = len(vs) - vs[::-1].index(est)
            error = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert error <= max(1, len(vs) / 10_000), (store, q)


def test_top_skus_equal_exact_shares(lines):
    got = {r.sku_id: r.units_estimate for r in approx.approx_top_skus(lines, 0.01).collect()}
    per = {r.sku_id: r.u for r in lines.where(is_purchase() & F.col("sku_id").isNotNull())
           .groupBy("sku_id").agg(F.sum("sales_qty").alias("u")).collect()}
    total = sum(per.values())
    assert got == {k: float(v) for k, v in per.items() if v >= 0.01 * total}


def test_rfm_segments_cover_each_buyer_once_and_order_by_spend(lines):
    as_of = dt.date(2025, 7, 1)
    seg = models.member_rfm_kmeans(lines, as_of, k=4)
    rows = seg.collect()
    buyers = {r.member_id for r in lines.where(is_purchase() & F.col("member_id").isNotNull()
                                                & (F.col("date_id") < F.lit(as_of))).select("member_id").distinct().collect()}
    assert sorted(r.member_id for r in rows) == sorted(buyers)
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    mean_log_spend = defaultdict(list)
    for r in rows:
        mean_log_spend[r.segment].append(math.log1p(max(r.amount, 0.0)))
    means = [sum(v) / len(v) for _, v in sorted(mean_log_spend.items())]
    assert means[0] == min(means) and means[-1] == max(means)
    again = {r.member_id: r.segment for r in models.member_rfm_kmeans(lines, as_of, k=4).collect()}
    assert again == {r.member_id: r.segment for r in rows}


def test_member_features_count_different_values_without_copying_lines(spark):
    buy = lambda order, day, line: {"member_id": 1, "order_id": order, "date_id": dt.date(2024, 1, day), "product_line": line,
                                    "rrp_amount": Decimal(10), "is_rrp_sale": 1, "is_effective": True}
    lines = table(spark, "order_detail", [buy("A", 1, "X"), buy("A", 1, "Y"), buy("B", 1, "X"), buy("B", 2, None), buy(None, 3, "X")])
    found = models.member_features(lines, dt.date(2024, 2, 1), tasks=3)
    assert found.collect() == models.member_features(lines, dt.date(2024, 2, 1)).collect()
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    row = found.first()
    assert (row.orders, row.amount, row.recency_days, row.tenure_days) == (2, 50.0, 29, 31)
    assert [round(math.expm1(row[c])) for c in ("log_active_days", "log_lines", "log_recent_lines")] == [3, 2, 5]


def test_repurchase_propensity_ranks_held_out_buyers_first(lines):
    cutoff = dt.date(2024, 7, 1)
    scored = models.member_repurchase_propensity(lines, cutoff)
    later = (lines.where(is_purchase() & F.col("member_id").isNotNull()
                         & (F.col("date_id") >= F.lit(cutoff))
                         & (F.col("date_id") < F.lit(cutoff + dt.timedelta(days=365))))
             .select("member_id").distinct().withColumn("bought", F.lit(1)))
    rows = scored.join(later, "member_id", "left").fillna({"bought": 0}).collect()
    assert all(0.0 <= r.propensity <= 1.0 for r in rows)
    pos = [r.propensity for r in rows if r.bought == 1]
    neg = [r.propensity for r in rows if r.bought == 0]
    assert pos and neg
    # Area under the ROC curve on outcomes after the cutoff, which the model never saw.
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.65, auc


def brute_force_forecast(weekly: dict, last_day: dt.date, horizon: int):
    """The seasonal-naive forecast written out per line and week, after the
    last week of which every day has passed."""
    last = max(w for (_, w) in weekly if w + dt.timedelta(days=6) <= last_day)
    weekly = {k: u for k, u in weekly.items() if k[1] <= last}
    out = {}
    for line in {ln for (ln, _) in weekly}:
        units = {w: u for (ln, w), u in weekly.items() if ln == line}
        recent = [u for w, u in units.items() if w >= last - dt.timedelta(weeks=12)]
        year_ago = [u for w, u in units.items()
                    if last - dt.timedelta(weeks=64) <= w <= last - dt.timedelta(weeks=52)]
        recent_sum = sum(recent) if recent else None
        year_ago_sum = sum(year_ago) if year_ago else None
        for h in range(1, horizon + 1):
            week = last + dt.timedelta(weeks=h)
            season = units.get(week - dt.timedelta(weeks=52), 0)
            if year_ago_sum and year_ago_sum > 0 and recent_sum is not None:
                f = season * recent_sum / year_ago_sum
            else:
                f = (recent_sum or 0) / 13.0
            out[(line, week)] = max(f, 0.0)
    return out


def test_weekly_forecast_matches_brute_force(spark, data_dir):
    lines = Sources(spark, f"{data_dir}/sf0.001").order_detail
    weekly = {(r.product_line, r.week_start): r.units for r in models.weekly_line_units(lines).collect()}
    want = brute_force_forecast(weekly, lines.agg({"date_id": "max"}).first()[0], 13)
    got = models.weekly_line_demand_forecast(lines, 13).collect()
    assert {(r.product_line, r.week_start): round(r.forecast_units, 6) for r in got} == \
        {k: round(v, 6) for k, v in want.items()}
    running = defaultdict(float)
    for r in sorted(got, key=lambda r: (str(r.product_line), r.week_start)):
        running[r.product_line] += r.forecast_units
        assert r.cumulative_units == pytest.approx(running[r.product_line])
