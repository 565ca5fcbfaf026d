"""Recommendations: complete, new to the member, and about as often right on
later purchases as the list of most bought products, or more often."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from builders import table
from tillroll.operators.recommend import recommend_products
from tillroll.plans.report_jobs import member_product_recommendations

CUTOFF = dt.date(2024, 7, 1)


def test_hit_share_on_later_purchases(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    rows = (spark.read.parquet(f"{location}/order_detail.parquet")
            .where("is_rrp_sale = 1 and is_effective and member_id is not null and sku_id is not null")
            .select("member_id", "sku_id", "date_id").distinct().collect())
    owned, later = defaultdict(set), defaultdict(set)
    for m, s, d in rows:
        (owned if d < CUTOFF else later)[m].add(s)
    found = defaultdict(list)
    for r in member_product_recommendations(spark, location).collect():
        found[r["member_id"]].append((r["rank"], r["sku_id"], r["score"]))
    popular = [s for s, _ in Counter(s for skus in owned.values() for s in skus).most_common()]
    assert set(found) == set(owned)
    ours = theirs = 0
    for m, picks in found.items():
        picks.sort()
        skus = [s for _, s, _ in picks]
        assert [r for r, _, _ in picks] == list(range(1, min(10, len(popular) - len(owned[m])) + 1))
        assert len(set(skus)) == len(skus) and not owned[m] & set(skus) and set(skus) <= set(popular)
        assert all(a[2] >= b[2] for a, b in zip(picks, picks[1:]))
        new = later[m] - owned[m]
        ours += bool(new & set(skus))
        theirs += bool(new & set([s for s in popular if s not in owned[m]][:10]))
    print("members with a hit:", ours, "by popularity:", theirs)
    assert ours >= 0.7 * theirs > 0


def test_members_who_own_everything_get_nothing(spark):
    line = lambda m, s: {"member_id": m, "sku_id": s, "date_id": dt.date(2024, 1, 1), "is_rrp_sale": 1, "is_effective": True}
    lines = table(spark, "order_detail", [line(1, 5), line(1, 6), line(1, 7), line(2, 5), line(2, 5), line(None, 9), line(3, None)])
    got = recommend_products(lines, CUTOFF).collect()
    assert {(r["member_id"], r["sku_id"]) for r in got} == {(2, 6), (2, 7)}
    assert recommend_products(table(spark, "order_detail", []), CUTOFF).collect() == []
