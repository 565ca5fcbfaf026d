"""Operators against brute-force versions on small hand-built rows.

The rows are random but seeded, and deliberately include the awkward cases:
null members, SKUs, product lines, orders and payment times, repeated rows,
non-effective and non-list-price lines, and one member holding most rows.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import table
from tillroll.operators import cube, graph, prior_year, products, purchases

LINES = ("METRO", "WILDHEART", "BLOOMVILLE", "DINO", None)


def random_lines(seed: int, n: int = 400) -> list[dict]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Member 1 is a shared account holding about half of all lines.
        member = 1 if rnd.random() < 0.5 else rnd.choice([2, 3, 4, 5, None])
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randrange(0, 4 * 365))
        rows.append({
            "date_id": day,
            "member_id": member,
            "order_id": rnd.choice([f"o{rnd.randrange(60)}", None]) if rnd.random() < 0.1 else f"o{rnd.randrange(60)}",
            "sku_id": rnd.choice([10, 11, 12, 20, 21, None]),
            "product_line": rnd.choice(LINES),
            "sales_qty": rnd.choice([1, 1, 2, -1]),
            "is_rrp_sale": rnd.choice([1, 1, 1, 0, None]),
            "is_effective": rnd.choice([True, True, False, None]),
            "distributor_name": rnd.choice(["A", "B", "LBR", None]),
            "paid_at": (dt.datetime.combine(day, dt.time(rnd.randrange(24))) if rnd.random() < 0.9 else None),
        })
    rows += rows[:20]  # exact repeats
    return rows


def is_purchase(r: dict) -> bool:
    return r["is_rrp_sale"] == 1 and r["is_effective"] is True


@pytest.fixture(scope="module")
def raw():
    return random_lines(7)


@pytest.fixture(scope="module")
def lines(spark, raw):
    return table(spark, "order_detail", raw)


@pytest.mark.parametrize("adult_skus", [[20, 21], [], [20, None]])
def test_prior_year_flags_match_exists_semantics(spark, raw, lines, adult_skus):
    adult = spark.createDataFrame([(s,) for s in adult_skus], "sku_id bigint")
    core = ("METRO", "WILDHEART")
    reportable = lines.where(F.col("is_rrp_sale") == 1)
    flags = prior_year.prior_year_member_flags(lines, reportable, adult, core)
    got = {(r.member_id, r.sale_year): (r.adult_last_year, r.kids_last_year, r.core_last_year)
           for r in flags.collect()}
    same = {(r.member_id, r.sale_year, r.product_line): r.same_line_last_year
            for r in prior_year.prior_year_line_flags(lines, reportable).collect()}
    hist = [r for r in raw if is_purchase(r) and r["member_id"] is not None]

    def yn(b: bool) -> str:
        return "Y" if b else "N"

    def not_in_adult(sku):
        # Three-valued NOT IN: true only when no comparison is unknown.
        if not adult_skus:
            return True
        if sku is None or None in adult_skus:
            return False
        return sku not in adult_skus

    for (m, y), (a, k, c) in got.items():
        last = [r for r in hist if r["member_id"] == m and r["date_id"].year == y - 1]
        assert a == yn(any(r["sku_id"] in adult_skus and r["sku_id"] is not None for r in last))
        assert k == yn(any(not_in_adult(r["sku_id"]) for r in last))
        assert c == yn(any(r["product_line"] in core for r in last))
    for (m, y, line), flag in same.items():
        want = any(r["member_id"] == m and r["date_id"].year == y - 1 and line is not None
                   and r["product_line"] == line for r in hist)
        assert flag == yn(want)
    keys = {(r["member_id"], r["date_id"].year) for r in raw if r["is_rrp_sale"] == 1 and r["member_id"] is not None}
    assert set(got) == keys


def test_order_ranks_put_null_payment_last(spark):
    t = dt.datetime
    events = spark.createDataFrame(
        [(1, "a", t(2023, 1, 1)), (1, "b", t(2023, 1, 1)), (1, "c", t(2024, 3, 1)), (1, "d", None),
         (2, "e", None)],
        "member_id bigint, order_id string, paid_at timestamp_ntz")
    got = {r.order_id: (r.order_rank, r.order_rank_ytd) for r in purchases.order_ranks(events).collect()}
    assert got == {"a": (1, 1), "b": (1, 1), "c": (2, 1), "d": (3, 1), "e": (1, 1)}


def test_adult_sku_set_keeps_null_sku_and_reads_labels(spark):
    rows = [
        {"sku_id": 1, "age_mark": "14+"}, {"sku_id": 2, "age_mark": "12 1/2+"},
        {"sku_id": 3, "age_mark": "12 3/2+"}, {"sku_id": 4, "age_mark": "18M"},
        {"sku_id": None, "age_mark": " 16+ "}, {"sku_id": 5, "age_mark": "adult"},
        {"sku_id": 6, "age_mark": None}, {"sku_id": 7, "age_mark": "6-14"},
        {"sku_id": 1, "age_mark": "4+"},
    ]
    cat = table(spark, "product_info", rows)
    got = {r.sku_id for r in products.adult_sku_set(cat).collect()}
    assert got == {1, 3, 4, None}


def components_by_union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(list)
    for order, member in edges:
        by_order[order].append(member)
        find(member)
    for members in by_order.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for m in parent:
        groups[find(m)].append(m)
    return {m: (min(g), len(g)) for g in groups.values() for m in g if len(g) >= 2}


def test_shared_order_groups_match_union_find(spark):
    rnd = random.Random(3)
    # A long chain (1-2, 2-3, ... 30-31) needs many propagation steps.
    edges = [(f"c{i}", i) for i in range(1, 31)] + [(f"c{i}", i + 1) for i in range(1, 31)]
    edges += [(f"r{rnd.randrange(40)}", rnd.randrange(100, 160)) for _ in range(80)]
    edges += [("solo", 500), ("solo", 500)]
    rows = [{"order_id": o, "member_id": m} for o, m in edges]
    rows += [{"order_id": None, "member_id": 1}, {"order_id": "c1", "member_id": None}]
    lines = table(spark, "order_detail", rows)
    got = {r.member_id: (r.group_id, r.members) for r in graph.shared_order_member_groups(lines).collect()}
    assert got == components_by_union_find(edges)


def test_cube_of_an_account_with_many_combinations(spark, capsys):
    """The work of one account must not grow with the square of all values it shows at all levels."""
    stores, lines = 20, 10
    rows = table(spark, "order_detail", [
        {"date_id": dt.date(2024, 1, 1), "solar_year": 2024, "distributor_name": f"d{i}", "product_line": f"p{j}",
         "member_id": 1, "order_id": f"o{i}-{j}", "sales_qty": 1, "is_rrp_sale": 1, "is_effective": True}
        for i in range(stores) for j in range(lines)])
    found = cube.sales_dashboard_cube(rows)
    found.explain()
    assert "array_distinct(flatten" not in capsys.readouterr().out
    got = found.collect()
    assert len(got) == 4 * (1 + stores + lines + stores * lines)
    assert all(r["members"] == 1 and r["orders"] == r["units"] for r in got)
