"""Table sinks: versioned full refresh and refresh of single years."""

from __future__ import annotations

import pytest

from builders import table
from row_bags import as_bag
from tillroll.sources.conform import conform_member_detail


def test_unusable_member_ids_are_quarantined_with_a_reason(spark):
    # Made-up ids with typical damage.
    ids = ["7", " 007 ", "12\n", "x9", "", "99999999999999999999", "-3"]
    members = table(spark, "member_detail", [{"member_detail_id": i} for i in ids])
    good, bad = conform_member_detail(members)
    assert as_bag(good.select("member_id").collect()) == as_bag([(7,), (7,)])
    reasons = {r["member_detail_id"]: r["failed_check"] for r in bad.collect()}
    assert set(reasons) == set(ids[2:])
    assert reasons["12\n"] == reasons["x9"] == reasons["-3"]
    assert len({reasons["x9"], reasons[""], reasons["99999999999999999999"]}) == 3
