"""Business rules of the loyalty reporting table, kept in one frozen object.

Every operator that needs a constant takes a ``Rules`` (or a single value
with the default taken from ``DEFAULT_RULES``), so that a team can change a
campaign calendar or the core product lines without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Marketing campaign periods: (campaign, first day, last day), bounds
# inclusive.  The first matching period wins; other dates get the default.
CAMPAIGN_PERIODS: tuple[tuple[str, str, str], ...] = (
    ("CNY", "2021-12-26", "2022-02-28"),
    ("CNY", "2022-12-26", "2023-01-31"),
    ("CNY", "2023-12-26", "2024-02-29"),
    ("CD", "2022-05-05", "2022-06-09"),
    ("CD", "2023-05-10", "2023-06-07"),
    ("CD", "2024-05-10", "2024-06-07"),
    ("SUMMER", "2022-06-10", "2022-08-31"),
    ("SUMMER", "2023-06-08", "2023-08-31"),
    ("SUMMER", "2024-06-08", "2024-08-31"),
    ("HOLIDAY", "2022-11-20", "2022-12-25"),
    ("HOLIDAY", "2023-11-20", "2023-12-25"),
    ("HOLIDAY", "2024-11-20", "2024-12-25"),
)

# Core product lines for the prior-year core-line flag.
CORE_LINES: tuple[str, ...] = (
    "METRO", "WILDHEART", "BLOOMVILLE", "TINYTOTS", "PIXELFORT", "CORAL COVE",
)

# Upstream year-to-date member status texts: brand-new member, existing member.
YTD_NEW_STATUS = "门店纯新会员"
YTD_EXISTING_STATUS = "门店存量会员"

# Member age bands: (label, lowest age, highest age); below the first band is
# '<18', from the last band's end on is '56+', a missing age 'age_unknown'.
MEMBER_AGE_BANDS: tuple[tuple[str, int, int], ...] = (
    ("18-25", 18, 25),
    ("26-30", 26, 30),
    ("31-35", 31, 35),
    ("36-40", 36, 40),
    ("41-45", 41, 45),
    ("46-50", 46, 50),
    ("51-55", 51, 55),
)

# Child age bands: (label, lowest age, highest age), inclusive.  Age 13 falls
# in no band and so is 'unknown', as in the established report.
KID_AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("0-2", 0, 2),
    ("3-5", 3, 5),
    ("6-8", 6, 8),
    ("9-12", 9, 12),
    ("13-17", 14, 17),
    ("18+", 18, None),
)


@dataclass(frozen=True)
class Rules:
    """All constants of the reporting table, with the established defaults."""

    campaigns: tuple[tuple[str, str, str], ...] = CAMPAIGN_PERIODS
    default_campaign: str = "OTHERS"
    excluded_distributors: tuple[str, ...] = ("LBR",)
    adult_min_age: float = 13.0
    price_cuts: tuple[float, float] = (300.0, 800.0)
    core_lines: tuple[str, ...] = CORE_LINES
    ytd_new_status: str = YTD_NEW_STATUS
    ytd_existing_status: str = YTD_EXISTING_STATUS
    signup_channel_token: str = "CSTORE"
    tier_mapping: tuple[tuple[str, str], ...] = (("VIP1", "VIP2"),)
    multi_unit_min: int = 2
    member_age_bands: tuple[tuple[str, int, int], ...] = MEMBER_AGE_BANDS
    kid_age_bands: tuple[tuple[str, int, int | None], ...] = KID_AGE_BANDS
    as_of: dt.datetime = field(default=dt.datetime(2025, 9, 1))

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()


DEFAULT_RULES = Rules()
