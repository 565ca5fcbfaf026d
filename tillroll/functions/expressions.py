"""Column expressions shared by the operators.

All of them are Spark built-ins composed into ``Column``s, so they run inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.rules import DEFAULT_RULES, Rules


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_list_price_sale() -> Column:
    """The line is a list-price sale."""
    return F.col("is_rrp_sale") == 1


def is_effective() -> Column:
    """The effective tag is true; false and null are not."""
    return F.coalesce(F.col("is_effective"), F.lit(False))


def is_purchase() -> Column:
    """A purchase line: an effective list-price sale."""
    return is_list_price_sale() & is_effective()


def is_reportable(excluded: Iterable[str] = DEFAULT_RULES.excluded_distributors) -> Column:
    """A line of the reporting table: a list-price sale whose distributor is
    known and not excluded (exact, case-sensitive)."""
    excluded = list(excluded)
    cond = is_list_price_sale() & F.col("distributor_name").isNotNull()
    if excluded:
        cond = cond & ~F.col("distributor_name").isin(excluded)
    return cond


def campaign_of(date: Column | str = "date_id", rules: Rules = DEFAULT_RULES) -> Column:
    """Campaign label of a date: the first period containing it, inclusive."""
    d = col_or_name(date)
    expr = None
    for name, start, end in rules.campaigns:
        cond = d.between(F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return F.lit(rules.default_campaign)
    return expr.otherwise(F.lit(rules.default_campaign))


def min_age_of(age_mark: Column | str = "age_mark") -> Column:
    """Minimum buyer age from a printed age label, as a double.

    After trimming spaces, 'W N/D...' is W + N/D (null when D is 0); any other
    label starting with a digit is its leading run of digits; the rest have no
    minimum age.
    """
    m = F.trim(col_or_name(age_mark))
    frac = r"^([0-9]+) ([0-9]+)/([0-9]+)"
    whole = F.regexp_extract(m, frac, 1).cast("double")
    num = F.regexp_extract(m, frac, 2).cast("double")
    den = F.regexp_extract(m, frac, 3).cast("double")
    fraction = whole + F.when(den != 0, num / den)
    leading = F.regexp_extract(m, r"^([0-9]+)", 1).cast("double")
    return (F.when(m.rlike(frac), fraction)
            .when(m.rlike(r"^[0-9]"), leading))


def price_band_of(price: Column | str = "rsp", cuts=DEFAULT_RULES.price_cuts) -> Column:
    """'LPP' in (0, low), 'MPP' in [low, high), 'HPP' from high; otherwise null."""
    p = col_or_name(price)
    low, high = cuts
    return (F.when((p > 0) & (p < low), F.lit("LPP"))
            .when((p >= low) & (p < high), F.lit("MPP"))
            .when(p >= high, F.lit("HPP")))


def member_age_band(age: Column | str = "age", rules: Rules = DEFAULT_RULES) -> Column:
    """Member age band; a null age is 'age_unknown'."""
    a = col_or_name(age)
    bands = rules.member_age_bands
    expr = F.when(a.isNull(), F.lit("age_unknown")).when(a < bands[0][1], F.lit("<18"))
    for label, low, high in bands:
        expr = expr.when(a.between(low, high), F.lit(label))
    return expr.when(a > bands[-1][2], F.lit("56+"))


def kid_age_band(age: Column | str = "kid_age", rules: Rules = DEFAULT_RULES) -> Column:
    """Child age band; ages outside every band (13, negative, null) are 'unknown'."""
    a = col_or_name(age)
    expr = None
    for label, low, high in rules.kid_age_bands:
        cond = (a >= low) if high is None else a.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def years_between(as_of: dt.date, date: Column | str) -> Column:
    """Run year minus the year of a date, ignoring month and day."""
    return (F.lit(as_of.year) - F.year(col_or_name(date))).cast("int")


def member_id_from_text(text: Column | str = "member_detail_id") -> Column:
    """64-bit member id from its text: blanks trimmed, ASCII digits only,
    leading zeros ignored.  Anything else, or an overflow, gives null."""
    t = F.trim(col_or_name(text))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def yes_no(cond: Column) -> Column:
    """'Y' when the condition is true, else 'N' (null counts as false)."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))
