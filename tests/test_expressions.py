"""Column expressions on single values, including the edge cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.rules import Rules


def evaluate(spark, expr_of, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr_of(F.col("v"))).collect()]


def test_min_age_labels(spark):
    labels = ["4+", " 9+ ", "1 1/2+", "12 3/2+", "2 1/0+", "6-14", "18M", "1/2", "1.5+", "adult", "", None, "\t5+"]
    got = evaluate(spark, X.min_age_of, labels, "string")
    assert got == [4.0, 9.0, 1.5, 13.5, None, 6.0, 18.0, 1.0, 1.0, None, None, None, None]


def test_price_bands(spark):
    prices = [None, "-5", "0", "0.01", "299.99", "300", "799.99", "800", "5000"]
    got = evaluate(spark, X.price_band_of, [None if p is None else decimal.Decimal(p) for p in prices],
                   "decimal(18,2)")
    assert got == [None, None, None, "LPP", "LPP", "MPP", "MPP", "HPP", "HPP"]


def test_member_age_bands(spark):
    got = evaluate(spark, X.member_age_band, [None, -3, 17, 18, 25, 26, 55, 56, 90], "int")
    assert got == ["age_unknown", "<18", "<18", "18-25", "18-25", "26-30", "51-55", "56+", "56+"]


def test_kid_age_band_leaves_thirteen_unknown(spark):
    got = evaluate(spark, X.kid_age_band, [None, -1, 0, 2, 3, 12, 13, 14, 17, 18, 40], "int")
    assert got == ["unknown", "unknown", "0-2", "0-2", "3-5", "9-12", "unknown", "13-17", "13-17", "18+", "18+"]


def test_kid_age_bands_are_configurable(spark):
    rules = Rules(kid_age_bands=(("0-12", 0, 12), ("13+", 13, None)))
    got = evaluate(spark, lambda c: X.kid_age_band(c, rules), [12, 13, None], "int")
    assert got == ["0-12", "13+", "unknown"]


def test_campaign_bounds_are_inclusive(spark):
    days = [dt.date(2021, 12, 25), dt.date(2021, 12, 26), dt.date(2022, 2, 28), dt.date(2022, 3, 1),
            dt.date(2024, 12, 25), dt.date(2024, 12, 26), None]
    got = evaluate(spark, X.campaign_of, days, "date")
    assert got == ["OTHERS", "CNY", "CNY", "OTHERS", "HOLIDAY", "OTHERS", "OTHERS"]


def test_member_id_text(spark):
    texts = ["42", " 0042 ", "4a2", "", None, "99999999999999999999", "-5", "１２"]
    got = evaluate(spark, X.member_id_from_text, texts, "string")
    assert got == [42, 42, None, None, None, None, None, None]


def test_yes_no_treats_null_as_no(spark):
    got = evaluate(spark, X.yes_no, [True, False, None], "boolean")
    assert got == ["Y", "N", "N"]


@pytest.mark.parametrize("distributor,list_price,want", [
    ("A", 1, True), ("LBR", 1, False), (None, 1, False), ("A", 0, False), ("A", None, False), ("lbr", 1, True),
])
def test_reportable_rule(spark, distributor, list_price, want):
    df = spark.createDataFrame([(distributor, list_price)], "distributor_name string, is_rrp_sale int")
    assert df.where(X.is_reportable()).count() == (1 if want else 0)
