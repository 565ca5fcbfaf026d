"""Catalogue operators: minimum ages, the adult SKU set, product attributes,
audience tags and the reporting table's product columns.

The catalogue and the assortment list are lookups of a few thousand rows;
while their estimated size is under the broadcast threshold the planner
broadcasts them and the fact is joined without being shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import min_age_of, price_band_of
from tillroll.rules import DEFAULT_RULES, Rules


def product_min_age(products: DataFrame) -> DataFrame:
    """Each catalogue row with the minimum buyer age from its label."""
    return products.select("sku_id", "age_mark", min_age_of("age_mark").alias("min_age"))


def adult_sku_set(products: DataFrame, threshold: float = DEFAULT_RULES.adult_min_age) -> DataFrame:
    """Distinct SKUs with any catalogue row whose minimum age reaches the
    threshold.  A null SKU on such a row is kept: it matters for the
    three-valued 'not in the set' test of the kids flag."""
    return (product_min_age(products)
            .where(F.col("min_age") >= F.lit(float(threshold)))
            .select("sku_id").distinct())


def product_dimension(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Product attributes per catalogue row; a SKU listed twice gives two rows."""
    return products.select(
        "sku_id", "sku_name_cn", "product_line",
        F.coalesce("on_street_date", "launch_date").alias("launch_date"),
        F.col("rsp").alias("list_price"),
        price_band_of("rsp", rules.price_cuts).alias("price_band"),
        "age_mark",
    )


def audience_of(adult_marker: str = "_adult") -> F.Column:
    return F.when(F.col(adult_marker), F.lit("adult product")).otherwise(F.lit("kids product"))


def with_audience(df: DataFrame, adult: DataFrame, out: str = "audience") -> DataFrame:
    """Tag each row's SKU as an adult or kids product.  Unknown and null SKUs
    are kids products."""
    marker = adult.where(F.col("sku_id").isNotNull()).select("sku_id", F.lit(True).alias("_adult"))
    return (df.join(marker, "sku_id", "left")
              .withColumn(out, audience_of("_adult"))
              .drop("_adult"))


def sku_audience(lines: DataFrame, adult: DataFrame) -> DataFrame:
    """One row per distinct SKU sold, null included, with its audience."""
    return with_audience(lines.select("sku_id").distinct(), adult).select("sku_id", "audience")


def mart_product_columns(lines: DataFrame, products: DataFrame, assortment: DataFrame,
                         adult: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Product columns of the reporting table per distinct SKU on the given
    lines, fanned out by repeated catalogue and assortment rows."""
    skus = lines.select("sku_id").distinct()
    dim = product_dimension(products, rules).select(
        "sku_id", F.col("product_line").alias("catalog_line"), "launch_date",
        "list_price", "price_band", "age_mark")
    status = assortment.select("sku_id", "product_status")
    out = (skus.join(dim, "sku_id", "left")
               .join(status, "sku_id", "left")
               .withColumn("product_status", F.coalesce("product_status", F.lit("NOT FOUND"))))
    return with_audience(out, adult).select(
        "sku_id", "catalog_line", "launch_date", "product_status", "list_price",
        "price_band", "age_mark", "audience")


def catalogue_duplicate_skus(products: DataFrame) -> DataFrame:
    """SKUs listed more than once, with how their rows disagree."""
    return (products.groupBy("sku_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("age_mark").alias("age_marks"),
                 F.countDistinct("rsp").alias("prices"),
                 F.countDistinct("product_line").alias("lines"))
            .where(F.col("rows") >= 2))
