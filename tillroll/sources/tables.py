"""Declared schemas of the source tables and their readers.

Tables are read with their declared schema instead of an inferred one, so a
drifted file fails loudly at the scan and Catalyst knows every type up front.
A table lives at ``<location>/<name>.parquet`` (a file or a folder of part
files); only the columns a query selects are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORDER_DETAIL = T.StructType([
    T.StructField("date_id", T.DateType()),
    T.StructField("solar_year", T.IntegerType()),
    T.StructField("solar_month", T.IntegerType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("fiscal_month", T.IntegerType()),
    T.StructField("fiscal_week", T.IntegerType()),
    T.StructField("distributor_name", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("sales_qty", T.IntegerType()),
    T.StructField("rrp_amount", MONEY),
    T.StructField("unit_rrp", MONEY),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("is_rrp_sale", T.IntegerType()),
    T.StructField("is_effective", T.BooleanType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("reg_channel", T.StringType()),
    T.StructField("ytd_member_status", T.StringType()),
    T.StructField("load_time", T.TimestampNTZType()),
])

MEMBER_DETAIL = T.StructType([
    T.StructField("member_detail_id", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("beneficiary_birthday", T.DateType()),
    T.StructField("has_kid", T.IntegerType()),
    T.StructField("tier_code", T.StringType()),
    T.StructField("beneficiary_type", T.StringType()),
    T.StructField("register_time", T.TimestampNTZType()),
])

BIRTHDAY_HISTORY = T.StructType([
    T.StructField("member_detail_id", T.LongType()),
    T.StructField("person_type", T.IntegerType()),
    T.StructField("birthday_status", T.IntegerType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("create_time", T.TimestampNTZType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("sku_name_cn", T.StringType()),
    T.StructField("sku_name_en", T.StringType()),
    T.StructField("rsp", MONEY),
    T.StructField("product_line", T.StringType()),
    T.StructField("on_street_date", T.DateType()),
    T.StructField("launch_date", T.DateType()),
    T.StructField("age_mark", T.StringType()),
])

STORE_INFO = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city_cn", T.StringType()),
    T.StructField("city_en", T.StringType()),
    T.StructField("province_cn", T.StringType()),
    T.StructField("province_en", T.StringType()),
    T.StructField("open_date", T.DateType()),
])

CITY_TYPES = T.StructType([
    T.StructField("city_chn", T.StringType()),
    T.StructField("city_type", T.StringType()),
])

CITY_TIERS = T.StructType([
    T.StructField("city_chn", T.StringType()),
    T.StructField("city_tier", T.StringType()),
])

ASSORTMENT_STATUS = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("product_status", T.StringType()),
])

MEMBER_TIER_HISTORY = T.StructType([
    T.StructField("member_detail_id", T.LongType()),
    T.StructField("tier_code", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_detail": ORDER_DETAIL,
    "member_detail": MEMBER_DETAIL,
    "birthday_history": BIRTHDAY_HISTORY,
    "product_info": PRODUCT_INFO,
    "store_info": STORE_INFO,
    "city_types": CITY_TYPES,
    "city_tiers": CITY_TIERS,
    "assortment_status": ASSORTMENT_STATUS,
    "member_tier_history": MEMBER_TIER_HISTORY,
}


def table_path(location: str, name: str) -> str:
    """Path of a source table under a location."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


@dataclass(frozen=True)
class Sources:
    """Lazy handles on the source tables under one location."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    @property
    def order_detail(self) -> DataFrame:
        return self.table("order_detail")

    @property
    def member_detail(self) -> DataFrame:
        return self.table("member_detail")

    @property
    def birthday_history(self) -> DataFrame:
        return self.table("birthday_history")

    @property
    def product_info(self) -> DataFrame:
        return self.table("product_info")

    @property
    def store_info(self) -> DataFrame:
        return self.table("store_info")

    @property
    def city_types(self) -> DataFrame:
        return self.table("city_types")

    @property
    def city_tiers(self) -> DataFrame:
        return self.table("city_tiers")

    @property
    def assortment_status(self) -> DataFrame:
        return self.table("assortment_status")

    @property
    def member_tier_history(self) -> DataFrame:
        return self.table("member_tier_history")
