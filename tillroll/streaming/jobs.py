"""Streaming jobs over the order-line files of one location:
``job(spark, location) -> DataFrame``.

Each job runs its stream until the files present have been processed
(``availableNow``), keeping its checkpoint and output under the lasting folder
of ``tillroll.functions.scratch.home``, named after the job and the input
location.  Running a job again, also from another application, resumes from
its checkpoint: files already processed are not read again, and the result is
unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.scratch import home
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.tables import table_path
from tillroll.streaming import order_stream as st


def stream_folder(spark: SparkSession, job: str, location: str) -> str:
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{home(spark)}/streams/{job}/{digest}"


def _orders(spark: SparkSession, location: str) -> DataFrame:
    return st.order_line_stream(spark, table_path(location, "order_detail"))


def _run_keyed(spark: SparkSession, location: str, job: str, updates: DataFrame, keys) -> DataFrame:
    folder = stream_folder(spark, job, location)
    table = st.KeyedTable(f"{folder}/table", tuple(keys))
    st.start_keyed(updates, table, f"{folder}/checkpoint").awaitTermination()
    table.compact(spark)
    return table.read(spark)


def _run_append(spark: SparkSession, location: str, job: str, rows: DataFrame) -> DataFrame:
    folder = stream_folder(spark, job, location)
    st.start_append(rows, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/table")


def order_detail_stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Append arriving order lines to a table, exactly once per input row."""
    return _run_append(spark, location, "order_detail_ingest", st.ingest_rows(_orders(spark, location)))


def stream_dedup_lines(spark: SparkSession, location: str) -> DataFrame:
    """Append arriving order lines with repeated loads dropped, in whatever
    order and however late files arrive."""
    folder = stream_folder(spark, "dedup_lines", location)
    table = st.DistinctTable(f"{folder}/table")
    st.start_batches(_orders(spark, location), table.write_batch, f"{folder}/checkpoint").awaitTermination()
    return table.read(spark)


def stream_store_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Running daily purchase totals per store, lines more than three days
    late dropped (and counted in the keyed table's ``late_lines``)."""
    table = _run_keyed(spark, location, "store_daily_sales",
                       st.store_daily_updates(_orders(spark, location)), st.KEYS["store_daily"])
    return st.store_daily_sales(table)


def stream_late_line_count(spark: SparkSession, location: str) -> DataFrame:
    """Number of purchase lines the store daily totals dropped as late."""
    table = _run_keyed(spark, location, "late_line_count",
                       st.store_daily_updates(_orders(spark, location)), st.KEYS["store_daily"])
    return st.dropped_late_lines(table)


def stream_member_first_purchase(spark: SparkSession, location: str) -> DataFrame:
    table = _run_keyed(spark, location, "member_first_purchase",
                       st.member_first_purchase_updates(_orders(spark, location)),
                       st.KEYS["member_first_purchase"])
    return st.member_first_purchase(table)


def stream_order_totals_upsert(spark: SparkSession, location: str) -> DataFrame:
    return _run_keyed(spark, location, "order_totals",
                      st.order_totals_updates(_orders(spark, location)), st.KEYS["order_totals"])


def stream_campaign_daily_members(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    table = _run_keyed(spark, location, "campaign_daily_members",
                       st.daily_member_updates(_orders(spark, location)), st.KEYS["daily_members"])
    return st.campaign_daily_members(table, rules)
