"""Streaming jobs: files arriving over several runs give the same result as
all files at once, and a rerun with no new files changes nothing."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from builders import table
from row_bags import as_bag
from tillroll.sources.tables import Sources
from tillroll.streaming import jobs
from tillroll.streaming.order_stream import DistinctTable, KeyedTable

KEYED_JOBS = ("stream_order_totals_upsert", "stream_member_first_purchase", "stream_store_daily_sales",
              "stream_campaign_daily_members", "order_detail_stream_ingest", "stream_dedup_lines")


@pytest.fixture(scope="module")
def arrivals(spark, data_dir):
    lines = Sources(spark, f"{data_dir}/sf0.001").order_detail
    cut = lines.agg(F.percentile_approx("load_time", 0.5)).first()[0]
    return lines.where(F.col("load_time") <= cut), lines.where(~(F.col("load_time") <= cut))


def write_arrival(df, location: str, mode: str) -> None:
    df.coalesce(1).write.mode(mode).parquet(f"{location}/order_detail.parquet")


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_incremental_arrival_equals_one_run(spark, scratch_dir, arrivals, name):
    first, second = arrivals
    job = getattr(jobs, name)
    at_once, in_two = f"{scratch_dir}/at_once", f"{scratch_dir}/in_two"
    write_arrival(first, at_once, "overwrite")
    write_arrival(second, at_once, "append")
    want = as_bag(job(spark, at_once).collect())

    write_arrival(first, in_two, "overwrite")
    job(spark, in_two).collect()
    write_arrival(second, in_two, "append")
    got = job(spark, in_two)
    assert as_bag(got.collect()) == want
    # A rerun with nothing new reads no file again and leaves the result as it is.
    assert as_bag(job(spark, in_two).collect()) == want


def test_keyed_table_compaction_keeps_latest_values(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/keyed", ("k",))

    def batch(rows, batch_id):
        table.write_batch(spark.createDataFrame(rows, "k string, v long"), batch_id)

    batch([("a", 1), ("b", 1), (None, 7)], 0)
    batch([("a", 2)], 1)
    table.compact(spark)
    batch([("b", 3)], 2)
    want = as_bag([("a", 2), ("b", 3), (None, 7)])
    assert as_bag(table.read(spark).select("k", "v").collect()) == want
    table.compact(spark)
    assert as_bag(table.read(spark).select("k", "v").collect()) == want
    batch([("a", 5)], 3)
    assert as_bag(table.read(spark).select("k", "v").collect()) == as_bag([("a", 5), ("b", 3), (None, 7)])


def test_files_of_distinct_lines_do_not_multiply_with_tasks(spark, scratch_dir):
    days = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    lines = table(spark, "order_detail", [{"load_time": d, "order_id": f"o{i}", "sku_id": i} for d in days for i in range(40)] * 2)
    distinct = DistinctTable(f"{scratch_dir}/distinct")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # a large batch has many tasks
    try:
        distinct.write_batch(lines, 0)
    finally:
        spark.conf.unset(setting)
    got = distinct.read(spark)
    assert as_bag(got.collect()) == as_bag(lines.distinct().collect())
    assert len(got.inputFiles()) <= len(days) + int(spark.conf.get("spark.sql.shuffle.partitions"))


ONE_RUN = """
import sys
from pyspark.sql import SparkSession
from tillroll.streaming import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.tillroll.dir", sys.argv[1]).getOrCreate())
print("rows", getattr(jobs, sys.argv[3])(spark, sys.argv[2]).count())
"""


@pytest.mark.parametrize("name", ["stream_dedup_lines", "order_detail_stream_ingest"])
def test_another_application_goes_on_where_the_first_stopped(scratch_dir, arrivals, name):
    older, newer = arrivals
    location = f"{scratch_dir}/sources"

    def run() -> int:
        done = subprocess.run([sys.executable, "-c", ONE_RUN, f"{scratch_dir}/home", location, name],
                              capture_output=True, text=True, check=True)
        return int(done.stdout.split("rows")[-1])

    rows = (lambda df: df.distinct().count()) if name == "stream_dedup_lines" else (lambda df: df.count())
    write_arrival(newer, location, "overwrite")
    assert run() == rows(newer)
    # What has been read may go; older lines arrive last.
    write_arrival(older, location, "overwrite")
    assert run() == rows(newer) + rows(older)
