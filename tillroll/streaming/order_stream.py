"""Structured Streaming jobs over arriving order-line files.

Every job reads order-line files with the declared schema and records its
progress in a checkpoint folder, so it can be stopped and restarted at any
point without losing or repeating rows:

* append jobs write through Spark's file sink, whose commit log makes each
  micro-batch visible exactly once;
* keyed jobs keep running totals in Spark's state store and emit, per
  micro-batch, the new value of every key it touched.  ``KeyedTable``
  writes those updates to a folder per batch id (rewritten, not added to,
  if a batch is replayed after a failure) and reads the table back as the
  latest value per key -- an upsert by key -- starting from its newest
  compacted snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.expressions import campaign_of, is_list_price_sale, is_purchase
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources.sinks import current_version, full_refresh
from tillroll.sources.tables import ORDER_DETAIL


def stream_path(path: str) -> str:
    """A path the file stream source accepts whether ``path`` is a single
    file or a folder of files: a glob matching exactly that name."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def order_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files under ``path`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(ORDER_DETAIL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


@dataclass(frozen=True)
class KeyedTable:
    """A table keyed by ``keys``, upserted one micro-batch at a time.

    Updates land in one folder per batch id.  ``compact`` folds everything
    so far into a snapshot (one row per key, with the batch id of its newest
    value) published through the versioned full refresh; reads start from
    the newest snapshot and add only later batches, so a read costs the
    number of keys plus the recent updates, however long the stream has run.
    """

    path: str
    keys: tuple[str, ...]

    @property
    def snapshots(self) -> str:
        return f"{self.path}_snapshots"

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def _updates(self, spark: SparkSession) -> DataFrame:
        batches = spark.read.parquet(self.path)
        snapshot = current_version(spark, self.snapshots)
        if snapshot is None:
            return batches
        snap = spark.read.parquet(snapshot)
        through = snap.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).scalar()
        return snap.unionByName(batches.where(F.col("batch_id") > through))

    def _latest(self, spark: SparkSession) -> DataFrame:
        newest = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return (self._updates(spark).withColumn("_n", F.row_number().over(newest))
                .where(F.col("_n") == 1).drop("_n"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest value of every key."""
        return self._latest(spark).drop("batch_id")

    def compact(self, spark: SparkSession) -> None:
        """Publish a new snapshot holding the latest value of every key."""
        full_refresh(self._latest(spark), self.snapshots)


@dataclass(frozen=True)
class DistinctTable:
    """A table that takes each distinct order line once, all columns compared
    and nulls equal.

    A repeat carries its original's load time, so a batch is compared only
    with the table's rows of the same load days, and no state is kept between
    batches.  Rows land in a folder per batch id; a replayed batch looks at
    earlier batches alone and rewrites its own folder.
    """

    path: str

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        day = F.coalesce(F.to_date("load_time"), F.lit(dt.date(1900, 1, 1)))
        # Dealt by load time, a day's rows lie in few tasks and make few files; equal rows always meet.
        new = rows.repartitionByRange("load_time", "order_id", "sku_id").distinct().withColumn("load_day", day)
        if batch_id:
            days = [r[0] for r in rows.select(day).distinct().collect()]
            known = self._rows(spark).where((F.col("batch_id") < batch_id) & F.col("load_day").isin(days)).alias("known")
            same = reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in rows.columns))
            new = new.alias("new").join(known, same, "left_anti")
        new.write.mode("overwrite").partitionBy("load_day").parquet(f"{self.path}/batch_id={batch_id}")

    def _rows(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*ORDER_DETAIL, T.StructField("batch_id", T.LongType()), T.StructField("load_day", T.DateType())])
        return spark.read.schema(schema).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark).drop("batch_id", "load_day")


def start_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Hand what has arrived to ``write``, one micro-batch at a time."""
    return (rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def start_keyed(updates: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True,
                query_name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a keyed table."""
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(table.write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_append(rows: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table through the file sink."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", target))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- the stream transformations -------------------------------------------

def ingest_rows(stream: DataFrame) -> DataFrame:
    """Order lines unchanged, for append-only ingestion."""
    return stream


def accepted_late(stream: DataFrame, hours: int = 72) -> F.Column:
    """A line is accepted when it was loaded within ``hours`` of the start
    of its sale date."""
    deadline = F.col("date_id").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return F.coalesce(F.col("load_time") < deadline, F.lit(False))


def store_daily_updates(stream: DataFrame, hours: int = 72) -> DataFrame:
    """Running purchase totals per store and sale date, and the count of
    dropped late lines."""
    ok = accepted_late(stream, hours)
    return (stream.where(is_purchase())
            .groupBy("store_code", "date_id")
            .agg(F.sum(ok.cast("long")).alias("lines"),
                 F.sum(F.when(ok, F.col("sales_qty").cast("long"))).alias("units"),
                 F.sum(F.when(ok, F.col("rrp_amount"))).alias("amount"),
                 F.sum((~ok).cast("long")).alias("late_lines")))


def member_first_purchase_updates(stream: DataFrame) -> DataFrame:
    """Each member's earliest payment with the smallest order and store at
    that time; an earlier late line replaces the answer."""
    buys = stream.where(is_purchase() & F.col("member_id").isNotNull() & F.col("paid_at").isNotNull())
    return (buys.groupBy("member_id")
            .agg(F.min(F.struct("paid_at", "order_id")).alias("_o"),
                 F.min(F.struct("paid_at", "store_code")).alias("_s")))


def order_totals_updates(stream: DataFrame) -> DataFrame:
    """Running lines, units, amount and last load time per order."""
    return (stream.where(is_list_price_sale())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("sales_qty").cast("long")).alias("units"),
                 F.sum("rrp_amount").alias("amount"),
                 F.max("load_time").alias("last_load_time")))


def daily_member_updates(stream: DataFrame) -> DataFrame:
    """Purchase lines per sale date and member."""
    return (stream.where(is_purchase() & F.col("member_id").isNotNull())
            .groupBy("date_id", "member_id").agg(F.count(F.lit(1)).alias("lines")))


# --- reading the keyed results ------------------------------------------------

def store_daily_sales(table: DataFrame) -> DataFrame:
    return (table.where(F.col("lines") > 0)
            .select("store_code", "date_id", "lines", "units", "amount"))


def dropped_late_lines(table: DataFrame) -> DataFrame:
    return table.agg(F.coalesce(F.sum("late_lines"), F.lit(0)).cast("long").alias("late_lines"))


def member_first_purchase(table: DataFrame) -> DataFrame:
    return table.select("member_id", F.col("_o.paid_at").alias("first_paid_at"),
                        F.col("_o.order_id").alias("first_order_id"),
                        F.col("_s.store_code").alias("first_store"))


def campaign_daily_members(table: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return (table.groupBy("date_id")
            .agg(F.count(F.lit(1)).alias("members"), F.sum("lines").cast("long").alias("lines"))
            .select(campaign_of("date_id", rules).alias("campaign"), "date_id", "members", "lines"))


KEYS: dict[str, Sequence[str]] = {
    "store_daily": ("store_code", "date_id"),
    "member_first_purchase": ("member_id",),
    "order_totals": ("order_id",),
    "daily_members": ("date_id", "member_id"),
}
