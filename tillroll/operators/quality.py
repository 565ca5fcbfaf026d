"""Data-quality reports: column profiles, orphaned references, duplicated
lookup keys, late arrivals and shared orders.

These explain why the reporting table has the rows it has: duplicated
lookup keys multiply rows, orders with several members or payment times
repeat or split them, and late lines change last month's figures.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.members import conform_member_ids


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls and distinct non-null values per column, plus a '*row*'
    entry counting distinct whole rows (nulls equal).

    Every row is unpivoted into (column, value as text) cells and folded by
    cell on the map side, so a column with few values costs a few rows per
    task; one more aggregation per column gives all three counts.  (Many
    ``countDistinct`` calls in one aggregation would instead copy each row
    once per column.)  The text form keeps values distinct, because each
    column has one type and its text form is exact.
    """
    cols = df.columns
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_v"))
                               for c in cols]))
    per_value = df.select(cells).groupBy("column_name", "_v").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.count("_v").cast("long").alias("distinct_values"))
    # One row per column even for an empty table; the list is the schema.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    per_column = (F.broadcast(names).join(per_column, "column_name", "left")
                  .select("column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                           for c in ("rows", "null_rows", "distinct_values")]))
    # Both one-row counts are summed into the '*row*' entry.
    counts = (df.select(F.lit(1).alias("_r"), F.lit(0).alias("_d"))
              .unionByName(df.distinct().select(F.lit(0).alias("_r"), F.lit(1).alias("_d"))))
    row_entry = counts.agg(F.lit("*row*").alias("column_name"),
                           F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("rows"),
                           F.lit(0).cast("long").alias("null_rows"),
                           F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("distinct_values"))
    return per_column.unionByName(row_entry)


def orphan_reference_report(lines: DataFrame, products: DataFrame, stores: DataFrame,
                            members: DataFrame) -> DataFrame:
    """Lines whose SKU, store or member is missing from its lookup.

    Lines are counted per key first; only the per-key counts are matched
    against the lookups, so a hot key is one row in the anti-join.
    """
    def orphans(check: str, key: str, known: DataFrame, skip_null: bool) -> DataFrame:
        src = lines.where(F.col(key).isNotNull()) if skip_null else lines
        per_key = src.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        missing = per_key.join(known.select(key).distinct(), key, "left_anti")
        return missing.agg(F.lit(check).alias("check"),
                           F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("lines"),
                           F.count(F.lit(1)).alias("keys"))

    member_ids = conform_member_ids(members).select("member_id")
    return (orphans("sku", "sku_id", products, True)
            .unionByName(orphans("store", "store_code", stores, False))
            .unionByName(orphans("member", "member_id", member_ids, True)))


def lookup_key_conflicts(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Lookup keys occurring in two or more rows, per table: ``tables`` maps a
    table name to (frame, key column)."""
    parts = []
    for name, (df, key) in tables.items():
        rows = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        distinct_rows = (df.distinct().groupBy(F.col(key).alias("_key"))
                         .agg(F.count(F.lit(1)).alias("distinct_rows")))
        parts.append(rows.where(F.col("rows") >= 2)
                     .join(distinct_rows, F.col(key).eqNullSafe(F.col("_key")))
                     .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                             "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Days from sale to warehouse load per sale month."""
    lag = F.datediff(F.to_date("load_time"), "date_id")
    return (lines.withColumn("_lag", lag)
            .groupBy("solar_year", "solar_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum((F.col("_lag") >= 2).cast("long")).alias("late_lines"),
                 F.max("_lag").alias("max_lag_days")))


def shared_order_report(lines: DataFrame) -> DataFrame:
    """Orders with two or more members or two or more payment times."""
    return (lines.groupBy("order_id")
            .agg(F.countDistinct("member_id").alias("members"),
                 F.countDistinct("paid_at").alias("paid_times"),
                 F.count(F.lit(1)).alias("lines"))
            .where((F.col("members") >= 2) | (F.col("paid_times") >= 2)))
