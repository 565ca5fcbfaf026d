"""Tables that others read by name.

A table's rows lie in version folders (``tillroll.sources.sinks``).  The
catalog entry points at one of them and is moved in a single step after a new
version is complete, so readers see all of the old rows or all of the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.scratch import home
from tillroll.sources.sinks import current_version, full_refresh


def default_root(spark: SparkSession, name: str) -> str:
    """Where a table lies if its publisher names no folder."""
    return f"{home(spark)}/published/{name}"


def _point_to(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog entry ``name`` show the rows under ``path``."""
    if spark.catalog.tableExists(name):
        new = spark.read.parquet(path).schema
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in new]:
            escaped = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # external: its files stay
    spark.catalog.createTable(name, path=path, source="parquet")


def publish_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace the rows of the table ``name`` by those of ``df`` and return
    them as readers of the table see them.

    The rows are written under ``root``.  If that fails, the table keeps its
    earlier rows.  If the columns have changed, the entry is made anew."""
    spark = df.sparkSession
    _point_to(spark, name, full_refresh(df, root or default_root(spark, name)))
    return spark.table(name)


def open_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The table ``name`` as published last.

    Where the catalog lasts, ``spark.table(name)`` does the same.  Without a
    lasting catalog a new application doesn't know the name yet; it is then
    entered from the published versions under ``root``."""
    if not spark.catalog.tableExists(name):
        path = current_version(spark, root or default_root(spark, name))
        if path is None:
            raise FileNotFoundError(f"no published table {name}")
        _point_to(spark, name, path)
    return spark.table(name)
