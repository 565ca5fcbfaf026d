"""Numbering rows from 0 without gaps and without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scratch import new_run_folder


def numbered(rows: DataFrame, number: str) -> DataFrame:
    """``rows`` with a long column ``number`` that follows their order, such as
    that of a preceding ``orderBy``.  They are written out, so that the numbers
    stay the same however often the result is used.

    Each row first gets its partition and its place in it.  Only the sizes of
    the partitions are gathered."""
    path = f"{new_run_folder(rows.sparkSession, 'numbered')}/rows"
    rows.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    written = rows.sparkSession.read.parquet(path)
    # The upper bits of ``_at`` are the partition, the lower 33 the row in it.
    part = F.shiftright("_at", 33)
    firsts, total = [], 0
    for p, size in sorted(tuple(r) for r in written.groupBy(part).count().collect()):
        firsts.append((p, total))
        total += size
    offsets = rows.sparkSession.createDataFrame(firsts, "_part long, _first long")
    return (written.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .select(*rows.columns, (F.col("_first") + F.col("_at").bitwiseAND(2 ** 33 - 1)).alias(number)))
