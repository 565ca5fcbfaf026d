"""Small hand-built tables for operator tests.

Rows are given as dicts naming only the columns a test cares about; the
other columns of the declared schema are null.
"""

from __future__ import annotations

from tillroll.sources.tables import SCHEMAS


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
