"""tillroll: retail sales and loyalty analytics on Spark DataFrames.

The library turns order lines and their member, product and store lookups
into a wide per-sale-line loyalty reporting table, and into the reports that
are built around it.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst can prune columns,
push filters into the Parquet scans and pick the join strategies.

Layout:

* ``tillroll.rules``      -- business constants (campaigns, core lines, ...)
* ``tillroll.sources``    -- table schemas, readers, conform jobs and sinks
* ``tillroll.functions``  -- column expressions and skew-safe helpers
* ``tillroll.operators``  -- the DataFrame operators
* ``tillroll.plans``      -- jobs over named tables: ``job(spark, location)``
* ``tillroll.streaming``  -- Structured Streaming jobs over order-line files
"""

from tillroll.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
