"""Every job that has reference SQL returns exactly the rows DuckDB returns
for that SQL over the same tables: same columns in the same order, and the
same multiset of rows.

The SQL states each result directly (correlated ``EXISTS``, plain windows),
so the comparison checks the rewrites the Spark jobs use (keyed summaries,
range-sliced ranks, map-side folds).  It runs over the smallest generated
tables and over the ``odd`` tables, which hold nulls, repeated rows and
repeated keys; the headline jobs also run at the next scale up.
"""

from __future__ import annotations

import duckdb
import pytest

from row_bags import as_bag
from tillroll.plans import mart_jobs, report_jobs
from tillroll.plans.sql import reference_names, reference_sql
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming import jobs as stream_jobs

HEADLINE = ("basket_flags", "prior_year_member_flags", "prior_year_line_flags",
            "purchase_sequence", "mart_member_columns", "multi_unit_orders", "member_purchase_gaps",
            "store_assortment_gaps", "birthday_offer_list", "shared_account_alerts")


def job(name: str):
    for module in (mart_jobs, report_jobs, stream_jobs):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duck_rows(location: str, sql: str):
    con = duckdb.connect()
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def check(spark, location: str, name: str) -> None:
    df = job(name)(spark, location)
    want_cols, want_rows = duck_rows(location, reference_sql(name))
    assert df.columns == want_cols
    got, want = as_bag(df.collect()), as_bag(want_rows)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{name}: {sum(got.values())} rows vs {sum(want.values())}; "
        f"extra {list(extra.items())[:3]}; missing {list(missing.items())[:3]}")


def test_every_job_with_sql_exists():
    for name in reference_names():
        assert callable(job(name))


@pytest.mark.parametrize("name", reference_names())
def test_small_tables(spark, data_dir, name):
    check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", reference_names())
def test_odd_tables(spark, data_dir, name):
    check(spark, f"{data_dir}/odd", name)


@pytest.mark.parametrize("name", HEADLINE)
def test_headline_jobs_at_larger_scale(spark, data_dir, name):
    check(spark, f"{data_dir}/sf0.01", name)
