"""Tables published by name, and the reporting table kept up to date by day."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from builders import table
from row_bags import as_bag
from tillroll.sources.catalog import open_table, publish_table


def test_a_published_table_is_found_by_its_name(spark, scratch_dir):
    name, root = "till_numbers", f"{scratch_dir}/numbers"
    assert publish_table(spark.range(3), name, root).count() == 3
    assert publish_table(spark.range(5), name, root).count() == 5
    assert as_bag(spark.newSession().table(name).collect()) == as_bag(spark.range(5).collect())
    with pytest.raises(Exception, match="no such luck"):
        publish_table(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("no such luck")).cast("long"))
                                            .otherwise(F.col("id")).alias("id")), name, root)
    assert spark.table(name).count() == 5
    publish_table(spark.range(2).withColumn("text", F.lit("it's")), name, f"{scratch_dir}/it's")
    assert spark.table(name).columns == ["id", "text"]
    spark.sql(f"DROP TABLE {name}")
    assert open_table(spark, name, root).count() == 5
    with pytest.raises(FileNotFoundError):
        open_table(spark, "till_nothing", f"{scratch_dir}/nothing")
    spark.sql(f"DROP TABLE {name}")


def test_another_application_opens_the_table(spark, scratch_dir):
    publish_table(spark.range(4), "till_shared", f"{scratch_dir}/shared")
    spark.sql("DROP TABLE till_shared")
    code = ("from pyspark.sql import SparkSession\nfrom tillroll.sources.catalog import open_table\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            f"print('rows', open_table(s, 'till_shared', '{scratch_dir}/shared').count())")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=scratch_dir)
    assert "rows 4" in done.stdout
