"""Shared folders of jobs that write.

Intermediate results live under the cluster's checkpoint folder, in a folder
of their own per run.  Published tables and the progress of streams must be
found again by later applications, so they live under a lasting folder: the
setting ``spark.tillroll.dir``, or the session's warehouse if that is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

HOME_SETTING = "spark.tillroll.dir"


def home(spark: SparkSession) -> str:
    """The lasting folder for published tables and stream progress."""
    folder = spark.conf.get(HOME_SETTING, None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillroll"
    return folder.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of this application: the one it has, or else a
    new one under ``spark.checkpoint.dir`` or the lasting folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{home(spark)}/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder under the checkpoint folder that no earlier run used."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
