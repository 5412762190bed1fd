"""Where jobs that write keep their output.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session. Each run takes a fresh
sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/quotebook/{job}-{uuid.uuid4().hex}"
