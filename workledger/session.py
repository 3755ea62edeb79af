"""Scratch locations for jobs that write intermediate or output tables.

Jobs that cut lineage or persist tables write below the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage.  When
the setting is absent and Spark runs in local mode, a fresh temporary
folder is taken as the checkpoint folder; on a cluster an absent setting
is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="workledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, in a single job (a
    checkpoint computes its plan twice unless cached), and the result
    carries exact size statistics for the planner.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
