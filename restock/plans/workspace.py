"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that must write (reports, audit rows, quarantines, streaming state) put
each run under a fresh folder of the session's checkpoint directory, which a
cluster must set to shared storage (``spark.checkpoint.dir``). A local session without
one uses a folder of its warehouse. The library
never removes these folders: whoever set the directory clears it once the
results have been read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; set under its warehouse if a local session has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared directory, for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def kept(df: DataFrame, name: str = "table") -> DataFrame:
    """df written once to the shared directory and read back, so that later steps never recompute it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
