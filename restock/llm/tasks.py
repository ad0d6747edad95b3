"""Running this package's Python functions in Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import restock

ROWS = 500


def share_package(spark: SparkSession) -> None:
    """Let new Python workers import this package from where the driver did.

    That suffices where both see the same disk; a cluster installs the package
    on its machines or gets it with --py-files.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(restock.__file__).parents[1]))


def mapped(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """df.mapInArrow with this package importable in the tasks.

    function gets at most ROWS rows at a time, so that long texts don't add up
    to more memory than a Python worker should take, and unused memory goes back
    when a task ends, since workers live on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS))
        pa.default_memory_pool().release_unused()

    share_package(df.sparkSession)
    return df.mapInArrow(run, schema)
