"""Streaming refresh over whole stock sheet files: each new file is one request.

Where the wholesaler drops a complete sheet file per stock take, each file may
carry its own size columns, which a row stream with one fixed schema cannot
express. So the stream carries only file paths (``binaryFile``, contents never
read by the stream) with one file per micro-batch, and each batch runs the
whole reconciliation job on its file: both reports and the audit are written
as the run whose id is the batch id. A replayed batch rewrites that run; the
checkpoint keeps a restart from running a file twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from restock.operators.reshape import AS_CODED
from restock.plans import job
from restock.plans.pipeline import Reconciliation
from restock.sources.readers import read_stock


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def run_sheet_batch(
    batch: DataFrame,
    batch_id: int,
    catalog: Callable[[], DataFrame],
    out: str,
    fmt: str,
    mode: str,
    read_options: Mapping[str, str] | None = None,
    **outputs,
) -> None:
    """Reconcile the sheet file of one micro-batch (at most one path) as run ``batch_id``, with the catalog as it is now."""
    spark = batch.sparkSession
    # One path per batch (maxFilesPerTrigger=1): a single row of metadata.
    paths = [row.path for row in batch.select("path").collect()]
    for path in paths:
        sheet, layout = read_stock(spark, path, fmt, **(read_options or {}))
        job.run(Reconciliation(sheet, layout, catalog(), mode), out, run_id=batch_id, **outputs)


def start_sheet_refresh(
    spark: SparkSession,
    folder: str,
    catalog: Callable[[], DataFrame],
    out: str,
    checkpoint: str,
    fmt: str = "csv",
    pattern: str = "*",
    mode: str = AS_CODED,
    available_now: bool = True,
    processing_time: str | None = None,
    sheets: bool = False,
    qty_header: str = "qty",
    read_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start reconciling every sheet file that arrives in ``folder``, one file per batch.

    ``catalog`` is called for each file. ``sheets`` and ``qty_header`` are those
    of the batch job: whether and how both reports are written as headed CSV.
    ``read_options`` are those of the stock reader, such as ``multiLine="false"``
    for large CSV files without line breaks in cells.
    """
    paths = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", 1)
        .load(folder)
        .select("path")
    )
    writer = paths.writeStream.foreachBatch(
        lambda batch, batch_id: run_sheet_batch(
            batch, batch_id, catalog, out, fmt, mode, read_options, sheets=sheets, qty_header=qty_header
        )
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
