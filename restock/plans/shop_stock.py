"""The shop's stock as a table in buckets, of which an import rewrites only those it touches.

A SKU's hash tells its bucket. An import writes a new version of each bucket that it
has SKUs of, from that bucket's last version; readers take every bucket's last version.
Nothing is ever overwritten or deleted, so a failed import leaves the stock as it was,
and a repeated one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.plans.snapshots import SNAPSHOT

SCHEMA = f"sku string, handle string, qty double, {SNAPSHOT} bigint, version bigint, bucket int"
COLUMNS = ["sku", "handle", "qty", SNAPSHOT]


class ShopStock:
    """Stock under ``folder``. Choose ``buckets`` once, so that one holds about as much as a task should write."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        spark.createDataFrame([], SCHEMA).write.mode("append").partitionBy("version", "bucket").parquet(self.folder)

    def _rows(self) -> DataFrame:
        rows = self.spark.read.schema(SCHEMA).parquet(self.folder)
        # One row per bucket and import: small, and read from the folders' names.
        last = rows.select("bucket", "version").distinct().groupBy("bucket").agg(F.max("version").alias("version"))
        return rows.join(F.broadcast(last), ["bucket", "version"], "left_semi")

    def current(self) -> DataFrame:
        """sku, handle, qty and snapshot_id of every SKU as its newest export has it."""
        return self._rows().select(*COLUMNS)

    def load(self, export: DataFrame, version: int) -> None:
        """Import per-snapshot exports as the given version, which must grow from import to import.

        SKUs that an export lacks keep their quantity, and an older snapshot
        imported again changes nothing newer.
        """
        new = export.select(*COLUMNS, F.pmod(F.xxhash64("sku"), F.lit(self.buckets)).cast("int").alias("bucket"))
        touched = F.broadcast(new.select("bucket").distinct())  # at most one row per bucket
        held = self._rows().where(F.col("version") < version).join(touched, "bucket", "left_semi").select(*COLUMNS, "bucket")
        latest = F.max_by(F.struct("handle", "qty", SNAPSHOT), SNAPSHOT).alias("latest")
        # Sent by bucket once, to be merged and written there.
        merged = held.unionAll(new).repartition("bucket").groupBy("bucket", "sku").agg(latest).select("sku", "latest.*", F.lit(version).cast("bigint").alias("version"), "bucket")
        (
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("version", "bucket").parquet(self.folder)
        )
