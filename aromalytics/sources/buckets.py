"""Tables kept in buckets by key, of which an update rewrites only the buckets that it touches.

Nothing is overwritten or deleted. New versions of buckets go to a new run folder, and a
small manifest, written last, names the current folder of every bucket. Readers take the
newest manifest, so they see an update whole or not at all, and a failed update leaves the
table as it was. Old versions and manifests are left to the retention of the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sinks import latest_run, write_parquet

BUCKET = "_bucket"
MANIFEST = "bucket int, buckets int, folder string"


class BucketedTable:
    """The table below ``path`` with one row per ``key``.

    ``buckets`` holds for a new table; an existing one keeps its number. Choose it so that a bucket
    fits one task. The manifest is read once: use one object per writer, and a new one to see others' updates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        newest = latest_run(spark, f"{self.path}/manifest")
        rows = spark.read.schema(MANIFEST).parquet(newest).collect() if newest else []
        self.buckets = rows[0]["buckets"] if rows else buckets
        self.folders = {r["bucket"]: r["folder"] for r in rows}

    def bucket(self) -> Column:
        """The bucket that a row belongs to."""
        return F.pmod(F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """Buckets that hold, or would hold, the rows of ``keys``."""
        return sorted(r[0] for r in keys.select(self.bucket()).distinct().collect())

    def read(self, only: list[int] | None = None) -> DataFrame:
        """All rows, or those of the buckets ``only``; no other files are listed or read."""
        folders = [f"{self.path}/{self.folders[b]}" for b in (self.folders if only is None else only) if b in self.folders]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, touched: list[int]) -> None:
        """Make ``rows`` the contents of the buckets ``touched``, all others stay."""
        if not touched:
            return
        folder = write_parquet(rows.select(*self.schema.names, self.bucket().alias(BUCKET)).repartition(len(touched), BUCKET),
                               f"{self.path}/rows", partition_by=[BUCKET])
        run = folder[len(self.path) + 1:]
        self.folders |= {b: f"{run}/{BUCKET}={b}" for b in touched}
        manifest = [(b, self.buckets, f) for b, f in sorted(self.folders.items())]
        write_parquet(self.spark.createDataFrame(manifest, MANIFEST).coalesce(1), f"{self.path}/manifest")
