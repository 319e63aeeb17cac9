"""Append-only versioned tables in a shared folder.

A version is written to ``v=NNNNN/<attempt>/`` and counts once Spark's ``_SUCCESS`` commit
marker is there. Nothing is overwritten or deleted, so a job that dies mid-write leaves only
an incomplete attempt that readers ignore, and a rerun of a version simply adds an attempt.
This is what iterative jobs, upserts and streaming sinks build on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from batchworks.sources.storage import list_paths, require_committed


def save_bucketed(df: DataFrame, column: str, buckets: int, path: str) -> DataFrame:
    """Write ``df`` bucketed by ``column`` at ``path`` and return the written table.

    Spark takes the buckets of a table from the catalog, so it is registered for as long as it
    takes to read its description. No sort order is written: the joins that read the buckets
    need none. Every task writes a file for each bucket that it has rows of, so large tables should
    come partitioned by ``column``.
    """
    spark, name = df.sparkSession, f"bw_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(name)
    require_committed(spark, path)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    return table


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str, bucket_column: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.bucket_column = bucket_column
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _version_dir(self, version: int) -> str:
        return f"{self.folder}/v={version:05d}"

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``version`` and return the written table."""
        path = f"{self._version_dir(version)}/{uuid.uuid4().hex[:12]}"
        if self.bucket_column is None:
            df.write.parquet(path)
            require_committed(self.spark, path)
            return self.spark.read.parquet(path)
        return save_bucketed(df, self.bucket_column, self.buckets, path)

    def _completed(self, version: int) -> str | None:
        found = list_paths(self.spark, f"{self._version_dir(version)}/*/_SUCCESS")
        return sorted(found)[0].rsplit("/", 1)[0] if found else None

    def read(self, version: int) -> DataFrame:
        path = self._completed(version)
        if path is None:
            raise FileNotFoundError(f"version {version} of {self.folder} is not complete")
        return self.spark.read.parquet(path)

    def latest(self, limit: int | None = None) -> int | None:
        """The highest completed version (not above ``limit``), or None."""
        found = [
            int(p.rsplit("v=", 1)[1].split("/", 1)[0]) for p in list_paths(self.spark, f"{self.folder}/v=*/*/_SUCCESS")
        ]
        if limit is not None:
            found = [v for v in found if v <= limit]
        return max(found) if found else None
