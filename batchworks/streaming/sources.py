"""Reading Parquet tables as append-only file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchworks.sources.storage import is_directory


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path``: a folder of part files, or a single file.

    New files added to a folder are picked up by later triggers. A single file is streamed
    through its parent folder with a file-name filter, since file streams read folders. Files
    count whatever their age; by default a file stream passes over those a week older than the
    newest.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)
