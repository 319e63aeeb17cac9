"""Access to the Parquet tables the jobs read.

A table ``name`` lives at ``{data_dir}/{name}.parquet`` (a file or a folder of part files).
Reading goes through ``spark.read.parquet`` so that Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
