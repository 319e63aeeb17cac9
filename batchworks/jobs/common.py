"""Shared job plumbing: publishing a result table together with its text report."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from batchworks.sources.storage import new_folder, report_folder
from batchworks.sources.textio import read_lines, write_lines


def publish(
    spark: SparkSession,
    name: str,
    result: DataFrame,
    report: Callable[[DataFrame], DataFrame] | None = None,
    order: list[Column] | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Compute ``result`` once into a Parquet table of this run, write its text report from
    that table, and return the table (in ``order`` when given).

    ``report`` maps the result to a one-column DataFrame of lines; the lines are written in
    ``order`` to a new folder among the reports called ``name``.
    """
    folder = new_folder(spark, name)
    result.write.parquet(f"{folder}/table")
    table = spark.read.parquet(f"{folder}/table")
    if report is not None:
        if single_file:
            ordered = table.repartition(1).sortWithinPartitions(*order)
        else:
            ordered = table.orderBy(*order) if order else table
        write_lines(report(ordered), report_folder(spark, name))
    return table.orderBy(*order) if order else table


def written_and_read(name: str, table: DataFrame, lines: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``lines`` as the report ``name``, read it back and return ``parse`` of its lines.

    Fails unless the parsed rows are the rows of ``table``. The two are compared by their number
    and two sums over row hashes, so nothing is sorted or joined for it.
    """
    spark = table.sparkSession
    folder = report_folder(spark, name)
    write_lines(lines, folder)
    back = parse(read_lines(spark, folder))

    def digest(rows: DataFrame):
        code = F.xxhash64(*rows.columns)
        return rows.agg(F.count("*"), F.bit_xor(code), F.sum(code.cast("decimal(38,0)"))).first()

    if digest(back) != digest(table):
        raise ValueError(f"the rows read from {folder} differ from those written")
    return back


def publish_checked(spark: SparkSession, name: str, checked: DataFrame, columns: list[str]) -> DataFrame:
    """Write rows with a ``reason`` column (null for clean rows) in one pass, partitioned into
    ``outcome=clean`` and ``outcome=quarantine``; return the clean rows with ``columns``.

    Quarantined rows keep every column plus their reason. Reading the clean rows back prunes
    the quarantine partition.
    """
    folder = new_folder(spark, name)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(folder)
    return spark.read.parquet(folder).where(F.col("outcome") == "clean").select(*columns)


def save_batches(spark: SparkSession, folder: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Write each batch in turn as plain Parquet below ``folder``; return all rows with their ``batch`` number."""
    for number, rows in enumerate(batches):
        rows.write.parquet(f"{folder}/batch={number}")
    return spark.read.parquet(folder)
