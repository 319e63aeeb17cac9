"""Keyed output tables fed by ``foreachBatch``, as append-only update logs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from batchworks.sources.storage import list_paths, require_committed

BATCH = "_batch"


def run_stream(
    stream: DataFrame,
    folder: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Run ``stream`` over everything available now, checkpointing progress in ``folder``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class UpdateLog:
    """Rows written per micro-batch below ``folder``: ``batch=N/<attempt>/``.

    A batch counts once one attempt carries Spark's ``_SUCCESS`` marker; a replayed batch
    adds another attempt with the same rows and readers take one attempt per batch. Each
    batch costs a write of its own rows only. Every ``compact_every`` batches the newest row
    of every key is written as ``snapshot=N/<attempt>/``; readers start from the newest
    snapshot and add only the batches after it. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], compact_every: int = 50):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    def append(self, batch_id: int, rows: DataFrame) -> None:
        path = f"{self.folder}/batch={batch_id:09d}/{uuid.uuid4().hex[:12]}"
        rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.parquet(path)
        require_committed(self.spark, path)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def _committed(self, kind: str) -> dict[int, str]:
        """Committed attempt per number for ``kind`` ('batch' or 'snapshot')."""
        found: dict[int, str] = {}
        for marker in sorted(list_paths(self.spark, f"{self.folder}/{kind}=*/*/_SUCCESS")):
            attempt = marker.rsplit("/", 1)[0]
            number = int(attempt.rsplit(f"{kind}=", 1)[1].split("/", 1)[0])
            found.setdefault(number, attempt)
        return found

    def _sources(self, upto: int | None = None) -> list[str]:
        snapshots = {n: p for n, p in self._committed("snapshot").items() if upto is None or n <= upto}
        start = max(snapshots) if snapshots else -1
        batches = [
            p for n, p in sorted(self._committed("batch").items()) if n > start and (upto is None or n <= upto)
        ]
        return ([snapshots[start]] if snapshots else []) + batches

    def _newest(self, paths: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*paths)
        newest = rows.groupBy(*self.keys).agg(F.max(BATCH).alias(BATCH))
        cond = rows[BATCH] == newest[BATCH]
        for k in self.keys:
            cond = cond & rows[k].eqNullSafe(newest[k])
        return rows.join(newest, cond, "left_semi")

    def compact(self, upto: int) -> None:
        """Write the newest row of every key, over batches up to ``upto``, as a snapshot."""
        paths = self._sources(upto)
        if paths:
            path = f"{self.folder}/snapshot={upto:09d}/{uuid.uuid4().hex[:12]}"
            self._newest(paths).write.parquet(path)
            require_committed(self.spark, path)

    def latest_rows(self, schema) -> DataFrame:
        """The newest row of every key (hash aggregate of the newest batch, then a semi join)."""
        paths = self._sources()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self._newest(paths).drop(BATCH)


def maintain_keyed_table(stream: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Keep the latest row per key of an update-mode aggregate.

    Each micro-batch appends the groups it changed to an update log; the table is the
    newest logged row of every key. Returns that table.
    """
    log = UpdateLog(stream.sparkSession, f"{folder}/updates", keys)
    run_stream(stream, folder, lambda batch, batch_id: log.append(batch_id, batch))
    return log.latest_rows(stream.schema)
