"""Incremental versions of the analyses on Structured Streaming.

Tables are read as append-only file streams. Running aggregates live in Spark's state store
(update output mode, no watermark, so rows however late still count), and each micro-batch
of changed groups is upserted into a versioned output table by ``foreachBatch``. A version is
keyed by the batch id, so a replayed batch rewrites the same version from the same base and
every input row counts exactly once across stops and restarts.
"""
