"""Repeat a step on a keyed table until nothing changes, saving it every few rounds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation

from batchworks.sources.storage import new_folder
from batchworks.sources.versioned import VersionedTable


def repeat_until_settled(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], measure: Column, buckets: int, at_once: int = 4
) -> DataFrame:
    """Apply ``step`` to ``state`` (with a column ``node``) until ``measure`` stays the same.

    ``measure`` is an aggregate that every change of the state moves in one direction, such as the sum
    of labels that only fall. It is taken while the state is saved, after every ``at_once`` rounds, so asking
    costs no job of its own. Saved states are bucketed by ``node``, cut the lineage and survive lost executors.
    """
    store = VersionedTable(state.sparkSession, new_folder(state.sparkSession, "rounds"), "node", buckets)
    rounds, last = 0, None
    while True:
        for _ in range(at_once):
            state = step(state)
        rounds += at_once
        watch = Observation(f"after-{rounds}-rounds")
        state = store.write(rounds, state.observe(watch, measure.alias("measure")))
        now = watch.get["measure"]
        if now == last:
            return state
        last = now
