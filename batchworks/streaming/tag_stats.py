"""Per-tag question statistics maintained over a stream of posts.

Posts are de-duplicated by post_id in the state store, so a re-delivered copy never counts
twice. A streaming aggregation keyed by question id then keeps, in the state store, each
question's tag and accepted mark once the question has arrived and the number of its
answers so far; answers that come before their question wait there, counted under the
question id with tag ''. Each micro-batch logs only the question ids it changed; the
per-tag figures are one aggregation over the newest row of every question id.

A question is solved when it has an accepted answer and at least one answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from batchworks.plans.posts import ANSWER, QUESTION, per_tag_stats
from batchworks.streaming.sinks import maintain_keyed_table


def question_states(posts: DataFrame) -> DataFrame:
    """Streaming (question_id, is_question, tag, has_accepted, answers) over de-duplicated posts."""
    distinct = posts.dropDuplicates(["post_id"])
    is_question, is_answer = F.col("post_type") == QUESTION, F.col("post_type") == ANSWER
    return (
        distinct.where(is_question | (is_answer & F.col("parent_id").isNotNull()))
        .select(
            F.when(is_question, F.col("post_id")).otherwise(F.col("parent_id")).alias("question_id"),
            is_question.alias("is_q"),
            F.when(is_question, F.coalesce(F.col("tag"), F.lit(""))).alias("q_tag"),
            (is_question & F.col("accepted_answer_id").isNotNull()).alias("accepted"),
            is_answer.cast("bigint").alias("answer"),
        )
        .groupBy("question_id")
        .agg(
            F.bool_or("is_q").alias("is_question"),
            F.max("q_tag").alias("tag"),
            F.bool_or("accepted").alias("has_accepted"),
            F.sum("answer").alias("answers"),
        )
    )


def maintain_tag_stats(posts: DataFrame, folder: str) -> DataFrame:
    """Run the post stream over everything available now; return the per-tag report rows."""
    latest = maintain_keyed_table(question_states(posts), ["question_id"], folder)
    rows = latest.select(
        "question_id", F.coalesce(F.col("tag"), F.lit("")).alias("tag"), "has_accepted", "answers", "is_question"
    )
    solved = F.col("has_accepted") & (F.col("answers") > 0)
    return per_tag_stats(rows, solved).orderBy(F.desc("solved"), F.asc("tag"))
