"""Streaming jobs: each reads its table as a file stream and maintains its result table.

Progress lives in a folder below the checkpoint root named after the job and the table
path, so running a job again on the same table continues where the last run stopped: only
files added since then are read, and nothing is counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from batchworks.functions.text import WORD_SEPARATORS, normalize_token, tokenize
from batchworks.functions.times import weekday_name
from batchworks.jobs import posts as post_jobs
from batchworks.jobs import trips as trip_jobs
from batchworks.jobs import visits as visit_jobs
from batchworks.jobs import words as word_jobs
from batchworks.plans import trips as trip_plan
from batchworks.plans import visits as visit_plan
from batchworks.sources.storage import checkpoint_root, input_fingerprint, is_directory
from batchworks.sources.tables import read_table, table_path
from batchworks.streaming.sinks import maintain_keyed_table
from batchworks.streaming.sources import stream_table
from batchworks.streaming.tag_stats import maintain_tag_stats

STREAMING_TITLE_WORD_COUNT_SQL = word_jobs.TITLE_WORD_COUNT_SQL
STREAMING_TIP_BY_WEEKDAY_HOUR_SQL = trip_jobs.AVG_TIP_BY_WEEKDAY_HOUR_SQL
STREAMING_VISITOR_SUMMARY_SQL = visit_jobs.VISITOR_SUMMARY_SQL
STREAMING_HOURLY_PUNCTUALITY_SQL = visit_jobs.HOURLY_PUNCTUALITY_SQL
STREAMING_TAG_STATS_SQL = post_jobs.TAG_STATS_SQL
HOURLY_TRIP_WINDOWS_SQL = """
SELECT date_trunc('hour', dropoff_at) AS window_start, count(*) AS trips, avg(tip) AS avg_tip
FROM taxi_trips WHERE dropoff_at IS NOT NULL AND tip IS NOT NULL GROUP BY 1
"""


# Layout of the saved stream state; a change to a job's state or output starts new progress.
STATE_FORMAT = 2


def progress_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable state folder of ``job`` reading ``source`` with the current state layout.

    A folder grows by new files, which continue its progress. A table that is a single file can
    only be rewritten, so its size and time are part of the name and a new file starts anew.
    """
    if not is_directory(spark, source):
        source = f"{source}:{input_fingerprint(spark, [source])}"
    key = hashlib.sha1(f"{STATE_FORMAT}:{source}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/batchworks/streams/{job}-{key}"


def title_word_count_stream(titles: DataFrame, stop_words: DataFrame, folder: str) -> DataFrame:
    pieces = titles.select(F.explode(tokenize(F.col("title"), WORD_SEPARATORS)).alias("_p"))
    normalized = pieces.select(normalize_token(F.col("_p")).alias("word"))
    stops = stop_words.select(F.col("word").alias("_stop")).where("_stop IS NOT NULL").distinct()
    kept = normalized.join(stops, normalized["word"] == stops["_stop"], "left").where(F.col("_stop").isNull())
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return maintain_keyed_table(counts, ["word"], folder)


def tip_by_weekday_hour_stream(trips: DataFrame, folder: str) -> DataFrame:
    means = (
        trip_plan.valid_trips(trips)
        .select(weekday_name(F.col("dropoff_at")).alias("weekday"), F.hour("dropoff_at").alias("hour"), "tip")
        .groupBy("weekday", "hour")
        .agg(F.avg("tip").alias("avg_tip"))
    )
    return maintain_keyed_table(means, ["weekday", "hour"], folder)


def hourly_trip_windows_stream(trips: DataFrame, folder: str) -> DataFrame:
    windows = (
        trip_plan.valid_trips(trips)
        .groupBy(F.window("dropoff_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("tip").alias("avg_tip"))
        .select(F.col("w.start").alias("window_start"), "trips", "avg_tip")
    )
    return maintain_keyed_table(windows, ["window_start"], folder)


def visitor_summary_stream(log: DataFrame, folder: str) -> DataFrame:
    return maintain_keyed_table(visit_plan.summarize_visitors(visit_plan.visits(log)), ["visitor"], folder)


def hourly_punctuality_stream(log: DataFrame, folder: str) -> DataFrame:
    rows = visit_plan.punctual_rows(log)
    hourly = rows.groupBy("hour").agg(*visit_plan.punctuality_aggregates(F.col("delay_minutes"), F.col("valid")))
    return maintain_keyed_table(hourly, ["hour"], folder).where(F.col("appointments") > 0)


def _stream(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    path = table_path(data_dir, name)
    return stream_table(spark, path), path


def streaming_title_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running title word counts over the titles read as a stream."""
    titles, path = _stream(spark, data_dir, word_jobs.TITLES)
    stops = read_table(spark, data_dir, word_jobs.STOP_WORDS)
    return title_word_count_stream(titles, stops, progress_folder(spark, "streaming_title_word_count", path))


def streaming_tip_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean tip per drop-off weekday and hour over the trips read as a stream."""
    trips, path = _stream(spark, data_dir, trip_jobs.TRIPS)
    return tip_by_weekday_hour_stream(trips, progress_folder(spark, "streaming_tip_by_weekday_hour", path))


def hourly_trip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean tip per calendar hour of drop-off, late rows included, over a stream."""
    trips, path = _stream(spark, data_dir, trip_jobs.TRIPS)
    return hourly_trip_windows_stream(trips, progress_folder(spark, "hourly_trip_windows", path))


def streaming_visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running first and last appointment and visit count per visitor over the log stream."""
    log, path = _stream(spark, data_dir, visit_jobs.LOG)
    return visitor_summary_stream(log, progress_folder(spark, "streaming_visitor_summary", path))


def streaming_hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hourly punctuality figures over the log stream."""
    log, path = _stream(spark, data_dir, visit_jobs.LOG)
    return hourly_punctuality_stream(log, progress_folder(spark, "streaming_hourly_punctuality", path))


def streaming_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag solved and unsolved statistics maintained over the posts read as a stream."""
    posts, path = _stream(spark, data_dir, post_jobs.POSTS)
    return maintain_tag_stats(posts, progress_folder(spark, "streaming_tag_stats", path))
