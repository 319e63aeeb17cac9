import os
import tempfile

import pytest

from batchworks.jobs import streams as jobs
from batchworks.sources.versioned import VersionedTable
from batchworks.streaming.sources import stream_table
from tests.oracle import assert_same_rows, duck

POST_SCHEMA = "post_id bigint, post_type int, accepted_answer_id bigint, parent_id bigint, score int, tag string"


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.streaming_title_word_count, jobs.STREAMING_TITLE_WORD_COUNT_SQL),
        (jobs.streaming_tip_by_weekday_hour, jobs.STREAMING_TIP_BY_WEEKDAY_HOUR_SQL),
        (jobs.hourly_trip_windows, jobs.HOURLY_TRIP_WINDOWS_SQL),
        (jobs.streaming_visitor_summary, jobs.STREAMING_VISITOR_SUMMARY_SQL),
        (jobs.streaming_hourly_punctuality, jobs.STREAMING_HOURLY_PUNCTUALITY_SQL),
        (jobs.streaming_tag_stats, jobs.STREAMING_TAG_STATS_SQL),
    ],
)
def test_streams_match_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sql, sf_mid))
    # A second run continues from the saved progress: nothing new, nothing counted twice.
    assert_same_rows(job(spark, sf_mid), duck(sql, sf_mid))


def _append(df, folder, label):
    df.coalesce(1).write.parquet(os.path.join(folder, label))


def test_update_log_snapshots_keep_newest_rows(spark):
    from batchworks.streaming.sinks import UpdateLog

    log = UpdateLog(spark, tempfile.mkdtemp(prefix="update-log-"), ["k"], compact_every=2)
    schema = "k string, v bigint"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5), (None, 7)], [("a", 3)]]
    for batch_id, rows in enumerate(batches):
        log.append(batch_id, spark.createDataFrame(rows, schema))
    # Snapshots were written after batches 1 and 3; batch 4 is read on top of the last one.
    assert len(log._committed("snapshot")) == 2
    assert_same_rows(log.latest_rows(schema), [("a", 3), ("b", 5), ("c", 1), (None, 7)])


def test_trip_windows_take_late_rows_after_restart(spark):
    import datetime as dt

    schema = "dropoff_at timestamp_ntz, tip double"
    source = tempfile.mkdtemp(prefix="trips-stream-")
    state = tempfile.mkdtemp(prefix="trips-state-")
    first = [(dt.datetime(2017, 1, 5, 8, 10), 1.0), (dt.datetime(2017, 1, 5, 8, 59, 59), 3.0), (None, 9.0)]
    # Days late: belongs to the 8 o'clock window of 5 January, which has already been written.
    second = [(dt.datetime(2017, 1, 9, 23, 0), 2.0), (dt.datetime(2017, 1, 5, 8, 30), 5.0), (dt.datetime(2017, 1, 9, 23, 0), None)]
    _append(spark.createDataFrame(first, schema), source, "part=1")
    jobs.hourly_trip_windows_stream(stream_table(spark, source, 1), state)
    _append(spark.createDataFrame(second, schema), source, "part=2")
    got = jobs.hourly_trip_windows_stream(stream_table(spark, source, 1), state)
    assert_same_rows(
        got, [(dt.datetime(2017, 1, 5, 8, 0), 3, 3.0), (dt.datetime(2017, 1, 9, 23, 0), 1, 2.0)]
    )


def test_old_files_and_rewritten_tables_count(spark, tmp_path):
    trip = "timestamp_ntz'2017-01-0{} 10:00:00' AS dropoff_at, 1.0D AS tip"
    folder = str(tmp_path / "taxi_trips.parquet")
    for day in (1, 2, 3):
        spark.sql("SELECT " + trip.format(day)).coalesce(1).write.parquet(f"{folder}/part={day}")
        if day == 2:
            for name in os.listdir(f"{folder}/part=2"):
                os.utime(f"{folder}/part=2/{name}", (10**9, 10**9))
    windows = jobs.hourly_trip_windows_stream(stream_table(spark, folder, 1), str(tmp_path / "state"))
    assert windows.count() == 3

    (tmp_path / "single").mkdir()
    table = str(tmp_path / "single" / "taxi_trips.parquet")
    for rows in (1, 5):
        spark.sql("SELECT " + trip.format(1)).toPandas().loc[[0] * rows].to_parquet(table, coerce_timestamps="us")
        assert jobs.hourly_trip_windows(spark, str(tmp_path / "single")).first().trips == rows


def test_writes_without_marker_are_refused(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        with pytest.raises(RuntimeError, match="_SUCCESS"):
            VersionedTable(spark, str(tmp_path)).write(1, spark.range(3))
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
