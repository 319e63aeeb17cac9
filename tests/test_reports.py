"""Reports and text files as their readers find them."""

import datetime as dt
import os

import pytest

from batchworks.jobs import common, links, pagerank, trips
from batchworks.plans import visits as visit_plan
from batchworks.sources.storage import current_report, new_folder
from batchworks.sources.textio import read_key_values, read_trips_text, write_lines
from tests.oracle import assert_same_rows, duck


def report_lines(spark, name):
    """The lines of the current report, in the order of its part files."""
    folder = current_report(spark, name).removeprefix("file:")
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return [line for p in parts for line in open(f"{folder}/{p}", encoding="utf-8", newline="\n").read().split("\n")[:-1]]


def test_reports_go_where_the_session_says(spark, sf_small, tmp_path):
    spark.conf.set("spark.batchworks.reports.dir", str(tmp_path))
    try:
        rows = trips.best_tip_day_report(spark, sf_small).collect()
        assert report_lines(spark, "best_tip_day_report") == [r.line for r in rows]
        assert os.listdir(tmp_path) == ["best_tip_day_report"]
    finally:
        spark.conf.unset("spark.batchworks.reports.dir")


def _report_of(spark, job, folder):
    job(spark, folder)
    return report_lines(spark, job.__name__)


def test_round_trips_match_sql(spark, table_dir):
    assert_same_rows(links.link_count_report_round_trip(spark, table_dir), duck(links.PAGE_LINK_COUNTS_SQL, table_dir))
    assert_same_rows(pagerank.pagerank_report_round_trip(spark, table_dir), duck(pagerank.PAGERANK_FIXED_SQL, table_dir))


def test_changed_rows_are_noticed(spark):
    table = spark.createDataFrame([(1, 2), (3, 4)], "a int, b int")
    with pytest.raises(ValueError, match="differ"):
        common.written_and_read("changed", table, table.selectExpr("'x'"), lambda t: table.limit(1))


def test_carriage_returns_stay_inside_keys(spark):
    folder = new_folder(spark, "carriage")
    write_lines(spark.createDataFrame([("foo\rbar\t2",), ("\r\t1",)], "line string"), folder)
    assert sorted(tuple(r) for r in read_key_values(spark, folder).collect()) == [("\r", "1"), ("foo\rbar", "2")]
    log = spark.createDataFrame([(1, "a,b,c,,,,9/5/2010 9:5\r"), (2, "a,b,c,,,,9/5/2010 9:5")], "row_id long, line string")
    assert {r.row_id: r.arrival for r in visit_plan.visits(log).collect()} == {1: None, 2: dt.datetime(2010, 9, 5, 9, 5)}


def test_trip_text(spark, table_dir):
    assert_same_rows(trips.trip_text_load(spark, table_dir), duck(trips.TRIP_TEXT_LOAD_SQL, table_dir))
    folder = new_folder(spark, "bad-trips")
    write_lines(spark.createDataFrame([("1,,2017-01-02 3:04:05" + "," * 11 + "1.5,,,",), ("1,,yesterday,,",)], "line string"), folder)
    assert [tuple(r) for r in read_trips_text(spark, folder, "drop").collect()] == [(dt.datetime(2017, 1, 2, 3, 4, 5), 1.5)]
    with pytest.raises(Exception, match="bad trip record: 1,,yesterday"):
        read_trips_text(spark, folder).collect()


def log_table(spark, stays):
    lines = [(i, f"{who},,,,,,{a},,{d},,,{a}" + "," * 8 + "host,x") for i, (who, a, d) in enumerate(stays)]
    return spark.createDataFrame(lines, "row_id long, line string")


def test_peak_occupancy_by_hand(spark):
    stays = [("a", "1/5/2010 9:0", "1/5/2010 10:0"), ("b", "1/5/2010 10:0", "1/5/2010 10:0"), ("c", "1/5/2010 10:1", "1/5/2010 11:0"),
             ("d", "1/5/2010 23:50", "1/6/2010 0:10"), ("e", "1/6/2010 0:10", "1/6/2010 0:20"), ("f", "1/7/2010 9:0", "1/7/2010 8:0"),
             ("g", "1/8/2010 9:0", "1/9/2010 9:0"), ("h", "1/8/2010 9:0", "1/9/2010 9:1"), ("i", "TBD", "1/8/2010 9:0")]
    found = {r.day.day: (r.peak, r.peak_at) for r in visit_plan.daily_peak_occupancy(log_table(spark, stays)).collect()}
    assert found == {5: (2, dt.datetime(2010, 1, 5, 10, 0)), 6: (2, dt.datetime(2010, 1, 6, 0, 10)),
                     8: (1, dt.datetime(2010, 1, 8, 9, 0)), 9: (1, dt.datetime(2010, 1, 9, 0, 0))}


def test_visitor_host_history_adds_up(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/visit_log.parquet")
    by_host = visit_plan.visitor_host_history(log)
    whole = by_host.groupBy("visitor").agg({"first_visit": "min", "last_visit": "max", "visits": "sum"})
    expected = visit_plan.visitor_summary(log)
    columns = ["visitor", "min(first_visit)", "max(last_visit)", "sum(visits)"]
    assert sorted(map(tuple, whole.select(*columns).collect())) == sorted(map(tuple, expected.collect()))
    assert by_host.select("visitor", "host").distinct().count() == by_host.count()
