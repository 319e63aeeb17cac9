import os
import tempfile

import pytest
from pyspark.sql import functions as F

from batchworks.jobs import reports
from batchworks.plans import links as link_plan
from batchworks.plans import trips as trip_plan
from batchworks.sources import textio
from batchworks.sources.storage import REPORTS, current_report
from tests.oracle import assert_same_rows


def _write(lines, name="part.txt"):
    folder = tempfile.mkdtemp(prefix="text-source-")
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_adjacency_text(spark):
    folder = _write(["1: 2 3 3", "2: 3", "3: 3 7", "4: 2", "5:"])
    graph = textio.read_adjacency(spark, folder)
    assert_same_rows(graph, [(1, (2, 3, 3)), (2, (3,)), (3, (3, 7)), (4, (2,)), (5, ())])
    assert_same_rows(link_plan.link_counts(graph), [(1, 0), (2, 2), (3, 4), (4, 0), (5, 0), (7, 1)])


def test_side_lists_and_delimiters(spark):
    stops = textio.read_side_list(spark, _write(["the", "and", " The"]))
    assert sorted(r.word for r in stops.collect()) == [" The", "and", "the"]
    league = textio.read_side_list(spark, _write(["1", "7"]), column="page_id", dtype="bigint")
    assert sorted(r.page_id for r in league.collect()) == [1, 7]
    delimiters = textio.read_delimiters(spark, _write(["_,()- "]))
    assert set(delimiters) == set("_,()- \n")


def test_posts_text_keeps_odd_tags_and_drops_bad_records(spark):
    good = ["1,1,11,,5,a\rb", '1,2,,,-1," q', "2,11,,1,3,", "5,15,,,,\t", ",,,,,"]
    bad = ["1,3,,,0", "1,4,,,0,a,b", "1,x,,,0,a", "1,5,,,0.5,a", "", "1,6,,,99999999999,a"]
    posts = textio.read_posts_text(spark, _write(good + bad), on_error="drop")
    assert_same_rows(posts, [(1, 1, 11, None, 5, "a\rb"), (2, 1, None, None, -1, '" q'), (11, 2, None, 1, 3, None),
                             (15, 5, None, None, None, "\t"), (None,) * 6])
    assert sorted(r.line for r in textio.post_lines(posts).collect()) == sorted(good)
    with pytest.raises(Exception, match="bad post record"):
        textio.read_posts_text(spark, _write(bad[:1])).collect()


def test_reports_from_text_files(spark, capsys):
    links = _write(["1: 2 3 3", "2: 3", "3: 3 7", "4: 2", "5:"])
    visit = ",".join(["A", "B", ""] + [""] * 16 + ["HOST", "X"])
    visits = _write([visit, visit, "", "C,D,E"])
    posts = _write(["1,1,11,,5,a\rb", "2,11,,1,3,", "no post"])
    folder = tempfile.mkdtemp(prefix="reports-")
    arguments = ["--links", links, "--visits", visits, "--posts", posts, "--reports", folder, "--rounds", "2"]
    try:
        reports.main([*arguments, "--top-pages", "1"])
        reports.main([*arguments, "--top-pages", "2", "--top-pairs", "1", "--top-ranks", "3", "--damping", "0.5"])
        assert "HOST X" in capsys.readouterr().out
        found = {
            name: [r.line for r in textio.read_lines(spark, current_report(spark, f"text_{name}")).collect()]
            for name in ("links", "pairs", "ranks", "tags")
        }
    finally:
        spark.conf.unset(REPORTS)
    assert found["links"] == ["2\t2", "3\t4"] and found["pairs"] == ["A B ;HOST X\t2"]
    assert len(found["ranks"]) == 3 and found["ranks"][-1] == "3"
    assert found["tags"] == ["a\rb \t 1  1.0  |  0  NaN"]


def test_trips_text(spark):
    folder = _write([
        ",,2017-01-06 08:10:00,,,,,,,,,,,1.0", ",,2017-01-13 08:50:00,,,,,,,,,,,3.0",
        ",,2017-01-07 08:05:00,,,,,,,,,,,2.5", ",,2017-01-06 23:59:59,,,,,,,,,,,0.0",
        ",,2017-01-08 00:00:00,,,,,,,,,,,4.0", ",,2017-01-09 00:30:00,,,,,,,,,,,4.0",
        ",,not a time,,,,,,,,,,,1.0", "short",
    ])
    trips = textio.read_trips_text(spark, folder)
    assert_same_rows(
        trip_plan.avg_tip_by_weekday_hour(trips),
        [("Friday", 8, 2.0), ("Friday", 23, 0.0), ("Saturday", 8, 2.5), ("Sunday", 0, 4.0), ("Monday", 0, 4.0)],
    )


def test_visit_text_row_ids_unique(spark):
    log = textio.read_visit_log_text(spark, _write(["A,B,C", "A,B,C", ""]))
    assert log.select("row_id").distinct().count() == 3
    assert log.where(F.col("line") == "A,B,C").count() == 2
