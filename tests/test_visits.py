import datetime as dt
import math

import pytest

from batchworks.jobs import visits as jobs
from batchworks.plans import visits as plan
from batchworks.sources.storage import new_folder
from tests.oracle import assert_same_rows, duck, rows_of

# Made-up visitor-log records for the test; the last two are a truncated line and a blank one.
LINES = [
    "DOE,JO,A,,,,3/1/2010 9:10,,,,,3/1/2010 9:00,,,,,,,,HOST,ONE",
    "DOE,JO,A,,,,3/2/2010 9:25,,,,,3/2/2010 9:30,,,,,,,,HOST,ONE",
    "DOE,JO,A,,,,,,,,,12/5/2009 14:00,,,,,,,,HOST,TWO",
    "ROE,AL,,,,,3/3/2010 9:00,,,,,3/3/2010 9:00,,,,,,,,HOST,ONE",
    "ROE,AL,,,,,3/5/2010 10:00,,,,,3/4/2010 10:00,,,,,,,,HOST,ONE",
    "ROE,AL,,,,,3/7/2010 10:01,,,,,3/6/2010 10:00,,,,,,,,HOST,TWO",
    "POE,KIM,B,,,,3/8/2010 8:00,,,,,junk,,,,,,,,HOST,TWO",
    "SHORT,LINE,,,,,2/30/2010 9:00,,,,,1/5/10 9:30",
    "",
]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "row_id bigint, line string")


def test_parse_quarantines_short_lines(log):
    typed, short = plan.parse_log(log)
    assert sorted(r.row_id for r in short.collect()) == [7, 8]
    row = typed.where("row_id = 0").first()
    assert (row.arrival, row.appointment) == (dt.datetime(2010, 3, 1, 9, 10), dt.datetime(2010, 3, 1, 9, 0))


def test_time_parsing_rules(log):
    got = rows_of(plan.unparseable_dates(log).orderBy("row_id", "field"))
    # 2/30/2010 is no date; '1/5/10 9:30' is year 10 and valid.
    assert got == [(6, "appointment", "junk"), (7, "arrival", "2/30/2010 9:00")]


def test_top_pairs(log):
    # The short and blank lines count as pairs too; 'SHORT LINE ; ' beats 'ROE AL ;HOST TWO' on the tie.
    assert rows_of(plan.top_pairs(log.where("row_id < 7"), 3)) == [
        ("ROE AL ;HOST TWO", 1), ("DOE JO A;HOST ONE", 2), ("ROE AL ;HOST ONE", 2)
    ]


def test_visitor_summary_and_lines(log):
    got = {r.visitor: r for r in plan.visitor_summary(log).collect()}
    assert (got["DOE JO A"].first_visit, got["DOE JO A"].last_visit, got["DOE JO A"].visits) == (
        dt.datetime(2009, 12, 5, 14, 0), dt.datetime(2010, 3, 2, 9, 30), 3
    )
    assert got["SHORT LINE "].first_visit == dt.datetime(10, 1, 5, 9, 30)
    lines = dict(rows_of(plan.summary_lines(plan.visitor_summary(log))))
    assert lines["ROE AL "] == "ROE AL \t3/3/2010 9:0\t3/6/2010 10:0\t3"
    assert lines["SHORT LINE "] == "SHORT LINE \t1/5/10 9:30\t1/5/10 9:30\t1"


def test_hourly_punctuality_signs_and_bound(log):
    got = rows_of(plan.hourly_punctuality(log).orderBy("hour"))
    assert got == [(9, 3, 1, -10.0, 1, 5.0, 5.0), (10, 1, 1, -1440.0, 0, 0.0, 1440.0)]
    lines = rows_of(plan.punctuality_lines(plan.hourly_punctuality(log)).orderBy("hour"))
    assert lines == [(9, "9\t3 1 -10.0 1 5.0 5.0"), (10, "10\t1 1 -1440.0 0 0.0 1440.0")]


def test_merge_equals_whole_summary(log, spark):
    whole = plan.visitor_summary(log)
    a = plan.visitor_summary(log.where("row_id % 2 = 0"))
    b = plan.visitor_summary(log.where("row_id % 2 = 1"))
    assert_same_rows(plan.merge_summaries(a.union(b)), whole)
    halves = [log.where("row_id % 2 = 0"), log.where("row_id % 2 = 1")]
    for batches in (halves, halves[::-1]):
        assert_same_rows(jobs.merge_log_batches(spark, new_folder(spark, "merged"), batches), whole)


def test_sessions_end_after_a_day_without_appointments(spark):
    def line(visitor, time):
        return ",".join([visitor, "", ""] + [""] * 8 + [time])

    times = ["1/1/2010 9:00", "1/2/2010 9:00", "1/2/2010 9:00", "1/3/2010 9:01", "1/4/2010 9:01", "no time"]
    rows = [(i, line("A", time)) for i, time in enumerate(times)] + [(9, line("a", times[0])), (10, "")]
    found = plan.visit_sessions(spark.createDataFrame(rows, "row_id long, line string")).collect()
    assert sorted((r.visitor, r.session_start.day, r.session_end.day, r.visits) for r in found) == [
        ("A  ", 1, 2, 3), ("A  ", 3, 4, 2), ("a  ", 1, 1, 1)]


def test_sample_bound(spark, sf_mid):
    eligible = duck(
        "SELECT count(*) FROM visit_log WHERE coalesce(string_split(line, ',')[7], '') <> ''"
        " AND coalesce(string_split(line, ',')[12], '') <> ''",
        sf_mid,
    )[0][0]
    got = jobs.sample_complete_visits(spark, sf_mid)
    k = got.count()
    assert abs(k - eligible / 100) <= 4 * math.sqrt(eligible * 0.01 * 0.99) + 1
    assert got.select("row_id").distinct().count() == k


def test_frequent_pairs_cover_heavy_hitters(spark, sf_mid):
    counts = dict(duck(jobs.VISIT_PAIR_COUNTS_SQL, sf_mid))
    n = sum(counts.values())
    got = dict(rows_of(jobs.approx_top_visit_pairs(spark, sf_mid)))
    assert {p for p, c in counts.items() if c >= n / 100} <= set(got)
    assert all(counts[p] >= n / 200 and abs(c - counts[p]) <= n / 200 for p, c in got.items())


def test_distinct_visitors_estimate(spark, sf_mid):
    exact = dict(duck(f"SELECT host, count(DISTINCT visitor) FROM ({jobs.VISITS_SQL}) GROUP BY host", sf_mid))
    got = dict(rows_of(jobs.approx_distinct_visitors_per_host(spark, sf_mid)))
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.1 * exact[h] for h in exact)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.visit_log_parse, jobs.VISIT_LOG_PARSE_SQL),
        (jobs.top_visit_pairs, jobs.TOP_VISIT_PAIRS_SQL),
        (jobs.visit_pair_counts, jobs.VISIT_PAIR_COUNTS_SQL),
        (jobs.visitor_summary, jobs.VISITOR_SUMMARY_SQL),
        (jobs.visitor_summary_report, jobs.VISITOR_SUMMARY_REPORT_SQL),
        (jobs.visitor_summary_merge, jobs.VISITOR_SUMMARY_MERGE_SQL),
        (jobs.hourly_punctuality, jobs.HOURLY_PUNCTUALITY_SQL),
        (jobs.hourly_punctuality_report, jobs.HOURLY_PUNCTUALITY_REPORT_SQL),
        (jobs.hourly_punctuality_by_host, jobs.HOURLY_PUNCTUALITY_BY_HOST_SQL),
        (jobs.visit_delay_minutes, jobs.VISIT_DELAY_MINUTES_SQL),
        (jobs.unparseable_visit_dates, jobs.UNPARSEABLE_VISIT_DATES_SQL),
        (jobs.visitees_per_visitor, jobs.VISITEES_PER_VISITOR_SQL),
        (jobs.daily_visit_counts, jobs.DAILY_VISIT_COUNTS_SQL),
        (jobs.visit_sessions, jobs.VISIT_SESSIONS_SQL),
        (jobs.host_day_load, jobs.HOST_DAY_LOAD_SQL),
    ],
)
def test_jobs_match_sql(spark, table_dir, job, sql):
    assert_same_rows(job(spark, table_dir), duck(sql, table_dir))
