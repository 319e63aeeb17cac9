"""Visitor-log jobs over the ``visit_log`` table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from batchworks.functions.times import MDY_HM
from batchworks.jobs.common import publish, publish_checked, save_batches
from batchworks.plans import visits as plan
from batchworks.sources.storage import new_folder
from batchworks.sources.tables import read_table
from batchworks.sources.textio import key_value_line

LOG = "visit_log"


def _parse_sql(raw: str) -> str:
    parts = f"regexp_extract({raw}, '{MDY_HM}', ['m', 'd', 'y', 'h', 'mi'])"
    return (
        f"CASE WHEN regexp_full_match({raw}, '{MDY_HM}') AND CAST({parts}.h AS INTEGER) < 24 "
        f"AND CAST({parts}.mi AS INTEGER) < 60 THEN try(make_timestamp("
        f"CAST({parts}.y AS BIGINT), CAST({parts}.m AS BIGINT), CAST({parts}.d AS BIGINT), "
        f"CAST({parts}.h AS BIGINT), CAST({parts}.mi AS BIGINT), 0)) END"
    )


VISITS_SQL = f"""
SELECT *, {_parse_sql('arrival_raw')} AS arrival, {_parse_sql('appointment_raw')} AS appointment,
       last_name || ' ' || first_name || ' ' || mid_name AS visitor,
       visitee_last || ' ' || visitee_first AS host
FROM (
  SELECT row_id, line, len(f) AS n_fields,
         coalesce(f[1], '') AS last_name, coalesce(f[2], '') AS first_name, coalesce(f[3], '') AS mid_name,
         coalesce(f[7], '') AS arrival_raw, coalesce(f[12], '') AS appointment_raw,
         coalesce(f[20], '') AS visitee_last, coalesce(f[21], '') AS visitee_first
  FROM (SELECT row_id, line, string_split(line, ',') AS f FROM visit_log)
)
"""

VISIT_LOG_PARSE_SQL = f"""
SELECT row_id, last_name, first_name, mid_name, arrival_raw, appointment_raw, visitee_last, visitee_first,
       arrival, appointment, line
FROM ({VISITS_SQL}) WHERE n_fields >= 21
"""

VISIT_PAIR_COUNTS_SQL = f"SELECT visitor || ';' || host AS pair, count(*) AS count FROM ({VISITS_SQL}) GROUP BY 1"

TOP_VISIT_PAIRS_SQL = f"""
SELECT pair, count FROM (SELECT * FROM ({VISIT_PAIR_COUNTS_SQL}) ORDER BY count DESC, pair DESC LIMIT 10)
ORDER BY count, pair
"""

VISITOR_SUMMARY_SQL = f"""
SELECT visitor, min(appointment) AS first_visit, max(appointment) AS last_visit, count(*) AS visits
FROM ({VISITS_SQL}) WHERE appointment IS NOT NULL GROUP BY visitor
"""

VISITOR_SUMMARY_MERGE_SQL = VISITOR_SUMMARY_SQL

VISITOR_SUMMARY_REPORT_SQL = f"""
SELECT visitor,
       visitor || chr(9) || printf('%d/%d/%d %d:%d', month(first_visit), day(first_visit), year(first_visit),
                                   hour(first_visit), minute(first_visit))
               || chr(9) || printf('%d/%d/%d %d:%d', month(last_visit), day(last_visit), year(last_visit),
                                   hour(last_visit), minute(last_visit))
               || chr(9) || CAST(visits AS VARCHAR) AS line
FROM ({VISITOR_SUMMARY_SQL})
"""

VISIT_DELAY_MINUTES_SQL = f"""
SELECT row_id, appointment, CAST(hour(appointment) AS INTEGER) AS hour,
       date_diff('minute', appointment, arrival) AS delay_minutes,
       abs(date_diff('minute', appointment, arrival)) <= 1440 AS within_day
FROM ({VISITS_SQL}) WHERE arrival IS NOT NULL AND appointment IS NOT NULL
"""


def _punctuality_sql(keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS appointments,
           count(*) FILTER (WHERE d > 0) AS late, coalesce(avg(-d) FILTER (WHERE d > 0), 0.0) AS avg_delay,
           count(*) FILTER (WHERE d < 0) AS early, coalesce(avg(-d) FILTER (WHERE d < 0), 0.0) AS avg_early,
           avg(abs(d)) AS mae
    FROM (
      SELECT CAST(hour(appointment) AS INTEGER) AS hour, host, date_diff('minute', appointment, arrival) AS d
      FROM ({VISITS_SQL}) WHERE arrival IS NOT NULL AND appointment IS NOT NULL
    ) WHERE abs(d) <= 1440 GROUP BY {keys}
    """


HOURLY_PUNCTUALITY_SQL = _punctuality_sql("hour")

HOURLY_PUNCTUALITY_BY_HOST_SQL = _punctuality_sql("host, hour")


def _one_decimal_sql(x: str) -> str:
    return f"CAST(CAST(round(CAST({x} AS DECIMAL(38, 18)), 1) AS DECIMAL(38, 1)) AS VARCHAR)"


HOURLY_PUNCTUALITY_REPORT_SQL = f"""
SELECT hour, CAST(hour AS VARCHAR) || chr(9) || CAST(appointments AS VARCHAR) || ' ' || CAST(late AS VARCHAR)
       || ' ' || {_one_decimal_sql('avg_delay')} || ' ' || CAST(early AS VARCHAR) || ' '
       || {_one_decimal_sql('avg_early')} || ' ' || {_one_decimal_sql('mae')} AS line
FROM ({HOURLY_PUNCTUALITY_SQL})
"""

UNPARSEABLE_VISIT_DATES_SQL = f"""
SELECT row_id, 'arrival' AS field, arrival_raw AS raw FROM ({VISITS_SQL}) WHERE arrival_raw <> '' AND arrival IS NULL
UNION ALL
SELECT row_id, 'appointment', appointment_raw FROM ({VISITS_SQL}) WHERE appointment_raw <> '' AND appointment IS NULL
"""

VISITEES_PER_VISITOR_SQL = f"""
SELECT visitor, count(*) AS visits, count(DISTINCT host) AS n_hosts, list_sort(list(DISTINCT host)) AS hosts
FROM ({VISITS_SQL}) GROUP BY visitor
"""

DAILY_VISIT_COUNTS_SQL = f"""
SELECT CAST(appointment AS DATE) AS day, count(*) AS visits, count(DISTINCT visitor) AS visitors,
       count(DISTINCT host) AS hosts
FROM ({VISITS_SQL}) WHERE appointment IS NOT NULL GROUP BY 1
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def visit_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed visit rows; lines with fewer than 21 fields go to a quarantine table."""
    typed = plan.visits(_log(spark, data_dir))
    checked = typed.withColumn(
        "reason", F.when(F.col("n_fields") < plan.MIN_FIELDS, F.lit("fewer than 21 fields"))
    )
    return publish_checked(spark, "visit_log_parse", checked, plan.VISIT_COLUMNS)


def sample_complete_visits(spark: SparkSession, data_dir: str, percent: float = 1.0) -> DataFrame:
    """A Bernoulli sample of lines with arrival and appointment filled in; lines written as text."""
    sample = plan.sample_complete(_log(spark, data_dir), percent / 100)
    return publish(spark, "sample_complete_visits", sample, lambda t: t.select("line"))


def top_visit_pairs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent visitor;host pairs, written as pair<TAB>count in ascending order."""
    best = plan.top_pairs(_log(spark, data_dir), n)
    return publish(
        spark, "top_visit_pairs", best, lambda t: t.select(key_value_line(F.col("pair"), F.col("count"))),
        order=[F.col("count"), F.col("pair")],
    )


def visit_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per visitor;host pair."""
    return plan.pair_counts(_log(spark, data_dir))


def visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appointment and visit count per visitor; written as tab-separated lines."""
    summary = plan.visitor_summary(_log(spark, data_dir))
    return publish(spark, "visitor_summary", summary, lambda t: plan.summary_lines(t).select("line"))


def visitor_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor summary as visitor<TAB>first<TAB>last<TAB>visits lines with unpadded dates."""
    lines = plan.summary_lines(plan.visitor_summary(_log(spark, data_dir)))
    return publish(spark, "visitor_summary_report", lines, lambda t: t.select("line"))


def hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and early arrivals per appointment hour."""
    return plan.hourly_punctuality(_log(spark, data_dir))


def hourly_punctuality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly figures as text lines with one-decimal means, written in hour order."""
    lines = plan.punctuality_lines(plan.hourly_punctuality(_log(spark, data_dir)))
    return publish(spark, "hourly_punctuality_report", lines, lambda t: t.select("line"), order=[F.col("hour")])


def hourly_punctuality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly punctuality per host."""
    return plan.hourly_punctuality(_log(spark, data_dir), by_host=True)


def sampled_hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly punctuality estimated from the 1% sample of complete lines."""
    return plan.hourly_punctuality(plan.sample_complete(_log(spark, data_dir)))


def visit_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed minutes from appointment to arrival for lines with both times readable."""
    return plan.delays(_log(spark, data_dir)).drop("visitor", "host")


def unparseable_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled-in arrival or appointment fields that are not valid times."""
    return plan.unparseable_dates(_log(spark, data_dir))


def visitees_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts and visit count per visitor."""
    return plan.visitees_per_visitor(_log(spark, data_dir))


def approx_top_visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs holding at least 1% of all lines, with their counts."""
    return plan.frequent_pairs(_log(spark, data_dir), 0.01)


def approx_distinct_visitors_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct visitors per host."""
    return plan.approx_visitors_per_host(_log(spark, data_dir))


def daily_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, distinct visitors and distinct hosts per appointment date."""
    return plan.daily_visit_counts(_log(spark, data_dir))


def merge_log_batches(spark: SparkSession, folder: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Fold batches of log lines in turn into the visitor summary table below ``folder``.

    Each batch adds the summary of its own lines and reads nothing that others have written. The order of
    the batches does not matter.
    """
    return plan.merge_summaries(save_batches(spark, folder, map(plan.visitor_summary, batches)))


def visitor_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lines with even row_id into a table, then merge those with odd row_id."""
    log = _log(spark, data_dir)
    halves = [log.where(F.col("row_id") % 2 == 0), log.where(F.col("row_id") % 2 != 0)]
    return merge_log_batches(spark, new_folder(spark, "visitor_summary_merge"), halves)


def visitor_host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appointment and number of visits of each visitor with each host."""
    return plan.visitor_host_history(_log(spark, data_dir))


def daily_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of visitors in the building at once on each day, and when."""
    return plan.daily_peak_occupancy(_log(spark, data_dir))


VISIT_SESSIONS_SQL = f"""
WITH a AS (SELECT visitor, appointment FROM ({VISITS_SQL}) WHERE appointment IS NOT NULL),
b AS (SELECT *, CASE WHEN appointment - lag(appointment) OVER w <= INTERVAL 1440 MINUTE THEN 0 ELSE 1 END AS opens
      FROM a WINDOW w AS (PARTITION BY visitor ORDER BY appointment)),
c AS (SELECT *, sum(opens) OVER (PARTITION BY visitor ORDER BY appointment ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT visitor, min(appointment) AS session_start, max(appointment) AS session_end, count(*) AS visits
FROM c GROUP BY visitor, session
"""

HOST_DAY_LOAD_SQL = f"""
WITH h AS (SELECT host, CAST(appointment AS DATE) AS day, CAST(hour(appointment) AS INTEGER) AS hour, count(*) AS n
           FROM ({VISITS_SQL}) WHERE appointment IS NOT NULL GROUP BY ALL)
SELECT host, day, CAST(sum(n) AS BIGINT) AS visits, arg_max(hour, n * 24 - hour) AS busiest_hour, max(n) AS busiest_visits
FROM h GROUP BY host, day
"""


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's appointments in series that follow one another within a day."""
    return plan.visit_sessions(_log(spark, data_dir))


def host_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per host and day, with the busiest hour."""
    return plan.host_day_load(_log(spark, data_dir))
