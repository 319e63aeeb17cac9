"""Taxi tip jobs over the ``taxi_trips`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from batchworks.jobs.common import publish, publish_checked
from batchworks.plans import trips as plan
from batchworks.sources.storage import new_folder
from batchworks.sources.tables import read_table
from batchworks.sources.textio import TRIP_FIELDS, read_trips_text, trip_lines, write_lines

TRIPS = "taxi_trips"

AVG_TIP_BY_WEEKDAY_HOUR_SQL = """
SELECT dayname(dropoff_at) AS weekday, CAST(hour(dropoff_at) AS INTEGER) AS hour, avg(tip) AS avg_tip
FROM taxi_trips
WHERE dropoff_at IS NOT NULL AND tip IS NOT NULL
GROUP BY 1, 2
"""

FRIDAY_TIP_PROFILE_SQL = f"""
SELECT * FROM ({AVG_TIP_BY_WEEKDAY_HOUR_SQL}) WHERE weekday = 'Friday' ORDER BY hour
"""

BEST_TIP_DAY_PER_HOUR_SQL = f"""
SELECT hour, weekday, avg_tip FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY avg_tip DESC, weekday DESC) AS pick
  FROM ({AVG_TIP_BY_WEEKDAY_HOUR_SQL})
) WHERE pick = 1 ORDER BY hour
"""

BEST_TIP_DAY_PER_HOUR_POSITIVE_SQL = f"""
WITH means AS ({AVG_TIP_BY_WEEKDAY_HOUR_SQL}),
best AS (
  SELECT hour, weekday, avg_tip,
         row_number() OVER (PARTITION BY hour ORDER BY avg_tip DESC, weekday DESC) AS pick
  FROM means WHERE avg_tip > 0
)
SELECT h.hour, coalesce(b.weekday, '') AS weekday, coalesce(b.avg_tip, 0.0) AS avg_tip
FROM (SELECT DISTINCT hour FROM means) h
LEFT JOIN best b ON b.hour = h.hour AND b.pick = 1
ORDER BY h.hour
"""

TIP_REPORT_LINES_SQL = f"""
SELECT upper(weekday) || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0') AS key,
       upper(weekday) || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0') || chr(9)
         || CAST(CAST(avg_tip AS FLOAT) AS VARCHAR) AS line
FROM ({AVG_TIP_BY_WEEKDAY_HOUR_SQL})
"""

BEST_TIP_DAY_REPORT_SQL = f"""
SELECT hour, CAST(hour AS VARCHAR) || chr(9) || upper(weekday) || chr(9) || printf('%.6f', avg_tip) AS line
FROM ({BEST_TIP_DAY_PER_HOUR_POSITIVE_SQL})
"""

TAXI_TRIPS_VALIDATE_SQL = """
SELECT * FROM taxi_trips WHERE dropoff_at IS NOT NULL AND tip IS NOT NULL
"""


ZONE_HOUR_BALANCE_SQL = """
WITH m AS (
  SELECT pu_zone AS zone, date_trunc('hour', pickup_at) AS hour_start, 1 AS up, 0 AS off FROM taxi_trips
  UNION ALL
  SELECT do_zone, date_trunc('hour', dropoff_at), 0, 1 FROM taxi_trips WHERE dropoff_at IS NOT NULL
), h AS (SELECT zone, hour_start, sum(up)::BIGINT AS pickups, sum(off)::BIGINT AS dropoffs FROM m GROUP BY ALL)
SELECT *, (sum(dropoffs - pickups) OVER (PARTITION BY zone ORDER BY hour_start))::BIGINT AS surplus FROM h
"""

TRIP_TEXT_LOAD_SQL = "SELECT dropoff_at, tip FROM taxi_trips WHERE dropoff_at IS NOT NULL AND tip IS NOT NULL"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIPS)


def taxi_trips_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into the valid table and a quarantine table with reasons; return the valid one."""
    trips = _trips(spark, data_dir)
    return publish_checked(spark, "taxi_trips_validate", trips.withColumn("reason", plan.missing_reason()), trips.columns)


def avg_tip_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip per drop-off weekday and hour, written as 'FRIDAY 08<TAB>mean' lines."""
    means = plan.avg_tip_by_weekday_hour(_trips(spark, data_dir))
    return publish(spark, "avg_tip_by_weekday_hour", means, lambda t: plan.tip_report_lines(t).select("line"))


def friday_tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip per drop-off hour on Fridays, in hour order."""
    return plan.weekday_tip_profile(_trips(spark, data_dir), "Friday")


def best_tip_day_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the weekday with the greatest mean tip (any sign)."""
    return plan.best_tip_day_per_hour(_trips(spark, data_dir))


def best_tip_day_per_hour_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the weekday with the greatest positive mean tip, or '' and 0.0."""
    return plan.best_tip_day_per_hour(_trips(spark, data_dir), positive_only=True)


def tip_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday-hour means as 'FRIDAY 08<TAB>2.5' lines, written as text."""
    lines = plan.tip_report_lines(plan.avg_tip_by_weekday_hour(_trips(spark, data_dir)))
    return publish(spark, "tip_report_lines", lines, lambda t: t.select("line"), order=[F.col("key")])


def best_tip_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best positive tipping weekday per hour as 'hour<TAB>WEEKDAY<TAB>mean' lines."""
    best = plan.best_tip_day_per_hour(_trips(spark, data_dir), positive_only=True)
    return publish(
        spark, "best_tip_day_report", plan.best_tip_day_lines(best), lambda t: t.select("line"),
        order=[F.col("hour")],
    )


def zone_hour_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-ups, drop-offs and the surplus of arrived cabs per zone and hour."""
    return plan.zone_hour_balance(read_table(spark, data_dir, TRIPS))


def trip_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as comma-separated text with a header, and load the good records."""
    folder = new_folder(spark, "trip_text")
    write_lines(spark.createDataFrame([(",".join(TRIP_FIELDS),)], "line string"), f"{folder}/header")
    write_lines(trip_lines(read_table(spark, data_dir, TRIPS)), f"{folder}/records")
    return read_trips_text(spark, f"{folder}/*", on_error="drop")


CAB_IDLE_TIME_SQL = """
WITH d AS (SELECT do_zone AS zone, dropoff_at AS off FROM taxi_trips WHERE dropoff_at IS NOT NULL),
p AS (SELECT DISTINCT pu_zone AS zone, pickup_at AS up FROM taxi_trips),
w AS (SELECT d.zone, d.off, CASE WHEN p.up - d.off <= INTERVAL 1440 MINUTE THEN epoch_us(p.up) - epoch_us(d.off) END AS wait
      FROM d ASOF LEFT JOIN p ON d.zone = p.zone AND d.off <= p.up)
SELECT zone, CAST(hour(off) AS INTEGER) AS hour, count(*) AS dropoffs, count(wait) AS followed, avg(wait) / 6e7 AS avg_wait
FROM w GROUP BY 1, 2
"""


def cab_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long it takes after a drop-off until the next pick-up in the same zone."""
    return plan.cab_idle_time(_trips(spark, data_dir))


def tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 0.9 quantile of the tips per weekday and hour, from saved daily summaries."""
    folder = new_folder(spark, "tip-summaries")
    plan.daily_tip_summaries(_trips(spark, data_dir)).write.parquet(folder)
    return plan.tip_quantiles(spark.read.parquet(folder))
