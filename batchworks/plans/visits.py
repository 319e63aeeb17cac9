"""Visitor-log analyses over raw comma-separated lines (row_id, line).

Lines are split at every comma; quotes mean nothing and trailing empty fields are real.
Fields used by position: 0-2 visitor last, first and middle name, 6 arrival, 11 appointment,
19-20 host last and first name. A field past the end of a short line is ''. Times are
'M/d/y H:m' and parse only when they name a real minute; anything else is no time.

The visitor key is ``f0 f1 f2`` and the host key ``f19 f20``, joined with single spaces and
compared exactly, so an empty middle name leaves a trailing space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from batchworks.functions.formats import fixed_half_up
from batchworks.functions.text import field_at
from batchworks.functions.times import format_mdy_hm, minutes_between, parse_mdy_hm
from batchworks.operators.aggregates import mean_if
from batchworks.operators.ranking import top_n

MIN_FIELDS = 21
VISIT_COLUMNS = [
    "row_id", "last_name", "first_name", "mid_name", "arrival_raw", "appointment_raw",
    "visitee_last", "visitee_first", "arrival", "appointment", "line",
]
DAY_MINUTES = 1440
SAMPLE_SEED = 20100915


def fields(line: str = "line") -> Column:
    """The comma-split fields of a line; quotes mean nothing, trailing empty fields are kept."""
    return F.split(F.col(line), ",", -1)


def visits(log: DataFrame) -> DataFrame:
    """The log with typed visit columns; short lines get '' for missing fields."""
    f = fields()
    return log.select(
        "row_id",
        field_at(f, 0).alias("last_name"),
        field_at(f, 1).alias("first_name"),
        field_at(f, 2).alias("mid_name"),
        field_at(f, 6).alias("arrival_raw"),
        field_at(f, 11).alias("appointment_raw"),
        field_at(f, 19).alias("visitee_last"),
        field_at(f, 20).alias("visitee_first"),
        parse_mdy_hm(field_at(f, 6)).alias("arrival"),
        parse_mdy_hm(field_at(f, 11)).alias("appointment"),
        "line",
        F.size(f).alias("n_fields"),
    )


def visitor_key() -> Column:
    return F.concat_ws(" ", "last_name", "first_name", "mid_name")


def host_key() -> Column:
    return F.concat_ws(" ", "visitee_last", "visitee_first")


def parse_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed visits, quarantine): lines with fewer than 21 fields go to quarantine."""
    typed = visits(log)
    good = typed.where(F.col("n_fields") >= MIN_FIELDS).drop("n_fields")
    short = typed.where(F.col("n_fields") < MIN_FIELDS).select(
        "row_id", "line", F.lit("fewer than 21 fields").alias("reason")
    )
    return good, short


def sample_complete(log: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """(row_id, line): lines with non-empty arrival and appointment fields, each kept with
    probability ``fraction`` (Bernoulli sampling, seeded)."""
    f = fields()
    eligible = log.where((field_at(f, 6) != "") & (field_at(f, 11) != ""))
    return eligible.select("row_id", "line").sample(withReplacement=False, fraction=fraction, seed=seed)


def _pair() -> Column:
    return F.concat(visitor_key(), F.lit(";"), host_key())


def pair_counts(log: DataFrame) -> DataFrame:
    """(pair, count): rows per 'f0 f1 f2;f19 f20' over all lines."""
    return visits(log).groupBy(_pair().alias("pair")).agg(F.count(F.lit(1)).alias("count"))


def top_pairs(log: DataFrame, n: int = 10) -> DataFrame:
    """The n greatest (count, pair), listed ascending; the larger pair wins a tie."""
    return top_n(pair_counts(log), n, F.desc("count"), F.desc("pair")).orderBy("count", "pair")


def frequent_pairs(log: DataFrame, share: float = 0.01) -> DataFrame:
    """(pair, est_count) for every pair holding at least ``share`` of all lines, with estimated
    counts; pairs with under half of that share are never listed.

    A sketch of the most frequent pairs is all that leaves a task, whatever the number of pairs.
    """
    sketch = visits(log).agg(
        F.call_function("approx_top_k", _pair(), F.lit(int(2 / share)), F.lit(int(100 / share))).alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        sketch.select("total", F.inline("top"))
        .where(F.col("count") >= 0.75 * share * F.col("total"))
        .select(F.col("item").alias("pair"), F.col("count").alias("est_count"))
    )


def visitor_summary(log: DataFrame) -> DataFrame:
    """(visitor, first_visit, last_visit, visits) over lines with a readable appointment."""
    return summarize_visitors(visits(log))


def summarize_visitors(typed: DataFrame) -> DataFrame:
    """Per visitor over readable appointments. min, max and count(appointment) skip
    unreadable ones, so no filter sits below the parse (it would repeat the parsing)."""
    return (
        typed.groupBy(visitor_key().alias("visitor"))
        .agg(
            F.min("appointment").alias("first_visit"),
            F.max("appointment").alias("last_visit"),
            F.count("appointment").alias("visits"),
        )
        .where(F.col("visits") > 0)
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One row per visitor from the rows of several summaries: least first, greatest last, summed visits."""
    return summaries.groupBy("visitor").agg(
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        F.sum("visits").alias("visits"),
    )


def summary_lines(summary: DataFrame) -> DataFrame:
    """(visitor, line) with line visitor<TAB>first<TAB>last<TAB>visits, dates unpadded."""
    line = F.concat_ws(
        "\t", "visitor", format_mdy_hm(F.col("first_visit")), format_mdy_hm(F.col("last_visit")),
        F.col("visits").cast("string"),
    )
    return summary.select("visitor", line.alias("line"))


def delays(log: DataFrame) -> DataFrame:
    """(row_id, appointment, hour, delay_minutes, within_day) for lines with both times readable."""
    typed = visits(log).where(F.col("arrival").isNotNull() & F.col("appointment").isNotNull())
    delay = minutes_between(F.col("appointment"), F.col("arrival"))
    return typed.select(
        "row_id",
        "appointment",
        F.hour("appointment").alias("hour"),
        delay.alias("delay_minutes"),
        (F.abs(delay) <= DAY_MINUTES).alias("within_day"),
        visitor_key().alias("visitor"),
        host_key().alias("host"),
    )


def punctuality_aggregates(d: Column, valid: Column | None = None) -> list[Column]:
    """Counts and means by the sign of d = arrival - appointment (late is d > 0), over the
    rows where ``valid`` holds (all rows when it is None)."""
    ok = F.lit(True) if valid is None else F.coalesce(valid, F.lit(False))
    late = ok & (d > 0)
    early = ok & (d < 0)
    return [
        F.count_if(ok).alias("appointments"),
        F.count_if(late).alias("late"),
        F.coalesce(mean_if(late, -d), F.lit(0.0)).alias("avg_delay"),
        F.count_if(early).alias("early"),
        F.coalesce(mean_if(early, -d), F.lit(0.0)).alias("avg_early"),
        mean_if(ok, F.abs(d)).alias("mae"),
    ]


def punctual_rows(log: DataFrame) -> DataFrame:
    """(hour, host, delay_minutes, valid) for every line; valid when both times are readable
    and at most a day apart.

    The validity test is kept as a column and applied inside the aggregates, not as a
    filter: a filter would be pushed below this projection and repeat the time parsing.
    """
    typed = visits(log)
    delay = minutes_between(F.col("appointment"), F.col("arrival"))
    return typed.select(
        F.hour("appointment").alias("hour"),
        host_key().alias("host"),
        delay.alias("delay_minutes"),
        (F.abs(delay) <= DAY_MINUTES).alias("valid"),
    )


def hourly_punctuality(log: DataFrame, by_host: bool = False) -> DataFrame:
    """Per appointment hour (and host): appointments, late, avg_delay (negative), early,
    avg_early (positive) and mae, over arrivals within a day of the appointment."""
    keys = ["host", "hour"] if by_host else ["hour"]
    return (
        punctual_rows(log)
        .groupBy(*keys)
        .agg(*punctuality_aggregates(F.col("delay_minutes"), F.col("valid")))
        .where(F.col("appointments") > 0)
    )


def punctuality_lines(hourly: DataFrame) -> DataFrame:
    """(hour, line) with line 'hour<TAB>appointments late avg_delay early avg_early mae'."""
    body = F.concat_ws(
        " ",
        F.col("appointments").cast("string"), F.col("late").cast("string"), fixed_half_up(F.col("avg_delay"), 1),
        F.col("early").cast("string"), fixed_half_up(F.col("avg_early"), 1), fixed_half_up(F.col("mae"), 1),
    )
    return hourly.select("hour", F.concat(F.col("hour").cast("string"), F.lit("\t"), body).alias("line"))


def unparseable_dates(log: DataFrame) -> DataFrame:
    """(row_id, field, raw) for filled-in arrival or appointment fields that are no valid time."""
    typed = visits(log)
    both = typed.select(
        "row_id",
        F.explode(
            F.array(
                F.struct(F.lit("arrival").alias("field"), F.col("arrival_raw").alias("raw"), F.col("arrival").alias("ts")),
                F.struct(
                    F.lit("appointment").alias("field"), F.col("appointment_raw").alias("raw"), F.col("appointment").alias("ts")
                ),
            )
        ).alias("f"),
    )
    return both.where((F.col("f.raw") != "") & F.col("f.ts").isNull()).select("row_id", "f.field", "f.raw")


def visitees_per_visitor(log: DataFrame) -> DataFrame:
    """(visitor, visits, n_hosts, hosts) with hosts sorted by byte order."""
    return (
        visits(log)
        .groupBy(visitor_key().alias("visitor"))
        .agg(F.count(F.lit(1)).alias("visits"), F.sort_array(F.collect_set(host_key())).alias("hosts"))
        .select("visitor", "visits", F.size("hosts").cast("bigint").alias("n_hosts"), "hosts")
    )


def approx_visitors_per_host(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(host, distinct_visitors): HyperLogLog estimate of distinct visitors per host."""
    return (
        visits(log)
        .groupBy(host_key().alias("host"))
        .agg(F.approx_count_distinct(visitor_key(), rsd).cast("double").alias("distinct_visitors"))
    )


def daily_visit_counts(log: DataFrame) -> DataFrame:
    """(day, visits, visitors, hosts) per appointment date."""
    return (
        visits(log)
        .groupBy(F.to_date("appointment").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct(visitor_key()).alias("visitors"),
            F.count_distinct(host_key()).alias("hosts"),
        )
        .where(F.col("day").isNotNull())
    )


def visitor_host_history(log: DataFrame) -> DataFrame:
    """(visitor, host, first_visit, last_visit, visits) over readable appointments."""
    return (
        visits(log)
        .groupBy(visitor_key().alias("visitor"), host_key().alias("host"))
        .agg(
            F.min("appointment").alias("first_visit"),
            F.max("appointment").alias("last_visit"),
            F.count("appointment").alias("visits"),
        )
        .where(F.col("visits") > 0)
    )


def daily_peak_occupancy(log: DataFrame) -> DataFrame:
    """(day, peak, peak_at): the most visitors present in one minute of each day, and the first
    such minute.

    A visitor is present from the minute of arrival to that of departure, both included, if both
    are readable and at most a day apart. Arrivals and departures are first summed by minute, so
    the running total of a day has 1,440 rows at most however many visitors came.
    """
    f = fields()
    times = F.struct(parse_mdy_hm(field_at(f, 6)).alias("arrival"), parse_mdy_hm(field_at(f, 8)).alias("departure"))
    # Inlined as a row of their own, the times are parsed once and not again for every use below.
    stays = log.select(F.inline(F.array(times)))
    stay = minutes_between(F.col("arrival"), F.col("departure"))
    stays = stays.where((F.col("departure") >= F.col("arrival")) & (stay <= DAY_MINUTES))

    def minute(ts: str) -> Column:
        return F.hour(ts) * 60 + F.minute(ts)

    first, last = F.to_date("arrival"), F.to_date("departure")
    # Each day of a stay with the minutes of coming and going; a visit can go on past midnight.
    days = F.when(
        first == last, F.array(F.struct(first.alias("day"), minute("arrival").alias("begin"), minute("departure").alias("end")))
    ).otherwise(
        F.array(
            F.struct(first.alias("day"), minute("arrival").alias("begin"), F.lit(DAY_MINUTES - 1).alias("end")),
            F.struct(last.alias("day"), F.lit(0).alias("begin"), minute("departure").alias("end")),
        )
    )
    moves = stays.select(F.inline(days)).select(
        "day",
        F.inline(
            F.array(
                F.struct(F.col("begin").alias("minute"), F.lit(1).alias("change")),
                F.struct((F.col("end") + 1).alias("minute"), F.lit(-1).alias("change")),
            )
        ),
    )
    changes = moves.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    present = F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
    most = changes.withColumn("present", present).groupBy("day").agg(
        F.max(F.struct("present", (-F.col("minute")).alias("before"))).alias("most")
    )
    at = F.make_timestamp_ntz(
        F.year("day"), F.month("day"), F.dayofmonth("day"),
        F.floor(-F.col("most.before") / 60).cast("int"), (-F.col("most.before") % 60).cast("int"), F.lit(0),
    )
    return most.select("day", F.col("most.present").alias("peak"), at.alias("peak_at"))


def _appointments(log: DataFrame, key: Column, name: str) -> DataFrame:
    """(name, appointment) of every readable appointment. Inlined as a row of their own, the times are
    parsed once and not again for the filter."""
    f = fields()
    row = F.struct(key.alias(name), parse_mdy_hm(field_at(f, 11)).alias("appointment"))
    return log.select(F.inline(F.array(row))).where("appointment is not null")


def _joined_fields(*places: int) -> Column:
    f = fields()
    return F.concat_ws(" ", *[field_at(f, i) for i in places])


def visit_sessions(log: DataFrame, gap_minutes: int = DAY_MINUTES) -> DataFrame:
    """(visitor, session_start, session_end, visits): appointments at most ``gap_minutes`` apart, in series.

    Appointments are counted by minute first, so even a visitor with a large share of the log sends few rows
    to the task that puts the sessions together.
    """
    minutes = _appointments(log, _joined_fields(0, 1, 2), "visitor").groupBy("visitor", "appointment").agg(
        F.count("*").alias("visits")
    )
    # Times are whole minutes, so half a minute more takes in the gap's bound and nothing else.
    session = F.session_window("appointment", f"{60 * gap_minutes + 30} seconds")
    return minutes.groupBy("visitor", session).agg(
        F.min("appointment").alias("session_start"), F.max("appointment").alias("session_end"), F.sum("visits").alias("visits")
    ).select("visitor", "session_start", "session_end", "visits")


def host_day_load(log: DataFrame) -> DataFrame:
    """(host, day, visits, busiest_hour, busiest_visits); of hours with equally many visits, the earliest."""
    hours = _appointments(log, _joined_fields(19, 20), "host").groupBy(
        "host", F.to_date("appointment").alias("day"), F.hour("appointment").alias("hour")
    ).agg(F.count("*").alias("visits"))
    most = F.max(F.struct("visits", (-F.col("hour")).alias("before"))).alias("most")
    return hours.groupBy("host", "day").agg(F.sum("visits").alias("visits"), most).select(
        "host", "day", "visits", (-F.col("most.before")).alias("busiest_hour"), F.col("most.visits").alias("busiest_visits")
    )
