"""Time parsing, formatting and calendar parts, independent of the session time zone.

Parsing builds a ``timestamp_ntz`` from the digits with ``try_make_timestamp_ntz``, which is
null for impossible dates and times (30 February, hour 24), so no zone conversion happens.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Visit times: month/day/year hour:minute, unpadded, the year as written ('1/5/10 9:30' is year 10).
MDY_HM = r"^(\d{1,2})/(\d{1,2})/(\d{1,4}) (\d{1,2}):(\d{1,2})\z"

# English day names indexed by dayofweek() - 1 (dayofweek gives 1 for Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def parse_mdy_hm(raw: Column) -> Column:
    """Parse 'M/d/y H:m' text into timestamp_ntz, null when the text is not such a time."""
    parts = F.split(raw, "[/ :]", -1)

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    return F.when(
        raw.rlike(MDY_HM),
        F.try_make_timestamp_ntz(part(2), part(0), part(1), part(3), part(4), F.lit(0)),
    )


def format_mdy_hm(ts: Column) -> Column:
    """Write a timestamp as unpadded 'M/d/y H:m' ('3/5/2010 9:5'); year 10 stays '10'."""
    return F.format_string(
        "%d/%d/%d %d:%d", F.month(ts), F.dayofmonth(ts), F.year(ts), F.hour(ts), F.minute(ts)
    )


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (negative when ``end`` is
    earlier). Computed from calendar dates and clock parts, so no time zone is involved."""
    seconds = (
        F.datediff(F.to_date(end), F.to_date(start)).cast("bigint") * 86400
        + _second_of_day(end) - _second_of_day(start)
    )
    return F.when(seconds >= 0, F.floor(seconds / 60)).otherwise(-F.floor(-seconds / 60)).cast("bigint")


def weekday_name(ts: Column) -> Column:
    """English full day name of the timestamp's calendar date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(F.to_date(ts)))


def local_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the stored wall-clock time, with no time zone involved."""
    whole = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + _second_of_day(ts)
    fraction = F.extract(F.lit("SECOND"), ts) - F.second(ts)
    return whole * 1_000_000 + (fraction * 1_000_000).cast("bigint")
