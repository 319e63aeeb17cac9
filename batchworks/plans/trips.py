"""Taxi tips by drop-off weekday and hour.

All analyses start from trips with both a drop-off time and a tip; the weekday is the
English day name of the stored wall-clock date, the hour its hour 0-23. Means are taken over
every such trip: zero and negative tips and repeated records count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from batchworks.functions.formats import fixed_half_up, float32_text
from batchworks.functions.times import local_micros, weekday_name


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips that carry the drop-off time and tip the tip analyses need."""
    return trips.where(F.col("dropoff_at").isNotNull() & F.col("tip").isNotNull())


def missing_reason() -> Column:
    """Why a trip cannot serve the tip analyses, or null when it can."""
    return (
        F.when(F.col("dropoff_at").isNull() & F.col("tip").isNull(), F.lit("missing dropoff_at and tip"))
        .when(F.col("dropoff_at").isNull(), F.lit("missing dropoff_at"))
        .when(F.col("tip").isNull(), F.lit("missing tip"))
    )


def quarantined_trips(trips: DataFrame) -> DataFrame:
    """Trips missing the drop-off time or the tip, with the reason."""
    return trips.withColumn("reason", missing_reason()).where(F.col("reason").isNotNull())


def avg_tip_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """(weekday, hour, avg_tip) for every weekday and hour that has trips."""
    return (
        valid_trips(trips)
        .select(
            weekday_name(F.col("dropoff_at")).alias("weekday"),
            F.hour("dropoff_at").alias("hour"),
            F.col("tip"),
        )
        .groupBy("weekday", "hour")
        .agg(F.avg("tip").alias("avg_tip"))
    )


def weekday_tip_profile(trips: DataFrame, weekday: str = "Friday") -> DataFrame:
    """The weekday-hour means of one weekday, in hour order.

    The weekday filter is written after the aggregate; Catalyst moves it below the grouping
    into the scan's stage, so only that weekday's trips are aggregated.
    """
    return avg_tip_by_weekday_hour(trips).where(F.col("weekday") == weekday).orderBy("hour")


def best_tip_day_per_hour(trips: DataFrame, positive_only: bool = False) -> DataFrame:
    """(hour, weekday, avg_tip): per hour, the weekday with the greatest mean tip.

    The greatest (avg_tip, weekday) struct wins, so ties go to the weekday name that is larger
    in byte order. With ``positive_only`` only positive means compete, and an hour without
    one gets weekday '' and 0.0. The pick is an aggregate over at most 168 rows.
    """
    means = avg_tip_by_weekday_hour(trips)
    pair = F.struct(F.col("avg_tip"), F.col("weekday"))
    if positive_only:
        pair = F.when(F.col("avg_tip") > 0, pair)
    return (
        means.groupBy("hour")
        .agg(F.max(pair).alias("_best"))
        .select(
            "hour",
            F.coalesce(F.col("_best.weekday"), F.lit("")).alias("weekday"),
            F.coalesce(F.col("_best.avg_tip"), F.lit(0.0)).alias("avg_tip"),
        )
        .orderBy("hour")
    )


def tip_report_lines(means: DataFrame) -> DataFrame:
    """(key, line) with key 'FRIDAY 08' and line key<TAB>mean as its nearest 32-bit float."""
    key = F.concat_ws(" ", F.upper("weekday"), F.lpad(F.col("hour").cast("string"), 2, "0"))
    return means.select(
        key.alias("key"), F.concat(key, F.lit("\t"), float32_text(F.col("avg_tip"))).alias("line")
    )


def best_tip_day_lines(best: DataFrame) -> DataFrame:
    """(hour, line) with line hour<TAB>WEEKDAY<TAB>mean with six decimals."""
    line = F.concat_ws(
        "\t", F.col("hour").cast("string"), F.upper("weekday"), fixed_half_up(F.col("avg_tip"), 6)
    )
    return best.select("hour", line.alias("line"))


def zone_hour_balance(trips: DataFrame) -> DataFrame:
    """(zone, hour_start, pickups, dropoffs, surplus): trips that begin and end in each zone and
    clock hour, and the zone's drop-offs less its pick-ups up to and including that hour."""

    def moves(zone: str, at: str, pickups: int) -> DataFrame:
        hour = F.window(F.col(at), "1 hour")["start"]
        return trips.where(F.col(at).isNotNull()).select(
            F.col(zone).alias("zone"), hour.alias("hour_start"), F.lit(pickups).alias("up"), F.lit(1 - pickups).alias("off")
        )

    hours = (
        moves("pu_zone", "pickup_at", 1)
        .unionByName(moves("do_zone", "dropoff_at", 0))
        .groupBy("zone", "hour_start")
        .agg(F.sum("up").alias("pickups"), F.sum("off").alias("dropoffs"))
    )
    so_far = Window.partitionBy("zone").orderBy("hour_start")
    return hours.withColumn("surplus", F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far))


_DAY = 86_400_000_000  # microseconds
_LONGEST_WAIT = _DAY


def cab_idle_time(trips: DataFrame) -> DataFrame:
    """(zone, hour, dropoffs, followed, avg_wait): from each drop-off to the next pick-up in its zone.

    ``followed`` counts drop-offs with a pick-up at most a day later; ``avg_wait`` is their mean wait in
    minutes. Trips are first counted by zone and moment. Then a day of a zone is a window of its own: the next
    pick-up within a day is on the same day or is the next day's first. So a busy zone is spread over
    as many tasks as there are days.
    """
    arrived, left = local_micros(F.col("dropoff_at")), local_micros(F.col("pickup_at"))
    moves = trips.where("dropoff_at is not null").select(
        F.col("do_zone").alias("zone"), arrived.alias("at"), F.lit(1).alias("dropoff"), F.lit(False).alias("pickup")
    ).union(
        trips.where("pickup_at is not null").select("pu_zone", left, F.lit(0), F.lit(True))
    )
    day = F.floor(F.col("at") / _DAY)
    moments = moves.groupBy("zone", "at", day.alias("day")).agg(
        F.sum("dropoff").alias("dropoffs"), F.bool_or("pickup").alias("pickup")
    )
    later = Window.partitionBy("zone", "day").orderBy(F.desc("at"))
    moments = moments.withColumn("next", F.min(F.when(F.col("pickup"), F.col("at"))).over(later)).where("dropoffs > 0")
    first = trips.where("pickup_at is not null").groupBy(
        F.col("pu_zone").alias("zone"), (F.floor(left / _DAY) - 1).alias("day")
    ).agg(F.min(left).alias("next_day"))
    wait = F.coalesce("next", "next_day") - F.col("at")
    followed = F.when(wait <= _LONGEST_WAIT, F.col("dropoffs"))
    hour = F.floor(F.pmod(F.col("at"), F.lit(_DAY)) / (_DAY // 24)).cast("int")
    return (
        moments.join(first, ["zone", "day"], "left")
        .groupBy("zone", hour.alias("hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.coalesce(F.sum(followed), F.lit(0)).alias("followed"),
            (F.sum(followed * (wait / 60_000_000)) / F.sum(followed)).alias("avg_wait"),
        )
    )


SKETCH_SIZE = 1024  # keeps the rank of a quantile within about 0.3%


def daily_tip_summaries(trips: DataFrame) -> DataFrame:
    """(day, hour, trips, tips): a quantile sketch of the tips of each drop-off date and hour.

    A summary has a bounded size however many trips it stands for. Later trips of a day need no more
    than a further row.
    """
    known = trips.where("dropoff_at is not null and tip is not null and not isnan(tip)")
    return known.groupBy(F.to_date("dropoff_at").alias("day"), F.hour("dropoff_at").alias("hour")).agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double("tip", F.lit(SKETCH_SIZE)).alias("tips")
    )


def tip_quantiles(summaries: DataFrame) -> DataFrame:
    """(weekday, hour, trips, median_tip, p90_tip) from daily summaries; the quantiles are estimates."""
    merged = summaries.groupBy(weekday_name(F.col("day")).alias("weekday"), "hour").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("tips", F.lit(SKETCH_SIZE)).alias("tips")
    )

    def quantile(q: float) -> Column:
        return F.kll_sketch_get_quantile_double("tips", F.lit(q))

    return merged.select("weekday", "hour", "trips", quantile(0.5).alias("median_tip"), quantile(0.9).alias("p90_tip"))
