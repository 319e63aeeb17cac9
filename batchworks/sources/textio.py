"""Plain-text reports and their readers.

Reports are written with ``DataFrame.write.text``: one line per row, part files in partition
order. Readers use ``spark.read.text`` and split lines with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the single string column of ``lines`` as text part files under ``path``.

    Order is kept: a sorted DataFrame gives part files in sort order. ``path`` must not exist
    yet: nothing already there is removed.
    """
    lines.write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: (line). Only a newline ends a line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def key_value_line(key: Column, *values: Column) -> Column:
    """key<TAB>value[<TAB>value...] with every part cast to text."""
    return F.concat_ws("\t", key.cast("string"), *[v.cast("string") for v in values])


def split_key_value(lines: DataFrame) -> DataFrame:
    """Split each line at its first tab into (key, value); the key may be empty."""
    parts = F.split(F.col("line"), "\t", 2)
    return lines.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    return split_key_value(read_lines(spark, path))


def adjacency_line(src: Column, dsts: Column) -> Column:
    """'src: d1 d2 ...' ('src:' for an empty list)."""
    rendered = F.transform(dsts, lambda d: F.concat(F.lit(" "), d.cast("string")))
    return F.concat(src.cast("string"), F.lit(":"), F.array_join(rendered, ""))


def parse_adjacency(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Parse 'src: d1 d2 ...' lines into (page_id, links): runs of characters other than space
    and colon; the first is the source, the rest the listed targets in order."""
    runs = F.regexp_extract_all(F.col("line"), F.lit("[^ :]+"), 0)
    return lines.where(F.size(runs) > 0).select(
        F.get(runs, 0).cast(id_type).alias("page_id"),
        F.transform(F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))), lambda d: d.cast(id_type)).alias(
            "links"
        ),
    )


def read_adjacency(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Adjacency text ('src: d1 d2 ...' per line) as (page_id, links)."""
    return parse_adjacency(read_lines(spark, path), id_type)


def read_side_list(spark: SparkSession, path: str, column: str = "word", dtype: str = "string") -> DataFrame:
    """A side list with one entry per line, taken exactly as written (stop words, league ids)."""
    lines = read_lines(spark, path)
    return lines.select(F.col("line").cast(dtype).alias(column)).where(F.col(column).isNotNull())


def read_delimiters(spark: SparkSession, path: str) -> str:
    """Every character of a delimiter file, newline included, as one string.

    The file is configuration, a few bytes long, so its text is brought to the driver to
    build the splitting pattern.
    """
    text = spark.read.text(path, wholetext=True).agg(F.concat_ws("", F.collect_list("value"))).first()[0]
    return "".join(dict.fromkeys((text or "") + "\n"))


def read_visit_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw visitor-log lines as (row_id, line); row ids are unique, not positions."""
    return read_lines(spark, path).select(F.monotonically_increasing_id().alias("row_id"), "line")


POST_FIELDS = {
    "post_type": "int", "post_id": "bigint", "accepted_answer_id": "bigint", "parent_id": "bigint", "score": "int", "tag": "string",
}


def post_lines(posts: DataFrame) -> DataFrame:
    """(line): each post as 'type,id,accepted,parent,score,tag'; nulls are empty."""
    fields = F.array(*[F.col(c).cast("string") for c in POST_FIELDS])
    return posts.select(F.array_join(fields, ",", "").alias("line"))


def read_posts_text(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Comma-separated posts 'type,id,accepted,parent,score,tag' with no quoting; empty fields are null
    and a tag keeps whatever else it holds, a carriage return too.

    A line without exactly six fields or with an unreadable number fails the load, or is left out with
    ``on_error`` 'drop'.
    """
    fields = F.split(F.col("line"), ",", -1)
    raw = {c: F.nullif(F.get(fields, i), F.lit("")) for i, c in enumerate(POST_FIELDS)}
    good = F.size(fields) == len(POST_FIELDS)
    for column, kind in POST_FIELDS.items():
        good = good & (raw[column].isNull() | raw[column].try_cast(kind).isNotNull())
    if on_error == "fail":
        good = good | F.raise_error(F.concat(F.lit("bad post record: "), F.col("line"))).cast("boolean")
    posts = read_lines(spark, path).where(good)
    order = ["post_id", "post_type", "accepted_answer_id", "parent_id", "score", "tag"]
    return posts.select(*[raw[c].try_cast(POST_FIELDS[c]).alias(c) for c in order])


TRIP_FIELDS = (
    "vendor_id", "pickup_at", "dropoff_at", "passenger_count", "trip_distance", "rate_code", "store_fwd", "pu_zone",
    "do_zone", "payment_type", "fare", "extra", "mta_tax", "tip", "tolls", "surcharge", "total",
)


def trip_lines(trips: DataFrame) -> DataFrame:
    """(line): each trip as its 17 comma-separated fields; nulls are empty, times have no fraction."""
    fields = [F.substring_index(F.col(c).cast("string"), ".", 1) if c.endswith("_at") else F.col(c).cast("string") for c in TRIP_FIELDS]
    return trips.select(F.array_join(F.array(*fields), ",", "").alias("line"))


def read_trips_text(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Comma-separated trip records as (dropoff_at, tip): field 2 'y-M-d H:m:s', field 13 the tip.

    A record without such a time or number, a header line for one, fails the load, or is left
    out with ``on_error`` 'drop'.
    """
    fields = F.split(F.col("line"), ",", -1)
    raw_time = F.coalesce(F.get(fields, 2), F.lit(""))
    parts = F.split(raw_time, "[- :]", -1)
    stamp = F.when(
        raw_time.rlike(r"^\d{1,4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z"),
        F.try_make_timestamp_ntz(*[F.get(parts, i).cast("int") for i in range(6)]),
    )
    tip = F.get(fields, 13).try_cast("double")
    trips = read_lines(spark, path).select("line", stamp.alias("dropoff_at"), tip.alias("tip"))
    good = F.col("dropoff_at").isNotNull() & F.col("tip").isNotNull()
    if on_error == "fail":
        good = good | F.raise_error(F.concat(F.lit("bad trip record: "), F.col("line"))).cast("boolean")
    return trips.where(good).select("dropoff_at", "tip")
