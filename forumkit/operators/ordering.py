"""Global and grouped orderings: users by last access, year buckets and monthly temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from forumkit.functions import dump_instant


def users_by_last_access(users: DataFrame) -> DataFrame:
    """Rows with a non-null last_access_date, ordered by its text (code point order), then id."""
    return users.where(F.col("last_access_date").isNotNull()).orderBy("last_access_date", "id")


def range_sorted(users: DataFrame, partitions: int, key: str = "last_access_date") -> DataFrame:
    """Rows with a non-null ``key``, range-partitioned into ``partitions`` tasks so that part
    files in name order concatenate to the global order (key, id).  Text keys compare by code
    point, so invalid dates are kept and sort as text; repeated rows are kept.

    A row-unique tie-breaker (stable across task retries, since the scan order is) ends the
    sort key, so even a huge group of identical copies spreads over several tasks.
    """
    tie = F.monotonically_increasing_id().alias("_tie")
    return (users.where(F.col(key).isNotNull()).select("*", tie)
            .repartitionByRange(partitions, key, "id", "_tie")
            .sortWithinPartitions(key, "id", "_tie").drop("_tie"))


def year_buckets(users: DataFrame, buckets: int = 4) -> DataFrame:
    """Rows with a valid last_access_date plus ``bucket = year mod buckets``; identical rows
    are not yet collapsed (``bucket_layout`` does that without another shuffle)."""
    year = F.year(dump_instant("last_access_date"))
    return (users.where(year.isNotNull())
            .withColumn("bucket", F.pmod(year, F.lit(buckets)).cast("int")))


def bucket_layout(bucketed: DataFrame, partitions: int) -> DataFrame:
    """Identical rows collapsed, then laid out by (bucket, id, remaining columns).

    The de-duplication runs first so that its partial aggregate folds copies in every map task
    before anything moves: a group of copies, however large, crosses the shuffle as at most one
    row per task.  The range layout that follows gives each task a contiguous sorted stretch of
    one bucket, so a bucket's files in name order are its sorted rows and no single task has to
    hold a whole bucket.
    """
    cols = ["bucket"] + [c for c in bucketed.columns if c != "bucket"]
    return (bucketed.distinct().repartitionByRange(partitions, *cols)
            .sortWithinPartitions(*cols).select(*bucketed.columns))


def monthly_temperature_order(readings: DataFrame, ascending: bool = True) -> DataFrame:
    """Per year_month (year text then month text) all temperatures in order (ascending by
    default), duplicates kept.

    Readings are first counted per (month, temperature); the shuffle carries each distinct
    value once, and the sorted list is rebuilt from the counts.
    """
    counts = (readings.select(F.concat("year", "month").alias("year_month"), "temperature")
              .groupBy("year_month", "temperature").agg(F.count(F.lit(1)).alias("_n")))
    grouped = counts.groupBy("year_month").agg(
        F.sort_array(F.collect_list(F.struct("temperature", "_n")), asc=ascending).alias("_vals"))
    temps = F.flatten(F.transform("_vals", lambda v: F.array_repeat(v["temperature"], v["_n"].cast("int"))))
    return grouped.select("year_month", temps.alias("temperatures"))


def monthly_temperature_range(readings: DataFrame) -> DataFrame:
    return (readings.groupBy(F.concat("year", "month").alias("year_month"))
            .agg(F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.count(F.lit(1)).alias("n")))


def monthly_temperature_rows(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """The grouped order as rows: ``year_month, temperature, day`` ordered by month, then
    temperature, then day.  Range partitioning spreads a large month over several tasks, so no
    month has to fit in one task or one row."""
    rows = readings.select(F.concat("year", "month").alias("year_month"), "temperature", "day")
    if partitions:
        rows = rows.repartitionByRange(partitions, "year_month", "temperature", "day") \
            .sortWithinPartitions("year_month", "temperature", "day")
        return rows
    return rows.orderBy("year_month", "temperature", "day")
