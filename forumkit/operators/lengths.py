"""Comment length statistics per hour of day, exact and approximate.

Lengths are UTF-16 code units of the stored text.  The exact statistics come from the length
histogram per hour: the grouped count before the shuffle reduces any volume of comments to at
most (24 x distinct lengths) rows, and median, mean and standard deviation follow exactly from
the frequencies.  Integer sums are exact DECIMAL(38,0) values, so the statistics do not depend
on how the rows were split into tasks or batches.
"""

from pyspark.sql import Column, DataFrame, functions as F

from forumkit.operators.comments import length_rows

HISTOGRAM_COLUMNS = ["hour", "length", "n"]


def length_histogram_by_hour(comments: DataFrame) -> DataFrame:
    """``hour, length, n``: frequency of each length within each hour of day."""
    return (length_rows(comments).groupBy("hour", "length")
            .agg(F.count(F.lit(1)).alias("n")))


def merge_histograms(*histograms: DataFrame) -> DataFrame:
    """Histogram of the union of disjoint inputs: counts add per (hour, length)."""
    union = histograms[0].select(*HISTOGRAM_COLUMNS)
    for h in histograms[1:]:
        union = union.unionByName(h.select(*HISTOGRAM_COLUMNS))
    return union.groupBy("hour", "length").agg(F.sum("n").cast("bigint").alias("n"))


def _sample_stddev(total: Column, sum_x: Column, sum_x2: Column) -> Column:
    # sqrt((N * Sxx - Sx^2) / (N (N - 1))) from exact integer sums; null when N = 1.
    numerator = (total * sum_x2 - sum_x * sum_x).cast("double")
    denominator = (total * (total - 1)).cast("double")
    return F.when(total > 1, F.sqrt(numerator / denominator))


def stats_from_histogram(histogram: DataFrame) -> DataFrame:
    """``hour, n, sum, median, stddev, min_length, max_length`` from frequencies alone."""
    dec = "decimal(38,0)"
    n, x = F.col("n").cast(dec), F.col("length").cast(dec)
    agg = histogram.groupBy("hour").agg(
        F.sum(n).alias("_n"), F.sum(n * x).alias("_sx"), F.sum(n * x * x).alias("_sxx"),
        F.percentile(F.col("length"), F.lit(0.5), F.col("n")).alias("median"),
        F.min("length").alias("min_length"), F.max("length").alias("max_length"))
    return agg.select(
        "hour", F.col("_n").cast("bigint").alias("n"), F.col("_sx").alias("_sx"),
        F.col("median").cast("double").alias("median"),
        _sample_stddev(F.col("_n"), F.col("_sx"), F.col("_sxx")).alias("stddev"),
        "min_length", "max_length")


def median_stddev_from_histogram(histogram: DataFrame) -> DataFrame:
    return stats_from_histogram(histogram).select("hour", "median", "stddev")


def length_median_stddev_by_hour(comments: DataFrame) -> DataFrame:
    """Exact median (mean of the middle two for an even count) and sample standard deviation."""
    return median_stddev_from_histogram(length_histogram_by_hour(comments))


def comment_length_stats_by_hour(comments: DataFrame) -> DataFrame:
    """Count, exact mean, median, sample standard deviation, shortest and longest per hour."""
    stats = stats_from_histogram(length_histogram_by_hour(comments))
    return stats.select(
        "hour", "n", (F.col("_sx").cast("double") / F.col("n")).alias("avg_length"),
        "median", "stddev", "min_length", "max_length")


def avg_length_by_hour(comments: DataFrame) -> DataFrame:
    """Exact mean length and floor(sum / count) per hour."""
    return (length_rows(comments).groupBy("hour")
            .agg(F.sum("length").alias("_s"), F.count(F.lit(1)).alias("_n"))
            .select("hour", (F.col("_s") / F.col("_n")).alias("avg_length"),
                    F.expr("_s div _n").alias("avg_length_floor")))


def approx_median_length_by_hour(comments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """A length that occurs in the hour with rank within n / accuracy of the middle."""
    return (length_rows(comments).groupBy("hour")
            .agg(F.percentile_approx("length", 0.5, accuracy).cast("int").alias("approx_median")))
