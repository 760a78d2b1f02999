"""The per-user activity text report, read back for sorting by comment count."""

from pyspark.sql import DataFrame, SparkSession, functions as F


def parse_activity_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``raw, comment_count`` for each line whose last space-separated token is decimal digits;
    other lines are skipped."""
    token = F.substring_index(F.col(line_col), " ", -1)
    return (lines.where(token.rlike(r"^[0-9]+\z"))
            .select(F.col(line_col).alias("raw"), token.try_cast("bigint").alias("comment_count"))
            .where(F.col("comment_count").isNotNull()))


def read_activity_report(spark: SparkSession, paths) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")
    return parse_activity_report(lines)


def sort_report_by_count(report: DataFrame) -> DataFrame:
    """Report lines by comment count ascending (the busiest user last), ties by line text."""
    return report.orderBy("comment_count", "raw")
