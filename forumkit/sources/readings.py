"""Temperature readings as headerless CSV lines ``YYYY,MM,DD,temperature``."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit.functions import strict_int

READING_COLUMNS = ["year", "month", "day", "temperature"]


def valid_reading(line_col: str = "line"):
    parts = F.split(F.col(line_col), ",", -1)
    return (F.size(parts) == 4) & strict_int(F.get(parts, 3)).isNotNull()


def parse_reading_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid reading lines as ``*other columns, year, month, day, temperature``.

    A line is valid when it has exactly four comma-separated fields and the fourth is a 32-bit
    integer; the header, empty lines, missing fields, '12.5' and 'NA' are skipped.  Year, month
    and day stay text as written.
    """
    parts = F.split(F.col(line_col), ",", -1)
    rest = [c for c in lines.columns if c != line_col]
    return (lines.where(valid_reading(line_col))
            .select(*rest, F.get(parts, 0).alias("year"), F.get(parts, 1).alias("month"),
                    F.get(parts, 2).alias("day"),
                    strict_int(F.get(parts, 3)).alias("temperature")))


def read_reading_csv(spark: SparkSession, paths) -> DataFrame:
    """Read reading CSV files, skipping malformed lines. A line ends at LF, CR LF or CR."""
    return parse_reading_lines(spark.read.text(paths).withColumnRenamed("value", "line"))
