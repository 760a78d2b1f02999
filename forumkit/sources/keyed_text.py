"""Key-value text exports: ``key<TAB>value`` lines."""

from pyspark.sql import DataFrame, SparkSession, functions as F


def split_keyed_lines(lines: DataFrame, line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Split each line at its first separator into ``key`` and ``value`` (further separators
    stay in the value).  A line without one gives the whole line as key and '' as value.
    Nothing is trimmed."""
    parts = F.split(F.col(line_col), F.lit(_quote(sep)), 2)
    rest = [c for c in lines.columns if c != line_col]
    return lines.select(*rest, F.get(parts, 0).alias("key"),
                        F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))


def read_keyed_text(spark: SparkSession, paths, sep: str = "\t") -> DataFrame:
    """Read key-value text files into ``key, value``. A line ends at LF, CR LF or CR."""
    return split_keyed_lines(spark.read.text(paths).withColumnRenamed("value", "line"), "line", sep)


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
