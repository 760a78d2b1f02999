"""Text sinks.  Every writer takes a save ``mode``; the default fails on an existing folder,
so replacing earlier output is an explicit choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``line`` per row: the columns as text joined by ``sep``; null is an empty field, so
    fields never shift.  Values are written as they are, without quoting."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                line_col: str = "line", compression: str | None = None) -> None:
    writer = lines.select(line_col).write.mode(mode).option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_delimited_text(df: DataFrame, path: str, sep: str = "\t",
                         mode: str = "errorifexists") -> None:
    """Tab-separated part files, one line per row."""
    write_lines(delimited_lines(df, sep), path, mode)


def write_raw_records(df: DataFrame, path: str, raw_col: str = "line",
                      mode: str = "errorifexists") -> None:
    """Selected export lines written unchanged, so the output is valid input again."""
    write_lines(df.select(F.col(raw_col).alias("line")), path, mode)


def write_activity_report(activity: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The per-user activity report as text: ``id<TAB>MinDate: ..<TAB>MaxDate: ..<TAB>CommentCounts: n``."""
    from forumkit.operators.activity import activity_report_lines
    write_lines(activity_report_lines(activity), path, mode)


def read_lines(spark, path: str):
    """Lines written by ``write_lines``, split only at '\\n' so carriage returns survive."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
