"""Helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumkit.session import run_dir
from forumkit.sources.tables import read_table


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_users")


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments")


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_dump_lines")


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_lines")


def hot_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hot_words")


def votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_votes")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def stored(spark: SparkSession, df: DataFrame, job: str, mode: str = "overwrite",
           path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (under a fresh run folder unless ``path`` is given) and
    return the table read back."""
    path = path or run_dir(spark, job)
    write_table(df, path, mode)
    return spark.read.parquet(path)


# SQL fragments shared by the SQL statements of the jobs (DuckDB dialect).
def sql_instant(col: str) -> str:
    """A dump date as a timestamp, or NULL unless the text is a valid dump date."""
    return (f"CASE WHEN regexp_full_match({col}, "
            r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') "
            f"AND substr({col}, 12, 2) < '24' THEN try_cast({col} AS TIMESTAMP) END")


def sql_int(col: str, type_name: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN try_cast({col} AS {type_name}) END"


def sql_utf16_length(col: str) -> str:
    return f"(length({col}) + length(regexp_replace({col}, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')))"


def sql_user_versions(source: str = "forum_users") -> str:
    """One row per id: the greatest by valid last access, views, then the other columns."""
    cols = ("reputation, creation_date, display_name, last_access_date, website_url, location, "
            "about_me, up_votes, down_votes, account_id")
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols.split(", "))
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
            f"{sql_instant('last_access_date')} DESC NULLS LAST, views DESC NULLS LAST, {order}) "
            f"AS _rn FROM {source}) WHERE _rn = 1")
