"""Jobs over the comments export: activity, lengths, distinct commenters, typing and ingest."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit.operators import activity as act
from forumkit.operators import comments as com
from forumkit.operators import lengths as ln
from forumkit.operators import summaries
from forumkit.plans._common import (comments, sql_instant, sql_utf16_length, stored,
                                    write_table)
from forumkit.session import run_dir
from forumkit.sinks.snapshots import AppendTable
from forumkit.sinks.text import read_lines, write_lines

_VALID = f"user_id IS NOT NULL AND {sql_instant('creation_date')} IS NOT NULL"

COMMENT_ACTIVITY_SQL = f"""
SELECT user_id, min({sql_instant('creation_date')}) AS min_date,
       max({sql_instant('creation_date')}) AS max_date, count(*) AS comment_count
FROM forum_comments WHERE {_VALID} GROUP BY user_id
"""

USERS_BY_COMMENT_COUNT_SQL = COMMENT_ACTIVITY_SQL + " ORDER BY comment_count, user_id"

ACTIVITY_REPORT_LINES_SQL = f"""
SELECT CAST(user_id AS VARCHAR) || chr(9) || 'MinDate: ' || strftime(min_date, '%a %b %d %H:%M:%S UTC %Y')
       || chr(9) || 'MaxDate: ' || strftime(max_date, '%a %b %d %H:%M:%S UTC %Y')
       || chr(9) || 'CommentCounts: ' || CAST(comment_count AS VARCHAR) AS line
FROM ({COMMENT_ACTIVITY_SQL})
"""

TOP_COMMENTERS_SQL = f"""
SELECT user_id, comment_count, count_rank FROM (
  SELECT user_id, comment_count, CAST(rank() OVER (ORDER BY comment_count DESC) AS INTEGER) AS count_rank
  FROM ({COMMENT_ACTIVITY_SQL})) WHERE count_rank <= 10
"""

_LENGTH_ROWS = f"""
SELECT CAST(hour({sql_instant('creation_date')}) AS INTEGER) AS hour,
       CAST({sql_utf16_length('text')} AS INTEGER) AS length
FROM forum_comments WHERE text IS NOT NULL AND {sql_instant('creation_date')} IS NOT NULL
"""

AVG_COMMENT_LENGTH_BY_HOUR_SQL = f"""
SELECT hour, avg(length) AS avg_length, CAST(floor(sum(length) / count(*)) AS BIGINT) AS avg_length_floor
FROM ({_LENGTH_ROWS}) GROUP BY hour
"""

LENGTH_MEDIAN_STDDEV_BY_HOUR_SQL = f"""
SELECT hour, CAST(median(length) AS DOUBLE) AS median, stddev_samp(length) AS stddev
FROM ({_LENGTH_ROWS}) GROUP BY hour
"""

MEDIAN_STDDEV_FROM_HISTOGRAM_SQL = LENGTH_MEDIAN_STDDEV_BY_HOUR_SQL

LENGTH_HISTOGRAM_BY_HOUR_SQL = f"""
SELECT hour, length, count(*) AS n FROM ({_LENGTH_ROWS}) GROUP BY hour, length
"""

COMMENT_LENGTH_STATS_BY_HOUR_SQL = f"""
SELECT hour, count(*) AS n, avg(length) AS avg_length, CAST(median(length) AS DOUBLE) AS median,
       stddev_samp(length) AS stddev, min(length) AS min_length, max(length) AS max_length
FROM ({_LENGTH_ROWS}) GROUP BY hour
"""

DISTINCT_COMMENTERS_SQL = """
SELECT DISTINCT user_id FROM forum_comments WHERE user_id IS NOT NULL
"""

TYPED_COMMENTS_SQL = f"""
SELECT id, post_id, score, text, {sql_instant('creation_date')} AS creation_date, user_id,
       user_display_name FROM forum_comments
"""

VALID_COMMENT_ROWS_SQL = TYPED_COMMENTS_SQL + f" WHERE {_VALID}"

COMMENT_DEDUP_SQL = "SELECT DISTINCT * FROM forum_comments"

INGEST_COMMENTS_SQL = f"SELECT DISTINCT * FROM ({TYPED_COMMENTS_SQL}) WHERE creation_date IS NOT NULL"


def comment_activity(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-user first and last comment instant and count, stored as a table (rerun replaces)."""
    return stored(spark, act.user_activity(comments(spark, data_dir)), "comment_activity", path=out)


def users_by_comment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate then sort as one plan: every commenting user by comment count ascending."""
    return act.sort_by_comment_count(act.user_activity(comments(spark, data_dir)))


def activity_report_lines(spark: SparkSession, data_dir: str, out: str | None = None,
                          mode: str = "overwrite") -> DataFrame:
    """The activity report written as text files, one line per user, read back."""
    out = out or run_dir(spark, "activity_report")
    write_lines(act.activity_report_lines(act.user_activity(comments(spark, data_dir))), out, mode)
    return read_lines(spark, out)


def top_commenters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return act.top_commenters(act.user_activity(comments(spark, data_dir)), k)


def avg_comment_length_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.avg_length_by_hour(comments(spark, data_dir))


def length_median_stddev_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.length_median_stddev_by_hour(comments(spark, data_dir))


def length_histogram_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.length_histogram_by_hour(comments(spark, data_dir))


def median_stddev_from_histogram(spark: SparkSession, data_dir: str,
                                 histogram_path: str | None = None) -> DataFrame:
    """Statistics from a stored histogram table: the histogram is written first and the
    statistics read only it."""
    histogram = stored(spark, ln.length_histogram_by_hour(comments(spark, data_dir)),
                       "length_histogram", path=histogram_path)
    return ln.median_stddev_from_histogram(histogram)


def comment_length_stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.comment_length_stats_by_hour(comments(spark, data_dir))


def approx_median_length_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.approx_median_length_by_hour(comments(spark, data_dir))


def distinct_commenters(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The id list, written as a table (rerun replaces) and read back."""
    ids = comments(spark, data_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return stored(spark, ids, "distinct_commenters", path=out)


def approx_distinct_commenters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    return comments(spark, data_dir).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_commenters"))


def typed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.typed_comments(comments(spark, data_dir))


def valid_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return com.valid_comment_rows(comments(spark, data_dir))


def comment_dedup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per comment id, written as the clean comments table (rerun replaces)."""
    return stored(spark, com.dedup_comments(comments(spark, data_dir)), "comment_dedup", path=out)


def ingest_comments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed, de-duplicated comments; rows with unusable dates go to ``<out>/quarantine``."""
    out = out or run_dir(spark, "ingest_comments")
    # Copies of a comment agree on their date, so each part is de-duplicated on its own and
    # the two writes together shuffle every row once.
    clean, quarantine = com.split_by_date_validity(comments(spark, data_dir))
    clean, quarantine = com.dedup_comments(clean), com.dedup_comments(quarantine)
    write_table(quarantine, f"{out}/quarantine")
    write_table(clean, f"{out}/comments")
    return spark.read.parquet(f"{out}/comments")


MONTHLY_ACTIVE_COMMENTERS_SQL = f"""
SELECT CAST(date_trunc('month', {sql_instant('creation_date')}) AS DATE) AS month,
       count(DISTINCT user_id) AS active_users
FROM forum_comments WHERE {_VALID} GROUP BY 1
"""


def monthly_active_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commenting users per calendar month, for growth reports."""
    return act.monthly_active_commenters(comments(spark, data_dir))


COMMENTER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {sql_instant('creation_date')}) AS DATE) AS month
           FROM forum_comments WHERE {_VALID}),
     c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m),
     s AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM c JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who began in each month still comment later."""
    return act.commenter_retention(comments(spark, data_dir))


def anonymized_comments(spark: SparkSession, data_dir: str, secret: str | None = None,
                        out: str | None = None) -> DataFrame:
    """A copy of the comments to share, written to ``out``. Without a ``secret`` every run draws its
    own, so its pseudonyms match no other copy's."""
    shared = com.anonymized_comments(comments(spark, data_dir), secret or secrets.token_hex(32))
    return stored(spark, shared, "anonymized_comments", path=out)


ROLLING_ACTIVE_COMMENTERS_SQL = f"""
WITH c AS (SELECT DISTINCT user_id, CAST({sql_instant('creation_date')} AS DATE) AS day FROM forum_comments WHERE {_VALID})
SELECT d.day, count(DISTINCT user_id) AS active_commenters
FROM (SELECT DISTINCT day FROM c) d JOIN c ON c.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""


def rolling_active_commenters(spark: SparkSession, data_dir: str, days: int = 30, path: str | None = None) -> DataFrame:
    """About how many users commented in the 30 days up to each day, from the daily summaries stored at ``path``,
    to which these comments are added."""
    table = AppendTable(spark, path or run_dir(spark, "daily_commenters"))
    summaries.add_summaries(spark, table, comments(spark, data_dir))
    return summaries.rolling_active(table.read(), days)
