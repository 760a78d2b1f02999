"""Jobs over the users export: versions, typing, location and state counts, reputation
reports, last-access years, global order and year buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from forumkit.functions import (CORRECTED_STATE_CODES, HISTORICAL_STATE_CODES, state_label,
                                strict_int)
from forumkit.operators import ordering as order_ops
from forumkit.operators import users as uo
from forumkit.operators.activity import activity_subtotals, user_activity
from forumkit.operators.names import similar_names
from forumkit.plans._common import (comments, sql_instant, sql_int, sql_user_versions, stored,
                                    users, write_table)
from forumkit.session import run_dir
from forumkit.sinks import text as text_sink
from forumkit.sinks.text import read_lines

_CODES_SQL = ", ".join(f"'{c}'" for c in HISTORICAL_STATE_CODES)
_CORRECTED_SQL = ", ".join(f"'{c}'" for c in CORRECTED_STATE_CODES)


# Unicode White_Space characters as an RE2 class.
_SQL_WHITE_SPACE = ("[\\x{9}-\\x{d}\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
                    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")

# Users that one task sorts and writes in the year-bucket layout.
ROWS_PER_PARTITION = 1_000_000


def _sql_state(col: str, codes_sql: str) -> str:
    # First upper-cased token equal to a code; tokens are split at single white-space characters.
    return (f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'NullOrEmpty' ELSE coalesce("
            f"list_filter(string_split_regex(upper({col}), '{_SQL_WHITE_SPACE}'), lambda t: t IN ({codes_sql}))[1], "
            f"'Unknown') END")


USERS_PER_LOCATION_SQL = """
SELECT location, count(*) AS user_count FROM forum_users
WHERE location IS NOT NULL AND location <> '' GROUP BY location
"""

USERS_PER_STATE_SQL = f"""
SELECT {_sql_state('location', _CODES_SQL)} AS state, count(*) AS user_count
FROM forum_users GROUP BY 1
"""

STATE_COUNTERS_OBSERVED_SQL = USERS_PER_STATE_SQL

USERS_PER_STATE_CORRECTED_CODES_SQL = f"""
SELECT {_sql_state('location', _CORRECTED_SQL)} AS state, count(*) AS user_count
FROM forum_users GROUP BY 1
"""

TOP_TEN_REPUTATIONS_SQL = f"""
SELECT reputation FROM (SELECT DISTINCT {sql_int('reputation')} AS reputation FROM forum_users)
WHERE reputation IS NOT NULL ORDER BY reputation DESC LIMIT 10
"""

TOP_REPUTATION_USERS_SQL = f"""
WITH per_user AS (SELECT id, max({sql_int('reputation')}) AS reputation FROM forum_users GROUP BY id),
ranked AS (SELECT id, reputation, CAST(dense_rank() OVER (ORDER BY reputation DESC) AS INTEGER) AS value_rank
           FROM per_user WHERE reputation IS NOT NULL)
SELECT * FROM ranked WHERE value_rank <= 10
"""

LATEST_USER_VERSIONS_SQL = sql_user_versions()

ACCESS_YEAR_USER_COUNTS_SQL = f"""
SELECT CAST(year({sql_instant('last_access_date')}) AS INTEGER) AS year, count(*) AS user_count
FROM ({LATEST_USER_VERSIONS_SQL}) WHERE {sql_instant('last_access_date')} IS NOT NULL GROUP BY 1
"""

TYPED_USERS_SQL = f"""
SELECT id, {sql_int('reputation')} AS reputation, {sql_instant('creation_date')} AS creation_date,
       display_name, {sql_instant('last_access_date')} AS last_access_date, website_url, location,
       about_me, views, up_votes, down_votes, account_id FROM forum_users
"""

INGEST_USERS_SQL = TYPED_USERS_SQL.replace("FROM forum_users", f"FROM ({LATEST_USER_VERSIONS_SQL})")

USERS_SORTED_BY_LAST_ACCESS_SQL = """
SELECT * FROM forum_users WHERE last_access_date IS NOT NULL ORDER BY last_access_date, id
"""

USERS_BY_ACCESS_YEAR_BUCKETS_SQL = f"""
SELECT DISTINCT *, CAST(year({sql_instant('last_access_date')}) % 4 AS INTEGER) AS bucket
FROM forum_users WHERE {sql_instant('last_access_date')} IS NOT NULL
"""

WRITE_DELIMITED_TEXT_SQL = f"""
SELECT location || chr(9) || CAST(user_count AS VARCHAR) AS line FROM ({USERS_PER_LOCATION_SQL})
"""

_ACTIVITY = f"""
SELECT user_id, min({sql_instant('creation_date')}) AS first_comment,
       max({sql_instant('creation_date')}) AS last_comment, count(*) AS comment_count
FROM forum_comments WHERE user_id IS NOT NULL AND {sql_instant('creation_date')} IS NOT NULL
GROUP BY user_id
"""

USER_PROFILE_ACTIVITY_SQL = f"""
SELECT v.id AS user_id, {sql_int('v.reputation')} AS reputation, v.location,
       {_sql_state('v.location', _CODES_SQL)} AS state, a.first_comment, a.last_comment,
       coalesce(a.comment_count, 0) AS comment_count
FROM ({LATEST_USER_VERSIONS_SQL}) v LEFT JOIN ({_ACTIVITY}) a ON a.user_id = v.id
"""


def latest_user_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The current users table (one version per id), written; a rerun replaces it."""
    return stored(spark, uo.latest_user_versions(users(spark, data_dir)), "current_users", path=out)


def typed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return uo.typed_users(users(spark, data_dir))


def ingest_users(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current users with typed values, written; conversion failures are counted during the
    same pass and written to ``<out>/conversion_failures``."""
    out = out or run_dir(spark, "ingest_users")
    versions = uo.latest_user_versions(users(spark, data_dir))
    failures = Observation("conversion_failures")
    typed = uo.typed_users(versions.observe(failures, *uo.conversion_failures(versions)))
    write_table(typed, f"{out}/users")
    counts = failures.get
    spark.createDataFrame([(k, int(v)) for k, v in sorted(counts.items())],
                          "value string, failures bigint") \
        .write.mode("overwrite").parquet(f"{out}/conversion_failures")
    return spark.read.parquet(f"{out}/users")


def users_per_location(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Counts per exact location, also written as tab-separated text (rerun replaces). The result
    comes from a stored table, as a location may hold tabs and line breaks."""
    counts = stored(spark, uo.users_per_location(users(spark, data_dir)), "location_counts")
    text_sink.write_delimited_text(counts, out or run_dir(spark, "users_per_location"), mode="overwrite")
    return counts


def write_delimited_text(spark: SparkSession, data_dir: str, out: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Location counts as tab-separated text lines; an existing folder fails unless
    ``mode='overwrite'``."""
    out = out or run_dir(spark, "location_counts_text")
    text_sink.write_delimited_text(uo.users_per_location(users(spark, data_dir)), out, mode=mode)
    return read_lines(spark, out)


def users_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return uo.users_per_state(users(spark, data_dir))


def users_per_state_corrected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return uo.users_per_state(users(spark, data_dir), CORRECTED_STATE_CODES)


def state_counters_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """State counts gathered as metrics of one pass over users; zero counts omitted."""
    observed, observation = uo.observe_state_counters(users(spark, data_dir))
    observed.write.format("noop").mode("overwrite").save()
    metrics = observation.get
    rows = [(label, int(n)) for label, n in metrics.items() if n]
    return spark.createDataFrame(rows, "state string, user_count bigint")


def top_ten_reputations(spark: SparkSession, data_dir: str) -> DataFrame:
    return uo.top_k_reputations(users(spark, data_dir), 10)


def top_reputation_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return uo.top_reputation_users(users(spark, data_dir), 10)


def access_year_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return uo.access_year_user_counts(users(spark, data_dir))


def users_sorted_by_last_access(spark: SparkSession, data_dir: str, out: str | None = None,
                                files: int = 10) -> DataFrame:
    """Ten Parquet files whose concatenation in name order is the global order; read back in
    that order."""
    out = out or run_dir(spark, "users_by_last_access")
    order_ops.range_sorted(users(spark, data_dir), files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).orderBy("last_access_date", "id")


def users_by_access_year_buckets(spark: SparkSession, data_dir: str, out: str | None = None,
                                 buckets: int = 4, partitions: int | None = None) -> DataFrame:
    """De-duplicated users in folders ``bucket=N`` by last-access year mod 4, rows sorted by
    id then the other columns within each bucket."""
    out = out or run_dir(spark, "users_by_year_bucket")
    partitions = partitions or max(8, users(spark, data_dir).count() // ROWS_PER_PARTITION)
    laid_out = order_ops.bucket_layout(order_ops.year_buckets(users(spark, data_dir), buckets),
                                       partitions)
    laid_out.write.mode("overwrite").partitionBy("bucket").parquet(out)
    df = spark.read.parquet(out)
    cols = [c for c in df.columns if c != "bucket"] + ["bucket"]
    return df.select(*cols).orderBy("bucket", *[c for c in cols if c != "bucket"])


def user_profile_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user id: reputation, location, state label and comment activity.

    Both sides hold one row per user id (versions; activity aggregated before the join), so
    the join moves each user once and no author is hot.
    """
    versions = uo.latest_user_versions(users(spark, data_dir))
    activity = user_activity(comments(spark, data_dir))
    joined = versions.join(activity, versions["id"] == activity["user_id"], "left")
    return joined.select(
        versions["id"].alias("user_id"), strict_int(versions["reputation"]).alias("reputation"),
        versions["location"], state_label(versions["location"]).alias("state"),
        F.col("min_date").alias("first_comment"), F.col("max_date").alias("last_comment"),
        F.coalesce(F.col("comment_count"), F.lit(0).cast("bigint")).alias("comment_count"))


COMMENTS_PER_STATE_SQL = f"""
SELECT {_sql_state('v.location', _CODES_SQL)} AS state, count(*) AS comment_count
FROM forum_comments c JOIN ({LATEST_USER_VERSIONS_SQL}) v ON v.id = c.user_id GROUP BY 1
"""

COMMENTS_PER_LOCATION_SQL = f"""
SELECT v.location, count(*) AS comment_count
FROM forum_comments c JOIN ({LATEST_USER_VERSIONS_SQL}) v ON v.id = c.user_id
WHERE v.location IS NOT NULL AND v.location <> '' GROUP BY 1
"""


def _comments_by_author_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """``location, n`` per author: comments are counted per user id before the join, so the
    join sees one row per author however many comments a hot author wrote."""
    per_user = uo.comments_per_user(comments(spark, data_dir))
    versions = uo.latest_user_versions(users(spark, data_dir)).select("id", "location")
    return per_user.join(versions, per_user["user_id"] == versions["id"]).select("location", "n")


def comments_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per state label of their author's current location."""
    return (_comments_by_author_location(spark, data_dir)
            .groupBy(state_label("location").alias("state"))
            .agg(F.sum("n").cast("bigint").alias("comment_count")))


def comments_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per exact location text of their author's current version."""
    return (_comments_by_author_location(spark, data_dir)
            .where(F.col("location").isNotNull() & (F.col("location") != ""))
            .groupBy("location").agg(F.sum("n").cast("bigint").alias("comment_count")))


COMMENT_ACTIVITY_SUBTOTALS_SQL = f"""
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, state, count(*) AS comment_count,
       count(DISTINCT user_id) AS commenter_count
FROM (SELECT c.user_id, {sql_instant('c.creation_date')} AS day, {_sql_state('v.location', _CODES_SQL)} AS state
      FROM forum_comments c JOIN ({LATEST_USER_VERSIONS_SQL}) v ON v.id = c.user_id)
WHERE day IS NOT NULL GROUP BY CUBE (year(day), month(day), state) HAVING count(*) > 0
"""


def comment_activity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and distinct commenters by year, month and state of the author, with all subtotals."""
    return activity_subtotals(comments(spark, data_dir), uo.latest_user_versions(users(spark, data_dir)))


def similar_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names that differ by a single typing error, to find double accounts and impostors."""
    return similar_names(users(spark, data_dir))
