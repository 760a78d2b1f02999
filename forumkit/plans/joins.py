"""Users-with-comments joins in every mode and physical layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit.operators import bucketed as bk
from forumkit.operators import joins as jo
from forumkit.operators.lookup import author_lookup
from forumkit.plans._common import comments, keyed_lines, sql_user_versions, users
from forumkit.schemas import COMMENT_COLUMNS, USER_COLUMNS
from forumkit.session import run_dir
from forumkit.sources.keyed_text import split_keyed_lines

_U = ", ".join(f"u.{c} AS u_{c}" for c in USER_COLUMNS)
_C = ", ".join(f"c.{c} AS c_{c}" for c in COMMENT_COLUMNS)
_NONNULL_COMMENTS = "(SELECT * FROM forum_comments WHERE user_id IS NOT NULL)"


def _join_sql(kind: str) -> str:
    return f"SELECT {_U}, {_C} FROM forum_users u {kind} JOIN {_NONNULL_COMMENTS} c ON u.id = c.user_id"


USER_COMMENT_JOIN_INNER_SQL = _join_sql("INNER")
USER_COMMENT_JOIN_LEFT_SQL = _join_sql("LEFT")
USER_COMMENT_JOIN_RIGHT_SQL = _join_sql("RIGHT")
USER_COMMENT_JOIN_FULL_SQL = _join_sql("FULL")
USER_COMMENT_JOIN_ANTI_SQL = _join_sql("FULL") + " WHERE u.id IS NULL OR c.user_id IS NULL"
BUCKETED_USER_COMMENT_JOIN_SQL = USER_COMMENT_JOIN_INNER_SQL

USERS_WITHOUT_COMMENTS_SQL = """
SELECT * FROM forum_users u WHERE NOT EXISTS (SELECT 1 FROM forum_comments c WHERE c.user_id = u.id)
"""

COMMENTS_WITHOUT_KNOWN_USER_SQL = """
SELECT * FROM forum_comments c WHERE c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM forum_users u WHERE u.id = c.user_id)
"""

_VERSIONS = sql_user_versions()


def _lookup_sql(kind: str) -> str:
    return (f"SELECT {_C}, {_U} FROM {_NONNULL_COMMENTS} c {kind} JOIN ({_VERSIONS}) u "
            f"ON u.id = c.user_id")


COMMENT_AUTHOR_LOOKUP_INNER_SQL = _lookup_sql("INNER")
COMMENT_AUTHOR_LOOKUP_LEFT_SQL = _lookup_sql("LEFT")

_KEYED = """
SELECT file, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM keyed_lines
"""

KEYED_MERGE_JOIN_INNER_SQL = f"""
SELECT l.value AS left_value, r.value AS right_value
FROM (SELECT * FROM ({_KEYED}) WHERE file = 'users') l
JOIN (SELECT * FROM ({_KEYED}) WHERE file = 'comments') r ON l.key = r.key
"""

KEYED_MERGE_JOIN_OUTER_SQL = KEYED_MERGE_JOIN_INNER_SQL.replace("\nJOIN", "\nFULL JOIN")

SCAN_KEYED_TEXT_SQL = _KEYED.replace("SELECT file,", "SELECT line_no, file,")


def user_comment_join(spark: SparkSession, data_dir: str, mode: str,
                      out: str | None = None, write_mode: str = "errorifexists") -> DataFrame:
    """The joined rows of ``mode`` written as a table (an existing output fails unless
    ``write_mode='overwrite'``) and read back."""
    joined = jo.user_comment_join(users(spark, data_dir), comments(spark, data_dir), mode)
    out = out or run_dir(spark, f"user_comment_join_{jo.normalize_mode(mode)}")
    joined.write.mode(write_mode).parquet(out)
    return spark.read.parquet(out)


def user_comment_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_comment_join(spark, data_dir, "inner")


def user_comment_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_comment_join(spark, data_dir, "leftouter")


def user_comment_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_comment_join(spark, data_dir, "rightouter")


def user_comment_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_comment_join(spark, data_dir, "fullouter")


def user_comment_join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_comment_join(spark, data_dir, "anti")


def users_without_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.users_without_comments(users(spark, data_dir), comments(spark, data_dir))


def comments_without_known_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.comments_without_known_user(users(spark, data_dir), comments(spark, data_dir))


def comment_author_lookup_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_lookup(spark, comments(spark, data_dir), users(spark, data_dir), False)


def comment_author_lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_lookup(spark, comments(spark, data_dir), users(spark, data_dir), True)


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_keyed_lines(keyed_lines(spark, data_dir))


def scan_keyed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir).select("line_no", "file", "key", "value")


def keyed_merge_join(spark: SparkSession, data_dir: str, how: str = "inner",
                     buckets: int | None = None, base: str | None = None) -> DataFrame:
    """Both files of the keyed export laid out as tables bucketed and sorted by key, then
    merged with no shuffle in the join."""
    base = base or run_dir(spark, "keyed_tables")
    buckets = buckets or bk.bucket_count(keyed_lines(spark, data_dir))
    keyed, tables = _keyed(spark, data_dir), []
    for file in ("users", "comments"):
        tables.append(bk.unique_table_name(f"keyed_{file}"))
        hot = bk.store_keyed_table(keyed.where(F.col("file") == file), tables[-1], f"{base}/{tables[-1]}", buckets)
    return bk.keyed_merge_join(spark, *tables, how, hot)


def keyed_merge_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_merge_join(spark, data_dir, "inner")


def keyed_merge_join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_merge_join(spark, data_dir, "full")


def bucketed_user_comment_join(spark: SparkSession, data_dir: str, buckets: int | None = None,
                               base: str | None = None) -> DataFrame:
    """Users bucketed by id and comments by user_id, same bucket count, then joined with no
    shuffle; the rows equal the inner join's.  Authors who alone outweigh a bucket (the
    moderation bot) are joined against a replicated copy of their user rows instead."""
    base = base or run_dir(spark, "bucketed_user_comment")
    buckets = buckets or bk.bucket_count(comments(spark, data_dir))
    u_name, c_name = bk.unique_table_name("users_by_id"), bk.unique_table_name("comments_by_user")
    bk.write_bucketed(jo.prefixed(users(spark, data_dir), "u_"), u_name, f"{base}/{u_name}",
                      "u_id", buckets)
    c = comments(spark, data_dir).where(F.col("user_id").isNotNull())
    c = jo.prefixed(c, "c_")
    hot = bk.hot_keys(c, "c_user_id", buckets)
    bk.write_bucketed(c, c_name, f"{base}/{c_name}", "c_user_id", buckets, hot=hot)
    joined = bk.bucketed_join(spark.table(u_name), spark.table(c_name), "u_id", "c_user_id",
                              "inner", hot)
    return joined.select(*["u_" + x for x in USER_COLUMNS], *["c_" + x for x in COMMENT_COLUMNS])
