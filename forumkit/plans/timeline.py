"""Jobs that look back in the time lines of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumkit.operators import timeline as tl
from forumkit.operators.posts import typed_posts
from forumkit.plans._common import comments, post_lines, sql_instant, stored, users
from forumkit.plans.discussions import POSTS_SQL
from forumkit.sinks.snapshots import SnapshotTable

_STATES = f"""
SELECT * FROM (SELECT id AS user_id, {sql_instant('last_access_date')} AS seen, views, display_name, reputation,
                      location, website_url, about_me FROM forum_users) WHERE seen IS NOT NULL
"""
_GREATEST = "views DESC NULLS LAST, display_name DESC NULLS LAST, reputation DESC NULLS LAST, location DESC NULLS LAST"

COMMENTS_WITH_PROFILE_AT_TIME_SQL = f"""
WITH s AS ({_STATES}),
     c AS (SELECT DISTINCT id, user_id, {sql_instant('creation_date')} AS seen FROM forum_comments)
SELECT c.id AS comment_id, c.user_id, c.seen AS creation_date, s.seen AS profile_date, display_name, reputation, location
FROM c LEFT JOIN s ON s.user_id = c.user_id AND s.seen <= c.seen
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY s.seen DESC NULLS LAST, {_GREATEST}) = 1
"""

USER_VISITS_SQL = f"""
WITH a AS (
  SELECT user_id, {sql_instant('creation_date')} AS seen, 1 AS comment, 0 AS post
  FROM (SELECT DISTINCT * FROM forum_comments) WHERE user_id IS NOT NULL
  UNION ALL SELECT owner_user_id, creation_date, 0, 1 FROM ({POSTS_SQL}) WHERE owner_user_id IS NOT NULL),
b AS (SELECT *, coalesce(seen - lag(seen) OVER (PARTITION BY user_id ORDER BY seen) >= INTERVAL 30 MINUTE, true) AS begins
      FROM a WHERE seen IS NOT NULL),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY seen, begins DESC ROWS UNBOUNDED PRECEDING) AS visit FROM b)
SELECT user_id, min(seen) AS visit_start, max(seen) AS visit_end, CAST(sum(comment) AS BIGINT) AS comments,
       CAST(sum(post) AS BIGINT) AS posts
FROM v GROUP BY user_id, visit
"""

USER_PROFILE_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM ({_STATES}) QUALIFY row_number() OVER (
             PARTITION BY user_id, seen ORDER BY {_GREATEST}, website_url DESC NULLS LAST, about_me DESC NULLS LAST) = 1),
     t AS (SELECT *, row(display_name, reputation, location, website_url, about_me) AS state FROM s),
     c AS (SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS begins
           FROM t WINDOW w AS (PARTITION BY user_id ORDER BY seen))
SELECT user_id, seen AS valid_from, lead(seen) OVER (PARTITION BY user_id ORDER BY seen) AS valid_to, display_name, reputation,
       location, website_url, about_me
FROM c WHERE begins
"""


def comments_with_profile_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment with its author's profile as it was when the comment was written."""
    return tl.comments_with_profile(comments(spark, data_dir), users(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, ended by half an hour without a comment or post."""
    posts = typed_posts(post_lines(spark, data_dir))
    return tl.user_visits(tl.comment_actions(comments(spark, data_dir)).unionByName(tl.post_actions(posts)))


def user_profile_history(spark: SparkSession, batches: list[DataFrame], path: str) -> DataFrame:
    """Merge batches of profile rows into the states stored at ``path``; the history of all profiles so far,
    kept beside them as ``<path>/history``."""
    table = SnapshotTable(spark, f"{path}/states")
    for batch in batches:
        tl.upsert_profile_states(spark, table, batch)
    return stored(spark, tl.profile_history(table.read()), "history", path=f"{path}/history")
