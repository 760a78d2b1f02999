"""What held before a moment: profiles at the time of a comment, visits, and the history of profiles.

All three look back in a user's time line. One user may hold a large part of all rows, so time lines are
cut into hours. Each hour is searched by itself, and a small table says what the hours before it left.
Visits need no such table: their actions are first added up to one row per user and half hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from forumkit.functions import dump_instant
from forumkit.operators.discussions import current_posts
from forumkit.operators.upserts import upsert
from forumkit.sinks.snapshots import SnapshotTable

PROFILE = ("display_name", "reputation", "location")
STATE = (*PROFILE, "website_url", "about_me")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def last_before(rows: DataFrame, value: Column, out: str, order: tuple[str, ...] = ("at",), cut_hours: bool = True) -> DataFrame:
    """``rows`` with ``out``: the latest value that isn't null in the user's rows before, by ``order``.

    ``rows`` has ``user_id`` and ``at``, neither null; ``order`` begins with ``at``. Without ``cut_hours`` a
    user's rows are searched in one piece, for rows that are few in any hour.
    """
    earlier = (Window.unboundedPreceding, -1)
    if not cut_hours:
        line = Window.partitionBy("user_id").orderBy(*order).rowsBetween(*earlier)
        return rows.withColumn(out, F.last(value, ignorenulls=True).over(line))
    cut = rows.withColumn("_value", value).withColumn("_hour", F.timestamp_diff("HOUR", _epoch(), F.col("at")))
    left = F.last("_left", ignorenulls=True).over(Window.partitionBy("user_id").orderBy("_hour").rowsBetween(*earlier))
    known = F.when(F.col("_value").isNotNull(), F.struct(*order, F.col("_value").alias("value")))
    hours = (cut.groupBy("user_id", "_hour").agg(F.max_by("_value", F.when(known.isNotNull(), F.struct(*order))).alias("_left"))
             .select("user_id", "_hour", left.alias("_before")))
    inside = Window.partitionBy("user_id", "_hour").orderBy(*order).rowsBetween(*earlier)
    return (cut.withColumn("_inside", F.last("_value", ignorenulls=True).over(inside)).join(hours, ["user_id", "_hour"])
            .withColumn(out, F.coalesce("_inside", "_before")).drop("_value", "_hour", "_inside", "_before"))


def profile_states(users: DataFrame, *columns: str) -> DataFrame:
    """A user's profile at each instant it was seen: ``user_id, at, views, state``. Of several rows of one
    instant, the one with the most views counts, then the one with the greatest state."""
    seen = users.select(F.col("id").alias("user_id"), dump_instant("last_access_date").alias("at"), "views",
                        F.struct(*columns).alias("state"))
    return (seen.where(F.col("user_id").isNotNull() & F.col("at").isNotNull()).groupBy("user_id", "at")
            .agg(F.max(F.struct("views", "state")).alias("_best")).select("user_id", "at", "_best.*"))


def comments_with_profile(comments: DataFrame, users: DataFrame) -> DataFrame:
    """One row per comment with its author's profile as last seen when it was written.

    Comments without author or valid date, and those older than every state, have no profile.
    """
    written = comments.select("id", "user_id", dump_instant("creation_date").alias("at")).distinct()
    states = profile_states(users, *PROFILE).select(
        "user_id", "at", F.lit(None).cast("bigint").alias("id"), F.struct("at", "state.*").alias("profile"))
    placed = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    nothing = F.lit(None).cast(states.schema["profile"].dataType)
    # A state has no comment id, so it comes before the comments of its instant.
    line = written.where(placed).withColumn("profile", nothing).unionByName(states)
    found = last_before(line, F.col("profile"), "held", ("at", "id")).where(F.col("id").isNotNull())
    return (found.select("id", "user_id", "at", "held")
            .unionByName(written.where(~placed).withColumn("held", nothing))
            .select(F.col("id").alias("comment_id"), "user_id", F.col("at").alias("creation_date"),
                    F.col("held.at").alias("profile_date"), *[F.col(f"held.{c}") for c in PROFILE]))


def comment_actions(comments: DataFrame) -> DataFrame:
    """``user_id, at, comments, posts``: when each comment was written, each id once."""
    written = comments.where(F.col("user_id").isNotNull()).select("id", "user_id", dump_instant("creation_date").alias("at"))
    return written.where(F.col("at").isNotNull()).distinct().select(
        "user_id", "at", F.lit(1).alias("comments"), F.lit(0).alias("posts"))


def post_actions(posts: DataFrame) -> DataFrame:
    """``user_id, at, comments, posts``: when each post was written, by the last row of each id."""
    return (current_posts(posts, "owner_user_id", "creation_date")
            .select(F.col("owner_user_id").alias("user_id"), F.col("creation_date").alias("at"),
                    F.lit(0).alias("comments"), F.lit(1).alias("posts"))
            .where(F.col("user_id").isNotNull() & F.col("at").isNotNull()))


def user_visits(actions: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Visits of each user, ended by silence: ``user_id, visit_start, visit_end, comments, posts``.

    Time is cut into slots as long as the silence. A user's actions in one slot always belong to one visit, so
    they are added up first, and even the busiest user has only one row a slot. A visit is named by its start,
    the last slot so far that began after silence.
    """
    silence = max(silence_minutes * 60_000_000, 1)
    since = F.timestamp_diff("MICROSECOND", _epoch(), F.col("at"))
    slots = (actions.where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
             .groupBy("user_id", (since - F.pmod(since, F.lit(silence))).alias("_slot"))
             .agg(F.min("at").alias("at"), F.max("at").alias("until"), F.sum("comments").alias("comments"),
                  F.sum("posts").alias("posts")))
    gap = F.timestamp_diff("MICROSECOND", F.col("previous"), F.col("at"))
    begins = F.col("previous").isNull() | (gap >= silence)
    starts = last_before(slots, F.col("until"), "previous", cut_hours=False).withColumn("start", F.when(begins, F.col("at")))
    named = last_before(starts, F.col("start"), "earlier", cut_hours=False).withColumn("visit_start", F.coalesce("start", "earlier"))
    return named.groupBy("user_id", "visit_start").agg(
        F.max("until").alias("visit_end"), F.sum("comments").alias("comments"), F.sum("posts").alias("posts")).select(
        "user_id", "visit_start", "visit_end", "comments", "posts")


def merge_states(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per user and instant the winning state of both tables."""
    both = stored.unionByName(batch).groupBy("user_id", "at").agg(F.max(F.struct("views", "state")).alias("_best"))
    return both.select("user_id", "at", "_best.*")


def upsert_profile_states(spark: SparkSession, table: SnapshotTable, users: DataFrame, batch_id: str | None = None) -> int:
    """Merge a batch of profile rows, however late, into the stored states; a batch merged before changes nothing.

    Every instant is kept, also those that repeat a state: an older state that arrives later may part them.
    """
    return upsert(spark, table, profile_states(users, *STATE), merge_states, batch_id=batch_id)


def profile_history(states: DataFrame) -> DataFrame:
    """Periods in which each user's state held: ``user_id, valid_from, valid_to`` and the state. The last
    period has no end."""
    changed = last_before(states, F.col("state"), "before").where(~F.col("state").eqNullSafe(F.col("before")))
    # Looking back from the end of time gives each period the start of the next.
    backwards = changed.select("user_id", F.col("at").alias("valid_from"), "state", (_epoch() - (F.col("at") - _epoch())).alias("at"))
    return last_before(backwards, F.col("valid_from"), "valid_to").select(
        "user_id", "valid_from", "valid_to", "state.*")
