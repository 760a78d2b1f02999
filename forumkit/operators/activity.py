"""Per-user comment activity: first and last comment instant and number of comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from forumkit.functions import render_report_date, state_label
from forumkit.operators.comments import valid_comment_rows

ACTIVITY_COLUMNS = ["user_id", "min_date", "max_date", "comment_count"]


def user_activity(comments: DataFrame) -> DataFrame:
    """One row per user id over valid rows (every copy counts): min_date, max_date,
    comment_count.  The partial aggregate before the shuffle folds a hot author's rows map-side.
    """
    return (valid_comment_rows(comments)
            .groupBy("user_id")
            .agg(F.min("creation_date").alias("min_date"), F.max("creation_date").alias("max_date"),
                 F.count(F.lit(1)).alias("comment_count")))


def sort_by_comment_count(activity: DataFrame) -> DataFrame:
    """All users by comment_count ascending, then user_id: the busiest user comes last."""
    return activity.orderBy(F.col("comment_count").asc(), F.col("user_id").asc())


def merge_activity(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two activity tables of disjoint comment sets into the activity of their union."""
    return (left.select(*ACTIVITY_COLUMNS).unionByName(right.select(*ACTIVITY_COLUMNS))
            .groupBy("user_id")
            .agg(F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"),
                 F.sum("comment_count").cast("bigint").alias("comment_count")))


def activity_report_lines(activity: DataFrame) -> DataFrame:
    """The text report: ``id<TAB>MinDate: d<TAB>MaxDate: d<TAB>CommentCounts: n``."""
    return activity.select(F.concat(
        F.col("user_id").cast("string"), F.lit("\tMinDate: "), render_report_date("min_date"),
        F.lit("\tMaxDate: "), render_report_date("max_date"), F.lit("\tCommentCounts: "),
        F.col("comment_count").cast("string")).alias("line"))


def top_commenters(activity: DataFrame, k: int = 10) -> DataFrame:
    """Users whose count rank (1 + users with a strictly greater count) is at most k.

    The k-th greatest count is the threshold: exactly the users at or above it rank k or
    better.  Ranks come from the at most k distinct counts above the threshold, so no window
    runs over the users themselves.
    """
    counts = activity.select("user_id", "comment_count")
    threshold = counts.orderBy(F.col("comment_count").desc()).limit(k) \
        .agg(F.min("comment_count")).scalar()
    chosen = counts.where(F.col("comment_count") >= threshold)
    per_count = chosen.groupBy("comment_count").agg(F.count(F.lit(1)).alias("_users"))
    # At most k rows: one per distinct count at or above the threshold.
    above = Window.orderBy(F.col("comment_count").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = per_count.select(
        "comment_count",
        (F.coalesce(F.sum("_users").over(above), F.lit(0)) + 1).cast("int").alias("count_rank"))
    return chosen.join(F.broadcast(ranks), "comment_count") \
        .select("user_id", "comment_count", "count_rank")


def monthly_active_commenters(comments: DataFrame) -> DataFrame:
    """Distinct commenting users per calendar month of valid comment dates.

    (month, user) pairs are de-duplicated first, with partial aggregation folding a hot
    author's rows map-side, and then counted per month.
    """
    pairs = (valid_comment_rows(comments)
             .select(F.trunc(F.col("creation_date").cast("date"), "month").alias("month"), "user_id")
             .distinct())
    return pairs.groupBy("month").agg(F.count(F.lit(1)).alias("active_users"))


def commenter_retention(comments: DataFrame) -> DataFrame:
    """For the users who began commenting in each month, how many commented in each month after.

    Comments are first reduced to distinct (user, month) pairs, so the window over a user holds
    one row per month.
    """
    month = F.trunc(F.col("creation_date").cast("date"), "month")
    pairs = valid_comment_rows(comments).select("user_id", month.alias("month")).distinct()
    began = pairs.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    later = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    active = (began.groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # In their first month all users of a cohort are active.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_later", size.alias("cohort_size"), "active_users",
                         (F.col("active_users") / size).alias("retention"))


def activity_subtotals(comments: DataFrame, versions: DataFrame) -> DataFrame:
    """``year, month, state, comment_count, commenter_count`` with the subtotals over any of the first three,
    which are then null.

    Comments are counted per author and month before they meet the authors' states and are added up.
    """
    monthly = (valid_comment_rows(comments).groupBy(
        "user_id", F.year("creation_date").alias("year"), F.month("creation_date").alias("month")).agg(F.count(F.lit(1)).alias("n")))
    states = versions.select(F.col("id").alias("user_id"), state_label("location").alias("state"))
    return (monthly.join(states, "user_id").cube("year", "month", "state")
            .agg(F.sum("n").alias("comment_count"), F.count_distinct("user_id").alias("commenter_count")))
