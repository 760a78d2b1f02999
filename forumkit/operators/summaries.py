"""Mergeable daily summaries of who commented."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit.operators.comments import valid_comment_rows
from forumkit.sinks.snapshots import AppendTable, batch_fingerprint

# Sketches of 2**14 registers: 16 KiB a day at most, and errors of about 1%.
SKETCH_BITS = 14


def daily_summaries(comments: DataFrame) -> DataFrame:
    """``day, commenters``: a sketch of the distinct users who commented on each day."""
    return (valid_comment_rows(comments).groupBy(F.col("creation_date").cast("date").alias("day"))
            .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("commenters")))


def add_summaries(spark: SparkSession, table: AppendTable, comments: DataFrame, batch_id: str | None = None) -> None:
    """Store the summaries of a batch of comments. A stored day gets a further sketch, so its earlier comments
    aren't needed again."""
    batch_id = batch_id or batch_fingerprint(comments)
    if not table.has_batch(batch_id):
        table.append(daily_summaries(comments), batch_id)


def active_in_period(summaries: DataFrame, first: str, last: str) -> int:
    """About how many users commented between two days, both included."""
    period = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return period.agg(F.hll_sketch_estimate(F.hll_union_agg("commenters"))).first()[0] or 0


def rolling_active(summaries: DataFrame, days: int = 30) -> DataFrame:
    """``day, active_commenters``: about how many users commented in the ``days`` up to each day that has a summary."""
    whole = summaries.groupBy("day").agg(F.hll_union_agg("commenters").alias("commenters"))
    later = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    return (whole.select(later, "commenters").join(summaries.select("day").distinct(), "day", "left_semi").groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("commenters")).alias("active_commenters")))
