"""Posts export rows as typed columns, and the ingestion split into table and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from forumkit.functions import attr_names, attr_value, attr_values, dump_instant, is_row_line
from forumkit.functions import html_unescape, strict_int, strict_long

# (attribute, column, conversion) of the posts export.
POST_FIELDS = [
    ("Id", "id", "bigint"), ("PostTypeId", "post_type_id", "int"),
    ("ParentId", "parent_id", "bigint"), ("CreationDate", "creation_date", "date"),
    ("Score", "score", "int"), ("Body", "body", "text"), ("OwnerUserId", "owner_user_id", "bigint"),
    ("Title", "title", "text"), ("Tags", "tags", "text"), ("CommentCount", "comment_count", "int"),
]


def _convert(value, kind: str):
    if kind == "bigint":
        return strict_long(value)
    if kind == "int":
        return strict_int(value)
    if kind == "date":
        return dump_instant(value)
    return value


def typed_posts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per record line: ``line_no`` and the typed post attributes; absent or
    unparsable attributes are null and texts stay escaped."""
    raw = F.col(line_col)
    names, values = attr_names(raw), attr_values(raw)
    keep = [c for c in ("line_no",) if c in lines.columns]
    return lines.where(is_row_line(raw)).select(
        *keep, *[_convert(attr_value(names, values, a), kind).alias(col)
                 for a, col, kind in POST_FIELDS])


def split_post_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(typed posts with a valid Id, quarantined lines with a reason)."""
    raw = F.col(line_col)
    names, values = attr_names(raw), attr_values(raw)
    row = is_row_line(raw)
    post_id = strict_long(attr_value(names, values, "Id"))
    reason = (F.when(~row, F.lit("not a record line"))
              .when(attr_value(names, values, "Id").isNull(), F.lit("record without Id"))
              .when(post_id.isNull(), F.lit("record with invalid Id")))
    posts = typed_posts(lines, line_col).where(F.col("id").isNotNull()).drop("line_no")
    quarantine = (lines.select("*", reason.alias("reason")).where(F.col("reason").isNotNull()))
    return posts, quarantine


def comments_per_post(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post id with a valid Id: type, owner, the comment count the export lists, and the
    distinct comment ids that name the post.  Comments are counted per post before the join,
    so a post with many comments moves as one row; posts without comments get 0."""
    per_post = (posts.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.max("post_type_id").alias("post_type_id"),
                     F.max("owner_user_id").alias("owner_user_id"),
                     F.max("comment_count").alias("listed_comment_count")))
    counts = (comments.where(F.col("post_id").isNotNull()).select("post_id", "id").distinct()
              .groupBy("post_id").agg(F.count(F.lit(1)).alias("comment_count")))
    joined = per_post.join(counts, per_post["id"] == counts["post_id"], "left")
    return joined.select(per_post["id"].alias("post_id"), "post_type_id", "owner_user_id",
                         "listed_comment_count",
                         F.coalesce("comment_count", F.lit(0).cast("bigint")).alias("comment_count"))


def answer_latency(posts: DataFrame) -> DataFrame:
    """Per question (post type 1 with a valid Id and creation date): when it was asked, its
    first answer's time, the number of answers, and the seconds until the first answer.

    Answers (type 2, valid date, a parent id) are aggregated per question before the join, so a
    question with many answers moves as one row; unanswered questions get nulls and 0.
    """
    dated = posts.where(F.col("id").isNotNull() & F.col("creation_date").isNotNull())
    questions = (dated.where(F.col("post_type_id") == 1).groupBy("id")
                 .agg(F.min("creation_date").alias("asked_at")))
    answers = (dated.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
               .select("parent_id", "id", "creation_date").distinct()
               .groupBy("parent_id")
               .agg(F.min("creation_date").alias("first_answer_at"),
                    F.count(F.lit(1)).alias("answer_count")))
    joined = questions.join(answers, questions["id"] == answers["parent_id"], "left")
    # Both instants are zone-free, so the difference is taken without any time zone.
    latency = F.timestamp_diff("MICROSECOND", F.col("asked_at"), F.col("first_answer_at")) / 1_000_000
    return joined.select(F.col("id").alias("question_id"), "asked_at", "first_answer_at",
                         F.coalesce("answer_count", F.lit(0).cast("bigint")).alias("answer_count"),
                         latency.alias("latency_seconds"))


def tag_question_counts(posts: DataFrame) -> DataFrame:
    """Distinct questions (type 1, valid Id) carrying each tag.  The Tags attribute is decoded
    once and read as a sequence of ``<tag>`` names; (question, tag) pairs are de-duplicated
    before counting, with partial aggregation folding a popular tag map-side."""
    tags = F.regexp_extract_all(html_unescape(F.col("tags")), F.lit("<([^>]*)>"), 1)
    pairs = (posts.where((F.col("post_type_id") == 1) & F.col("id").isNotNull()
                         & F.col("tags").isNotNull())
             .select("id", F.explode(F.array_distinct(tags)).alias("tag"))
             .where(F.col("tag") != "").distinct())
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("question_count"))


def top_answerers(posts: DataFrame, versions: DataFrame, k: int = 10) -> DataFrame:
    """Answer owners ranked by the total score of their answers (rank = 1 + owners with a
    strictly greater total), rank k or better, ties included, with their current profile.

    Answers are those of type 2 with a valid Id, owner and score, each Id once: of rows that share
    one, the greatest score counts, then the greatest owner.  Totals are
    aggregated per owner before anything else; the k-th greatest total is the threshold and the
    ranks come from the at most k distinct totals above it, so no window runs over the owners.
    """
    answers = (posts.where((F.col("post_type_id") == 2) & F.col("id").isNotNull()
                           & F.col("owner_user_id").isNotNull() & F.col("score").isNotNull())
               .groupBy("id").agg(F.max(F.struct("score", "owner_user_id")).alias("answer")).select("answer.*"))
    totals = answers.groupBy("owner_user_id").agg(
        F.sum("score").cast("bigint").alias("answer_score"), F.count(F.lit(1)).alias("answer_count"))
    threshold = totals.orderBy(F.col("answer_score").desc()).limit(k).agg(F.min("answer_score")).scalar()
    chosen = totals.where(F.col("answer_score") >= threshold)
    per_total = chosen.groupBy("answer_score").agg(F.count(F.lit(1)).alias("_owners"))
    # At most k rows: one per distinct total at or above the threshold.
    above = Window.orderBy(F.col("answer_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_total.select("answer_score", (F.coalesce(F.sum("_owners").over(above), F.lit(0)) + 1)
                             .cast("int").alias("score_rank"))
    ranked = chosen.join(F.broadcast(ranks), "answer_score")
    profile = versions.select(F.col("id").alias("owner_user_id"), "display_name", "reputation")
    return ranked.join(profile, "owner_user_id", "left").select(
        F.col("owner_user_id").alias("user_id"), "display_name", "reputation", "answer_score",
        "answer_count", "score_rank")
