"""The streaming jobs.  Each runs until the files present when it starts are processed
(``availableNow``), then returns its current result; run it again to pick up new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit import schemas
from forumkit.operators.comments import length_rows, valid_comment_rows
from forumkit.operators.hot_words import exact_select
from forumkit.operators.links import link_index_from_pairs, links_per_post
from forumkit.operators.posts import typed_posts
from forumkit.operators.timeline import comment_actions, post_actions, user_visits
from forumkit.streaming.log_table import UpdateLogTable


def read_comment_stream(spark: SparkSession, source: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Comments files under ``source`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schemas.COMMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_post_line_stream(spark: SparkSession, source: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.POST_DUMP_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_post_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed posts (``id, parent_id, creation_date``) under ``source`` as a stream."""
    reader = spark.readStream.schema("id BIGINT, parent_id BIGINT, creation_date TIMESTAMP_NTZ")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run_update(aggregated: DataFrame, table: UpdateLogTable, checkpoint: str, name: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        # The folder name carries the batch id, which readers see as the ``batch`` column.
        table.write_batch(batch.sparkSession, batch, batch_id)

    query = (aggregated.writeStream.queryName(name).outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _run_append(selected: DataFrame, out: str, checkpoint: str, name: str) -> None:
    # The file sink records committed files in its own log, so a restart writes no row twice.
    query = (selected.writeStream.queryName(name).outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    query.awaitTermination()


def _run_batches(stream: DataFrame, select, out: str, checkpoint: str, name: str) -> None:
    """Write ``select(batch)`` of every micro-batch to a folder of its own, which a replay replaces."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        select(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (stream.writeStream.queryName(name).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def comment_activity_stream(spark: SparkSession, stream: DataFrame, table_path: str,
                            checkpoint: str, snapshot_every: int = 50) -> DataFrame:
    """Per-user first, last and count of comments, kept as an updated table."""
    activity = (valid_comment_rows(stream).groupBy("user_id")
                .agg(F.min("creation_date").alias("min_date"),
                     F.max("creation_date").alias("max_date"),
                     F.count(F.lit(1)).alias("comment_count")))
    table = UpdateLogTable(table_path, ["user_id"], snapshot_every)
    _run_update(activity, table, checkpoint, "comment_activity")
    return table.read(spark).select("user_id", "min_date", "max_date", "comment_count")


def hourly_length_stream(spark: SparkSession, stream: DataFrame, table_path: str,
                         checkpoint: str) -> DataFrame:
    """Exact mean and floor of the mean comment length per hour of day."""
    sums = (length_rows(stream).groupBy("hour")
            .agg(F.sum("length").alias("total"), F.count(F.lit(1)).alias("n")))
    table = UpdateLogTable(table_path, ["hour"])
    _run_update(sums, table, checkpoint, "hourly_length")
    current = table.read(spark)
    return current.select("hour", (F.col("total") / F.col("n")).alias("avg_length"),
                          F.expr("total div n").alias("avg_length_floor"))


def distinct_commenter_stream(spark: SparkSession, stream: DataFrame, out: str,
                              checkpoint: str) -> DataFrame:
    """Each non-null user id emitted once, the first time it is seen."""
    ids = stream.where(F.col("user_id").isNotNull()).select("user_id").dropDuplicates(["user_id"])
    _run_append(ids, out, checkpoint, "distinct_commenters")
    return spark.read.parquet(out)


def hot_word_comment_stream(spark: SparkSession, stream: DataFrame, hot_words: DataFrame,
                            out: str, checkpoint: str) -> DataFrame:
    """Incoming comments with a cleaned token equal to a hot word, appended unchanged.

    Every micro-batch is matched like a table, so the word list may have any length, and writes a
    folder of its own, which a replay after a stop replaces.
    """
    _run_batches(stream, lambda batch: exact_select(batch.sparkSession, batch, hot_words).select(*batch.columns),
                 out, checkpoint, "hot_word_comments")
    return spark.read.parquet(out).drop("batch")


def wiki_link_index_stream(spark: SparkSession, stream: DataFrame, table_path: str,
                           checkpoint: str) -> DataFrame:
    """The link index kept current: state and table hold one count per (url, post id)."""
    pairs = (links_per_post(stream).groupBy("url", "post_id")
             .agg(F.count(F.lit(1)).alias("_n")))
    table = UpdateLogTable(table_path, ["url", "post_id"])
    _run_update(pairs, table, checkpoint, "wiki_link_index")
    return link_index_from_pairs(table.read(spark))


def unanswered_question_stream(spark: SparkSession, stream: DataFrame, table_path: str,
                               checkpoint: str) -> DataFrame:
    """Questions that no answer names yet. State and table hold one row per question id that a
    question or an answer has named, so an answer may come long before its question."""
    posts = typed_posts(stream)
    question = F.when(F.col("post_type_id") == 1, F.col("id")).when(F.col("post_type_id") == 2, F.col("parent_id"))
    asked = F.when(F.col("post_type_id") == 1, F.struct("line_no", "creation_date", "title"))
    named = (posts.withColumn("question_id", question).where(F.col("question_id").isNotNull())
             .groupBy("question_id").agg(F.max(asked).alias("asked"),
                                         F.bool_or(F.col("post_type_id") == 2).alias("answered")))
    table = UpdateLogTable(table_path, ["question_id"])
    _run_update(named, table, checkpoint, "unanswered_questions")
    return (table.read(spark).where(F.col("asked").isNotNull() & ~F.col("answered"))
            .select("question_id", "asked.creation_date", "asked.title"))


def user_visit_stream(spark: SparkSession, comment_stream: DataFrame, line_stream: DataFrame, table_path: str,
                      checkpoint: str) -> DataFrame:
    """Visits of each user while comments and posts arrive, in any order.

    The streams keep no state. They store when each comment and post was written, and the visits are
    told from what is stored, so a late action may join two visits.
    """
    said = comment_stream.select("id", "user_id", "creation_date")
    posted = typed_posts(line_stream).select("id", "line_no", "owner_user_id", "creation_date")
    for name, stream in (("comments", said), ("posts", posted)):
        _run_batches(stream, lambda batch: batch, f"{table_path}/{name}", f"{checkpoint}/{name}", f"visits_{name}")
    return user_visits(comment_actions(spark.read.parquet(f"{table_path}/comments")).unionByName(
        post_actions(spark.read.parquet(f"{table_path}/posts"))))


def question_answer_stream(spark: SparkSession, questions: DataFrame, answers: DataFrame, out: str, checkpoint: str,
                           ahead_days: int = 7, within_days: int = 90) -> DataFrame:
    """Each answer with its question, if it came at most ``within_days`` after it: ``question_id, answer_id,
    asked_at, answered_at``. Repeated rows give repeated pairs.

    Either stream may run ``ahead_days`` ahead of the other, each in order of time. A question is forgotten
    once no answer in time can follow, an answer once its question can no longer come.
    """
    def with_clock(posts: DataFrame, at: str, clock: str) -> DataFrame:
        # Watermarks need an instant with a zone. Days added to it may be an hour short, hence one more below.
        since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(at))
        return posts.withColumn(clock, F.timestamp_micros(since)).withWatermark(clock, f"{ahead_days} days")

    asked = with_clock(questions.select(F.col("id").alias("question_id"), F.col("creation_date").alias("asked_at")),
                       "asked_at", "_asked")
    answered = with_clock(answers.select(F.col("id").alias("answer_id"), "parent_id", F.col("creation_date").alias("answered_at")),
                          "answered_at", "_answered")
    remembered = ((F.col("_answered") >= F.col("_asked"))
                  & (F.col("_answered") <= F.col("_asked") + F.expr(f"INTERVAL {within_days + 1} DAYS")))
    in_time = F.col("answered_at") <= F.col("asked_at") + F.expr(f"INTERVAL {within_days} DAYS")
    pairs = asked.join(answered, (F.col("parent_id") == F.col("question_id")) & remembered & in_time)
    _run_append(pairs.select("question_id", "answer_id", "asked_at", "answered_at"), out, checkpoint, "question_answers")
    return spark.read.schema("question_id BIGINT, answer_id BIGINT, asked_at TIMESTAMP_NTZ, answered_at TIMESTAMP_NTZ").parquet(out)
