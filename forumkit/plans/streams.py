"""Streaming jobs bound to the export tables: each table file is read as a stream source.

A job keeps its table and its progress in the folder ``state``, and a later run with the same
folder goes on from there; without one, every run starts afresh. ``max_files`` bounds the files
that one micro-batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumkit import streaming as st
from forumkit.plans._common import hot_words
from forumkit.session import run_dir
from forumkit.sources.tables import table_path


def _source(data_dir: str, name: str) -> str:
    # A glob on the table's file: a stream source reads files matching a pattern.
    return table_path(data_dir, name) + "*"


def _folders(spark: SparkSession, job: str, state: str | None) -> tuple[str, str]:
    base = state.rstrip("/") if state else run_dir(spark, job)
    return f"{base}/table", f"{base}/checkpoint"


def comment_activity_stream(spark: SparkSession, data_dir: str, state: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "comment_activity_stream", state)
    stream = st.read_comment_stream(spark, _source(data_dir, "forum_comments"), max_files)
    return st.comment_activity_stream(spark, stream, table, checkpoint)


def hourly_length_stream(spark: SparkSession, data_dir: str, state: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "hourly_length_stream", state)
    stream = st.read_comment_stream(spark, _source(data_dir, "forum_comments"), max_files)
    return st.hourly_length_stream(spark, stream, table, checkpoint)


def distinct_commenter_stream(spark: SparkSession, data_dir: str, state: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "distinct_commenter_stream", state)
    stream = st.read_comment_stream(spark, _source(data_dir, "forum_comments"), max_files)
    return st.distinct_commenter_stream(spark, stream, out, checkpoint)


def hot_word_comment_stream(spark: SparkSession, data_dir: str, state: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    out, checkpoint = _folders(spark, "hot_word_comment_stream", state)
    stream = st.read_comment_stream(spark, _source(data_dir, "forum_comments"), max_files)
    return st.hot_word_comment_stream(spark, stream, hot_words(spark, data_dir), out, checkpoint)


def wiki_link_index_stream(spark: SparkSession, data_dir: str, state: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "wiki_link_index_stream", state)
    stream = st.read_post_line_stream(spark, _source(data_dir, "post_dump_lines"), max_files)
    return st.wiki_link_index_stream(spark, stream, table, checkpoint)


def unanswered_question_stream(spark: SparkSession, data_dir: str, state: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "unanswered_question_stream", state)
    stream = st.read_post_line_stream(spark, _source(data_dir, "post_dump_lines"), max_files)
    return st.unanswered_question_stream(spark, stream, table, checkpoint)


def user_visit_stream(spark: SparkSession, data_dir: str, state: str | None = None, max_files: int | None = None) -> DataFrame:
    table, checkpoint = _folders(spark, "user_visit_stream", state)
    said = st.read_comment_stream(spark, _source(data_dir, "forum_comments"), max_files)
    lines = st.read_post_line_stream(spark, _source(data_dir, "post_dump_lines"), max_files)
    return st.user_visit_stream(spark, said, lines, table, checkpoint)


def question_answer_stream(spark: SparkSession, questions: str, answers: str, state: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Pairs of questions and answers from two folders of typed posts."""
    table, checkpoint = _folders(spark, "question_answer_stream", state)
    return st.question_answer_stream(spark, st.read_post_stream(spark, questions, max_files),
                                     st.read_post_stream(spark, answers, max_files), table, checkpoint)
