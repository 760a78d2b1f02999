"""Structured Streaming versions of the comment and link jobs.

Comments (or post export lines) arrive as Parquet files in a folder and are read in stored row
order, in micro-batches of any size.  Only the match of questions and answers sets a watermark.  In
all other jobs a late comment (older date after newer ones) is neither dropped nor held back, and
per-key state lives until the query ends.
Progress and state are kept in the query's checkpoint folder, so a restart resumes after the
last committed batch with nothing lost or counted twice.
"""

from forumkit.streaming.log_table import UpdateLogTable
from forumkit.streaming.jobs import (comment_activity_stream, distinct_commenter_stream,
                                     hot_word_comment_stream, hourly_length_stream,
                                     question_answer_stream, read_comment_stream,
                                     read_post_line_stream, read_post_stream,
                                     unanswered_question_stream, user_visit_stream,
                                     wiki_link_index_stream)

__all__ = ["UpdateLogTable", "comment_activity_stream", "distinct_commenter_stream",
           "hot_word_comment_stream", "hourly_length_stream", "question_answer_stream",
           "read_comment_stream", "read_post_line_stream", "read_post_stream",
           "unanswered_question_stream", "user_visit_stream", "wiki_link_index_stream"]
