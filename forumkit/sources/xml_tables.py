"""Users and comments XML dumps as the export tables the jobs read.

Attribute values stay escaped, as the export tables keep them; ids and counters become numbers
(absent or unparsable values null), dates stay text so each job applies its own validity rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit.functions import attr_names, attr_value, attr_values, is_row_line, strict_int, strict_long
from forumkit.sources.xml_dump import read_xml_dump_text

# (attribute, column, type) of the users dump, in the users table's column order.
USER_ATTRIBUTES = [
    ("Id", "id", "bigint"), ("Reputation", "reputation", "text"),
    ("CreationDate", "creation_date", "text"), ("DisplayName", "display_name", "text"),
    ("LastAccessDate", "last_access_date", "text"), ("WebsiteUrl", "website_url", "text"),
    ("Location", "location", "text"), ("AboutMe", "about_me", "text"), ("Views", "views", "int"),
    ("UpVotes", "up_votes", "int"), ("DownVotes", "down_votes", "int"),
    ("AccountId", "account_id", "bigint"),
]

# (attribute, column, type) of the comments dump, in the comments table's column order.
COMMENT_ATTRIBUTES = [
    ("Id", "id", "bigint"), ("PostId", "post_id", "bigint"), ("Score", "score", "int"),
    ("Text", "text", "text"), ("CreationDate", "creation_date", "text"),
    ("UserId", "user_id", "bigint"), ("UserDisplayName", "user_display_name", "text"),
]


def _table_from_dump(lines: DataFrame, fields, line_col: str) -> DataFrame:
    raw = F.col(line_col)
    names, values = attr_names(raw), attr_values(raw)
    cols = []
    for attribute, column, kind in fields:
        value = attr_value(names, values, attribute)
        if kind == "bigint":
            value = strict_long(value)
        elif kind == "int":
            value = strict_int(value)
        cols.append(value.alias(column))
    return lines.where(is_row_line(raw)).select(*cols)


def users_from_dump(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Record lines of a users dump as the users table."""
    return _table_from_dump(lines, USER_ATTRIBUTES, line_col)


def comments_from_dump(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Record lines of a comments dump as the comments table."""
    return _table_from_dump(lines, COMMENT_ATTRIBUTES, line_col)


def write_export_tables(spark: SparkSession, out_dir: str, users_paths=None, comments_paths=None,
                        posts_paths=None, mode: str = "errorifexists") -> None:
    """Write ``forum_users``, ``forum_comments`` and ``post_dump_lines`` tables into ``out_dir``
    from dump files (plain or gzip), so every job can read them as a data folder."""
    out = out_dir.rstrip("/")
    if users_paths:
        users_from_dump(read_xml_dump_text(spark, users_paths)).write.mode(mode) \
            .parquet(f"{out}/forum_users.parquet")
    if comments_paths:
        comments_from_dump(read_xml_dump_text(spark, comments_paths)).write.mode(mode) \
            .parquet(f"{out}/forum_comments.parquet")
    if posts_paths:
        # A logical line's start position is unique and increases in file order.
        read_xml_dump_text(spark, posts_paths).select(F.col("start_pos").alias("line_no"), "line") \
            .write.mode(mode).parquet(f"{out}/post_dump_lines.parquet")
